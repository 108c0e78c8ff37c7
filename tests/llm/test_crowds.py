from crewscore.llm import crowds


def test_keys_are_dealt_once_for_the_counts_and_the_join(spark, monkeypatch):
    monkeypatch.setattr(crowds, "checkpointed", lambda frame: frame)
    keys = spark.createDataFrame([(1, 10, 5), (1, 11, 6), (2, 10, 5), (3, 12, 7)], "key long, id long, n int")
    found = crowds.crowded(keys, block_shingles=100).select("key", "id", "n", "parts")
    assert sorted(map(tuple, found.collect())) == [(1, 10, 5, 1), (1, 11, 6, 1)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
