from collections import Counter

from crewscore.llm import mixing
from tests.llm.samples import documents, frame


def test_every_source_stays_within_one_block_of_its_share(spark):
    parts = {"a": 50, "b": 1, None: 7, "c": 1, "d": 30}
    cycle = mixing.schedule(spark.createDataFrame(list(parts.items()), "source string, parts int")).collect()
    total, done = sum(parts.values()), Counter()
    assert sorted(r.cycle_slot for r in cycle) == list(range(total))
    for row in sorted(cycle, key=lambda r: r.cycle_slot):
        assert row.turn == done[row.mix_source]
        done[row.mix_source] += 1
        for source, own in parts.items():
            key = "" if source is None else f"={source}"
            assert abs(done[key] - (row.cycle_slot + 1) * own / total) < 1


def test_blocks_run_between_release_and_deadline(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 700)
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 10)
    rows = frame(spark)
    out = mixing.mix(rows, mixing.tempered_parts(rows)).collect()
    assert sorted(r.doc_id for r in out) == sorted(row[0] for row in documents())
    assert all(r.release <= r.slot < r.deadline for r in out)
    assert len({(r.source, r.block) for r in out}) == len({r.slot for r in out}) > 5
    # Within a source, blocks are filled evenly: a document starts where the ones before it end.
    sizes = {row[0]: len(row[1] or "") for row in documents()}
    for source in {r.source for r in out}:
        own = [r for r in out if r.source == source]
        assert max(r.block for r in own) <= sum(sizes[r.doc_id] for r in own) // 700


def test_odd_tables(spark):
    empty = frame(spark, [])
    assert mixing.mix(empty, mixing.tempered_parts(empty)).count() == 0
    rows = spark.createDataFrame([(1, "t", "a", 9), (None, None, "b", 9)], "doc_id long, text string, source string, slot int")
    out = mixing.mix(rows, spark.createDataFrame([("a", 2)], "source string, parts int")).collect()
    assert sorted((r.source, r.slot) for r in out if r.slot is not None) == [("a", 0)] and len(out) == 2
