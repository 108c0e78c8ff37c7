from crewscore.llm import leaks
from tests.llm.samples import documents, frame, shingles


def items():
    """Passages of the documents as benchmark items, some changed, and odd rows."""
    cut = [" ".join((text or "").split()[3:40]) for _, text, *_ in documents()[::6]]
    return [*enumerate(cut), (50, cut[0]), (51, "wholly different words that no document of these has at all"),
            (52, None), (53, " "), (54, "of the"), (None, cut[3] + " more")]


def test_found_items_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(leaks, "INDEX_ITEMS", 4)
    monkeypatch.setattr(leaks, "BLOCK_ITEMS", 2)
    rows = leaks.with_leaks(frame(spark), spark.createDataFrame(items(), "item_id long, text string")).collect()
    wanted = {(number, item) for number, text, *_ in documents() for item, own in items()
              if shingles(own, 5) and len(shingles(own, 5) & shingles(text, 5)) >= 0.8 * len(shingles(own, 5))}
    found = {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks}
    assert found == wanted and len(wanted) > 10 and len(rows) == len(documents())


def test_items_with_exactly_the_least_overlap_are_found(spark):
    words = "every fine morning seven grey herons slowly cross our wide and quiet river bend".split()
    for size, changes in ((9, 1), (14, 2)):
        item = spark.createDataFrame([(size, " ".join(words[:size]))], "item_id long, text string")
        changed = " ".join(words[:size - changes] + ["other"] * changes)
        found = leaks.with_leaks(frame(spark, [(1, changed, None, None)]), item).first().leaks
        assert [(leak.item_id, leak.overlap) for leak in found] == [(size, 0.8)]


def test_odd_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(r.leaks == [] for r in leaks.with_leaks(frame(spark), none).collect())
    some = spark.createDataFrame(items(), "item_id long, text string")
    assert leaks.with_leaks(frame(spark, []), some).count() == 0
