from collections import defaultdict

from crewscore.llm import line_dedup
from tests.llm.samples import A_TO_Z, documents, frame


def expected(rows, min_chars, min_documents):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(A_TO_Z)
    holders = defaultdict(set)
    for number, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number)
    result = {}
    for number, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars
                or len(holders[key(line)]) < min_documents or max(holders[key(line)]) == number]
        result[number] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def test_repeated_lines_stay_only_in_the_largest_id(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 3)
    for min_chars, min_documents in ((20, 3), (4, 2)):
        out = line_dedup.drop_repeated_lines(frame(spark), min_chars, min_documents).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out} == expected(
            documents(), min_chars, min_documents)


def test_odd_tables(spark):
    assert line_dedup.drop_repeated_lines(frame(spark, [])).count() == 0
    line = "a line that is long enough"
    rows = spark.createDataFrame([(None, line, 1, "x"), (5, line, 2, "y"), (5, line, 3, "z")],
                                 "doc_id long, text string, n_lines int, line_owner string")
    out = line_dedup.drop_repeated_lines(rows).orderBy("line_owner").collect()
    assert [(r.text, r.n_lines, r.line_owner) for r in out] == [("", 1, "x"), (line, 1, "y"), (line, 1, "z")]


def test_probes_of_many_partitions_are_dealt_among_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PARTITIONS_PER_TASK", 1)
    out = line_dedup.drop_repeated_lines(frame(spark).repartition(12), 4, 2).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in out} == expected(documents(), 4, 2)
