import pytest
from pyspark.sql import functions as F

from crewscore.llm import fingerprints
from tests.llm.samples import documents, frame


@pytest.mark.parametrize("block_chars", [500, 1_000_000])
def test_each_document_meets_the_next_smaller_id(spark, monkeypatch, block_chars):
    monkeypatch.setattr(fingerprints, "BLOCK_CHARS", block_chars)
    rows = frame(spark).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "n_chars", F.char_length("text"))
    out = fingerprints.with_edited_tail(fingerprints.with_next(rows, ["text"])).collect()
    ordered = sorted(((number, text or "") for number, text, *_ in documents()), reverse=True)
    wanted = {}
    for at, (number, text) in enumerate(ordered):
        following, cut = ordered[(at + 1) % len(ordered)][1], len(text) // 3
        wanted[number] = (following, text[:len(text) - cut] + following[:cut])
    assert {r.doc_id: (r.next.text, r.edited) for r in out} == wanted and len(out) == len(wanted)


def test_equal_fingerprints_mean_equal_texts(spark):
    out = fingerprints.with_fingerprint(frame(spark), "text", "mark").select("text", "mark").collect()
    assert len({r.mark for r in out}) == len({r.text or "" for r in out})


def test_branches_locate_an_edit(spark):
    text = "First sentence. Second one.\nAnother paragraph here.\n\nA new section."
    rows = spark.createDataFrame([(text, text.replace("Another", "An other")), (text, text), (text, None)],
                                 "a string, b string")
    rows = fingerprints.with_fingerprint(fingerprints.with_fingerprint(rows, "a", "left"), "b", "right")
    out = rows.select(fingerprints.changed_paragraphs("left", "right").alias("at"),
                      fingerprints.likeness("left", "right").alias("near")).collect()
    assert out[0]["at"] == [1] and 0.5 < out[0]["near"] < 1
    assert out[1]["at"] == [] and out[1]["near"] == 1 and out[2]["near"] == 0
