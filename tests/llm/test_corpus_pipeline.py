import os

import corpus_pipeline
from tests.llm.samples import frame


def test_one_row_of_each_group_stays(spark, tmp_path):
    """IDs repeat with equal and with different texts, or are missing."""
    copied, other = " ".join(f"w{at}" for at in range(80)), " ".join(f"x{at}" for at in range(80))
    rows = [(1, copied, "s", 1), (1, copied, "s", 1), (None, copied, "s", 1), (7, f"{copied} end", "s", 1),
            (7, other, "s", 1), (None, "alone", "s", 1), (None, None, "s", 1), (9, "", "s", 1)]
    frame(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    left = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    texts = [row.text for row in left]
    assert sum(bool(text) and text.startswith(copied) for text in texts) == 1
    assert sorted(str(text) for text in texts if not text or not text.startswith(copied)) == sorted(["", "None", "alone", other])


def test_all_stages_follow_each_other(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(out) < len(documents) and len({row.doc_id for row in out}) == len(out)
    assert all(row.source == documents[row.doc_id].source for row in out)
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "lines", "near_duplicates", "benchmark", "mix"]
