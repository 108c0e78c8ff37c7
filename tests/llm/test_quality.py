import random
import tracemalloc

import pyarrow as pa

from crewscore.llm import quality


def corpus(spark):
    """Made-up prose; junk rows shout or stutter, toxic rows hold invented insults that start alike."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "lo", "mi", "ren", "tu", "so"]) for _ in range(rng.randrange(1, 4)))
    rows, labels = [], []
    for number in range(600):
        own = [word() for _ in range(rng.randrange(20, 120))]
        junk, toxic = number % 10 == 0, number % 10 == 1
        if junk:
            own = [piece.upper() + "!!" for piece in own]
        if toxic:
            own[rng.randrange(len(own))] = "grimpf" + word()
        rows.append((number, " ".join(own), junk, toxic))
        if number % 3:
            labels.append((number, int(not junk), int(toxic)))
    return (spark.createDataFrame(rows + [(900, None, False, False), (901, "", False, False)],
                                  "doc_id long, text string, junk boolean, toxic boolean"),
            spark.createDataFrame(labels + [(900, None, None)], "doc_id long, quality int, toxic int"))


def test_unlabelled_documents_are_told_apart(spark):
    documents, labels = corpus(spark)
    score = quality.fit(documents, labels)
    rows = documents.withColumn("chance", score("text")).collect()
    for question in quality.QUESTIONS:
        missed = [r.doc_id for r in rows if r[question] != (r.chance[question] > 0.5)]
        assert len(missed) <= 6, (question, missed)


def test_without_labels_nothing_is_rejected(spark):
    documents, labels = corpus(spark)
    rows = documents.withColumn("chance", quality.fit(documents, labels.limit(0))("text")).collect()
    assert all(max(r.chance) <= 0.5 for r in rows)


def test_many_texts_take_little_memory(spark):
    documents, labels = corpus(spark)
    score = quality.fit(documents, labels)
    texts = pa.array(["ba lomi rentu so " * 60] * 4000)
    tracemalloc.start()
    try:
        assert len(score.func(texts)) == 4000
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
