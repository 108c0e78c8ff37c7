"""The text operators with production settings, over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from crewscore.llm import centroids, fingerprints, mixing, quality
from crewscore.llm.context_mixing import score_texts
from crewscore.llm.html_text import extract_text
from crewscore.llm.leaks import with_leaks
from crewscore.llm.line_dedup import drop_repeated_lines
from crewscore.llm.near_duplicates import near_duplicates
from crewscore.llm.odd_sketches import deduplicate
from crewscore.llm.repeats import remove_repeats
from crewscore.llm.token_count import token_counter

#: Longest document, in tokens, that fits a training window.
WINDOW_TOKENS = 1024


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat across documents and go, and the rest's digest."""
    kept = drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike neighbours are.

    The edited copy has its last third overwritten by the beginning of the next document.
    """
    texts = read(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprints.with_fingerprint(
        texts.withColumn("n_chars", F.char_length("text").cast("long")), "text", "fingerprint")
    paired = fingerprints.with_edited_tail(fingerprints.with_next(own, ["text", "fingerprint"]))
    both = fingerprints.with_fingerprint(paired, "edited", "edited_fingerprint")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next.fingerprint").alias("near_next"),
        fingerprints.changed_paragraphs("fingerprint", "edited_fingerprint").alias("changed_paragraphs"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a training window.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    count = token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (read(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its block and the block's slot when sources are mixed by tempered weights."""
    documents = read(spark, tables_dir, "documents")
    mixed = mixing.mix(documents, mixing.tempered_parts(documents))
    return mixed.select("doc_id", "source", "block", "slot", "release", "deadline")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes covered by 200-byte strings that occur again anywhere, and the rest's digest."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with score and overlaps."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return (with_leaks(documents, read(spark, tables_dir, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its chances of being junk and of being toxic, and whether it is kept."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality.fit(documents, read(spark, tables_dir, "labels"))
    return (documents.select("doc_id", score("text").alias("chance"))
            .select("doc_id", "chance.*", (F.greatest("chance.junk", "chance.toxic") < 0.5).alias("kept")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its main text and that text's length."""
    return (extract_text(read(spark, tables_dir, "pages"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its distinct four-word sequences and the group of documents 85 % alike."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(documents, shingle_words=4, min_percent=85)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log probability under a language model and under plain word counts.

    About a seventh of the documents, by their IDs' checksums, is held out of the training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def sketched_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its distinct three-word sequences, the group 85 % alike, and whether it stays."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return deduplicate(documents, shingle_words=3, min_percent=85)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: the nearest of 16 centroids after three rounds, with distances and inertia."""
    points = centroids.whole_vectors(read(spark, tables_dir, "embeddings"))
    return centroids.with_summary(spark, *centroids.cluster(points, count=16, rounds=3))
