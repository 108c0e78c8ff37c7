"""Prepares a document corpus for training: five stages, each over all that the last one kept.

Unfit documents go, lines that many documents share are removed, one document of each group of
near duplicates stays, documents that contain benchmark items go, and the rest is interleaved
by source.  Every stage's result is written as Parquet, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crewscore.llm import mixing, quality
from crewscore.llm.jobs import read
from crewscore.llm.leaks import with_leaks
from crewscore.llm.line_dedup import drop_repeated_lines
from crewscore.llm.near_duplicates import near_duplicates
from crewscore.llm.shared import free_name
from crewscore.session import fresh_folder


def keep_fit(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that are more likely junk or toxic than not."""
    score = quality.fit(docs, read(spark, tables_dir, "labels"))
    chance = free_name(docs, "chance")
    scored = docs.withColumn(chance, score("text"))
    return scored.filter(F.greatest(f"{chance}.junk", f"{chance}.toxic") < 0.5).drop(chance)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With lines that three or more documents share left only in the last of them."""
    return (drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With one document of each group of near duplicates (80 % of five-word sequences).

    Documents are told apart by their place in the table, as IDs may repeat or be missing.
    """
    place = free_name(docs, "place")
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    groups = near_duplicates(placed, shingle_words=5, min_percent=80, id_column=place)
    copies = groups.filter(F.col("component_id") != F.col(place)).select(place)
    return placed.join(copies, place, "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that contain a benchmark item."""
    leaks = free_name(docs, "leaks")
    return (with_leaks(docs, read(spark, tables_dir, "benchmark"), name=leaks)
            .filter(F.size(leaks) == 0).drop(leaks))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order of their sources' slots, with block and slot."""
    return (mixing.mix(docs, mixing.tempered_parts(docs))
            .repartitionByRange("slot").sortWithinPartitions("slot", "doc_id"))


STAGES = [
    ("quality", keep_fit),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = read(spark, tables_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
