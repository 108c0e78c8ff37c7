"""Groups of documents that may be similar, dealt into blocks that one task can compare.

A group small enough is one block.  A larger one is dealt into blocks at random, differently for
each group, which connects most of it; afterwards only documents that are still apart from its
largest component meet all of it.  Together the two miss no pair of unconnected documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crewscore.llm.shared import checkpointed


def _place(count: Column, *salt: str) -> Column:
    return F.pmod(F.xxhash64("id", *salt), count).cast("int")


def crowded(keys: DataFrame, block_shingles: int) -> DataFrame:
    """(key, id, n, parts): the documents of every key that several have, computed once.

    ``keys`` has key, id and n, a document's shingles.  Keys of the same documents count once.
    """
    # Most keys have one document, so adding up before the shuffle would only make its rows wider.
    # Dealt by key once, the rows serve both the counts and the join; the join would add the filter
    # to its own side only, and the rows would be dealt twice.
    keys = keys.filter("key IS NOT NULL").repartition("key")
    crowds = (keys.groupBy("key").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"),
                                      F.bit_xor(F.xxhash64("id")).alias("who"), F.sum(F.hash("id").cast("long")).alias("names"))
              .filter("members > 1").groupBy("members", "shingles", "who", "names").agg(F.min("key").alias("key"))
              .select("key", F.ceil(F.col("shingles") / block_shingles).cast("int").alias("parts")))
    return checkpointed(keys.join(crowds, "key"))


def in_blocks(members: DataFrame) -> DataFrame:
    """Blocks (key, part, other) in which all documents are held and compared with each other."""
    return members.select("key", _place(F.col("parts"), "key").alias("part"), F.lit(0).alias("other"), "id",
                          F.col("id").alias("component"), F.lit(True).alias("held"))


def still_apart(large: DataFrame, found: DataFrame, block_shingles: int) -> DataFrame:
    """Blocks in which held documents, those outside a group's largest component, meet all of the group."""
    own = large.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = own.groupBy("key", "component").agg(F.count("*").alias("members"))
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("main"))
    own = checkpointed(own.join(main, "key"))
    outside = own.filter("component != main")
    blocks = outside.groupBy("key").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("others"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    held = outside.join(blocks, "key").select("key", every("parts").alias("part"), _place(F.col("others")).alias("other"),
                                              "id", "component", F.lit(True).alias("held"))
    rest = own.join(blocks, "key").select("key", _place(F.col("parts")).alias("part"), every("others").alias("other"),
                                          "id", "component", F.lit(False).alias("held"))
    return held.unionByName(rest)
