"""Interleaves sources to target weights with a proportionate-fair schedule.

Every source's documents are laid end to end and cut into blocks of equal size.  A source with
``parts`` of the ``total`` parts must run its block b (from 0) in the slots from its release
time floor(b * total / parts) up to its deadline ceil((b + 1) * total / parts).  Serving the
released block with the earliest deadline meets every deadline, so after any number of slots
each source is less than one block away from its share.  The schedule repeats after ``total``
slots, so one cycle is worked out and every block finds its slot by a small join.

DataFrame functions only.  Nothing is dropped: once a source runs out, its slots stay empty and
the others go on in their proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crewscore.llm.shared import free_name

#: Characters of one block.
BLOCK_CHARS = 50_000
#: Parts among which target weights are dealt; sources get at least one part each.
PARTS = 1000
#: Documents whose sizes are added up in one window group.
BUCKET_DOCUMENTS = 1000


def tempered_parts(documents: DataFrame, power: float = 0.5, source_column: str = "source",
                   text_column: str = "text") -> DataFrame:
    """(source, parts): target weights by the sources' characters raised to ``power``.

    1 keeps the natural mix and 0 gives all sources the same weight.
    """
    sizes = (documents.groupBy(F.col(source_column).alias("source"))
             .agg(F.pow(F.sum(_chars(text_column)) + 1, power).alias("weight")))
    total = sizes.agg(F.sum("weight")).first()[0] or 1.0
    return sizes.select("source", F.greatest(F.lit(1), F.round(PARTS * F.col("weight") / total))
                        .cast("int").alias("parts"))


def _chars(text_column: str) -> Column:
    return F.coalesce(F.char_length(text_column), F.lit(0)).cast("long")


def _key(column: str) -> Column:
    """A source as a non-null key; a missing source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def schedule(parts: DataFrame) -> DataFrame:
    """One cycle: (mix_source, turn, cycle_slot, parts, total) for each block a source runs in it.

    The number of rows is the total of all parts, whatever the size of the sources.
    """
    listed = parts.groupBy().agg(
        F.array_sort(F.collect_list(F.struct(_key("source").alias("source"), "parts"))).alias("sources"),
        F.sum("parts").cast("int").alias("total")).filter("total > 0")
    number, total = F.col("total"), F.col("total").cast("double")

    def serve(state: Column, slot: Column) -> Column:
        waiting = F.transform("sources", lambda source, at: F.struct(
            F.ceil((F.get(state["done"], at) + 1) * total / source["parts"]).alias("deadline"),
            F.floor(F.get(state["done"], at) * total / source["parts"]).alias("release"),
            at.alias("at")))
        first = F.array_min(F.filter(waiting, lambda block: block["release"] <= slot))["at"]
        # A one-element array gives the choice a name, so that it is made once for each slot.
        return F.get(F.transform(F.array(first), lambda chosen: F.struct(
            F.transform(state["done"], lambda done, at: done + (at == chosen).cast("int")).alias("done"),
            F.concat(state["order"], F.array(chosen)).alias("order"))), F.lit(0))

    start = F.struct(F.transform("sources", lambda source: F.lit(0)).alias("done"),
                     F.array().cast("array<int>").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0), number - 1), start, serve, lambda state: state["order"])
    slots = listed.select("sources", "total", F.posexplode(order).alias("cycle_slot", "at")).select(
        F.get("sources", F.col("at")).alias("chosen"), "cycle_slot", "total")
    turns = Window.partitionBy("chosen").orderBy("cycle_slot")
    return slots.select(F.col("chosen.source").alias("mix_source"),
                        (F.row_number().over(turns) - 1).alias("turn"), "cycle_slot",
                        F.col("chosen.parts").alias("parts"), "total")


def mix(documents: DataFrame, parts: DataFrame, id_column: str = "doc_id",
        source_column: str = "source", text_column: str = "text") -> DataFrame:
    """All documents with ``block``, ``slot``, ``release`` and ``deadline``; read them by slot.

    ``parts`` has (source, parts) for every source; documents of a source without parts, which
    no target asks for, come after all others with a null slot.  Within a source the order is
    that of the IDs' hashes.  Columns that already have these names are replaced.
    """
    documents = documents.drop("block", "slot", "release", "deadline")
    key, bucket, size, start = (free_name(documents, name) for name in
                                ("mix_source", "mix_bucket", "mix_size", "mix_start"))
    buckets = documents.count() // BUCKET_DOCUMENTS + 1
    place = F.xxhash64(F.col(id_column))
    rows = (documents.withColumn(key, _key(source_column)).withColumn(size, _chars(text_column))
            .withColumn(bucket, F.pmod(place, F.lit(buckets)).cast("int")))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, bucket).agg(F.sum(size).alias("bucket_size")).select(
        key, bucket, F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start"))
    inside = (Window.partitionBy(key, bucket).orderBy(place, id_column)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn(start, F.coalesce(F.sum(size).over(inside), F.lit(0)))
              .join(offsets, [key, bucket])
              .withColumn("block", F.floor((F.col(start) + F.col("bucket_start")) / BLOCK_CHARS))
              .drop("bucket_start", bucket, size, start))
    cycle = schedule(parts).withColumnRenamed("mix_source", key)
    lengths = cycle.select(key, "parts", "total").distinct()
    block, own, total = F.col("block"), F.col("parts"), F.col("total")
    return (placed.join(F.broadcast(lengths), key, "left")
            .withColumn("turn", F.pmod(block, own).cast("int"))
            .join(F.broadcast(cycle.drop("parts", "total")), [key, "turn"], "left")
            .withColumn("slot", F.floor(block / own) * total + F.col("cycle_slot"))
            .withColumn("release", F.floor(block * total / own))
            .withColumn("deadline", F.ceil((block + 1) * total / own))
            .select(*documents.columns, "block", "slot", "release", "deadline"))
