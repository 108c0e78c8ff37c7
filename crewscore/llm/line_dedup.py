"""Removes lines that many documents share, through a perfect hash of the repeated lines.

Three passes.  The first counts, for every line key, the documents that hold it and the
largest document ID among them; counts are added up per task before the shuffle, so a line in
a third of all documents is still one row per task.  Keys in at least ``min_documents`` are
split into shards of bounded size, and each shard becomes a minimal perfect hash with compact
arrays: fingerprint, count and keeper.  The second pass sends packed line hashes to the shards
and probes the arrays; each shard is replicated over several tasks, more for a larger corpus, so
that neither a very common line nor a few shards' share of all lines fills one of them.  The third drops the lines that were found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from crewscore.llm import perfect_hash
from crewscore.llm.shared import checkpointed, free_name, stream_by
from crewscore.llm.textbytes import LOWER_TABLE, WHITE_SPACE, as_binary

#: Keys in one index shard: about 50 MB of arrays when probed.
KEYS_PER_SHARD = 1_000_000
#: Tasks among which the probes of one shard are dealt, at least.
REPLICAS = 8
#: Input partitions whose probes one task takes.
PARTITIONS_PER_TASK = 8

_NULL_ID = -(1 << 63)


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash for each line of the text, None for lines shorter than ``min_chars``.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip(WHITE_SPACE).translate(LOWER_TABLE)
        long_enough = len(key) >= min_chars and (
            key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return keys


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated lines removed, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` characters held by at least ``min_documents`` documents
    loses all its lines except those of the largest ID that holds it.  All other lines stay as
    they are, joined by a line break.  A missing text is one empty line.  Every row is a
    document; rows that repeat the largest ID all keep their lines, and a missing ID counts as
    the smallest.  All columns are returned; columns already named n_lines or n_dropped are
    replaced.
    """
    ids = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID)).alias("id"),
                           F.col(text_column).alias("text"))
    index = _index(ids, min_chars, min_documents)
    drops = _probe(ids, index, min_chars)
    key = free_name(documents, "line_owner")
    dropped = free_name(documents, "dropped_lines")
    joined = (documents.drop("n_lines", "n_dropped")
              .withColumn(key, F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID)))
              .join(drops.select(F.col("id").alias(key), F.col("keys").alias(dropped)), key, "left")
              .drop(key))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, gone = [], [], []
            for text, keys in zip(batch.column(text_column).to_pylist(),
                                  batch.column(dropped).to_pylist()):
                text = text or ""
                count = text.count("\n") + 1
                kept = count
                if keys:
                    found = set(keys)
                    stay = [line for line, own in zip(text.split("\n"), line_keys(text, min_chars))
                            if own not in found]
                    text, kept = "\n".join(stay), len(stay)
                texts.append(text)
                lines.append(count)
                gone.append(count - kept)
            columns = {name: batch.column(name) for name in batch.schema.names if name != dropped}
            columns[text_column] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(lines, pa.int64()),
                                                        "n_dropped": pa.array(gone, pa.int64())})

    fields = joined.drop(dropped).schema.add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(rewrite, fields)


def _index(ids: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """One row of packed arrays for each shard of the repeated keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, list[int]] = {}
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key in {k for k in line_keys(text, min_chars) if k}:
                    entry = seen.get(key)
                    if entry is None:
                        seen[key] = [1, owner]
                    else:
                        entry[0] += 1
                        entry[1] = max(entry[1], owner)
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(list(seen), pa.binary()),
                "n": pa.array([e[0] for e in seen.values()], pa.int64()),
                "keeper": pa.array([e[1] for e in seen.values()], pa.int64())})

    repeated = checkpointed(ids.mapInArrow(count, "key binary, n long, keeper long")
                            .groupBy("key").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))
                            .filter(F.col("n") >= min_documents))
    shards = repeated.count() // KEYS_PER_SHARD + 1

    def build(shard: tuple, group: pa.Table) -> pa.Table:
        high, low = _halves(group.column("key").to_pylist())
        sizes, bits = perfect_hash.build(high, low)
        order = np.empty(len(high), np.int64)
        order[perfect_hash.PerfectHash(sizes, bits).numbers(high, low)] = np.arange(len(high))
        arrays = [sizes, bits, low[order], group.column("n").to_numpy()[order],
                  group.column("keeper").to_numpy()[order]]
        return pa.table({"shard": pa.array([shard[0].as_py()], pa.int32())}
                        | {name: as_binary([value]) for name, value in zip(_ARRAYS, arrays)})

    shard = (F.conv(F.substring(F.hex("key"), 25, 8), 16, 10).cast("long") % shards).cast("int")
    return (repeated.withColumn("shard", shard).groupBy("shard")
            .applyInArrow(build, "shard int, " + ", ".join(f"{name} binary" for name in _ARRAYS))
            .withColumn("shards", F.lit(shards)))


_ARRAYS = ("sizes", "bits", "fingerprints", "counts", "keepers")


def _halves(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(keys), ">u8").astype(np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _probe(ids: DataFrame, index: DataFrame, min_chars: int) -> DataFrame:
    """(id, keys): for each document the keys whose lines it loses."""
    index = checkpointed(index)
    shards = (index.agg(F.max("shards")).first()[0]) or 1
    replicas = max(REPLICAS, -(-ids.rdd.getNumPartitions() // (PARTITIONS_PER_TASK * shards)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(batches):
            keys, owners = [], []
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {k for k in line_keys(text, min_chars) if k}
                keys += own
                owners += [owner] * len(own)
            owner = np.array(owners, np.int64)
            both = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 16)
            shard = (_halves(keys)[1] & np.uint64(0xFFFFFFFF)) % np.uint64(shards)
            replica = (owner[0] + turn) % replicas if len(owner) else 0
            order = np.argsort(shard, kind="stable")
            found, starts = np.unique(shard[order], return_index=True)
            parts = np.split(order, starts[1:]) if len(order) else []
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(found, pa.int32()),
                "replica": pa.array([replica] * len(found), pa.int32()),
                "owners": as_binary([owner[p] for p in parts]),
                "probes": as_binary([both[p] for p in parts])})

    probes = ids.mapInArrow(pack, "shard int, replica int, owners binary, probes binary")
    copies = index.drop("shards").withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded: tuple = (None,)
        for batch in batches:
            for row in batch.to_pylist():
                if row["bits"] is not None:
                    loaded = (row["shard"], perfect_hash.PerfectHash(
                        np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["bits"], np.uint8)),
                        np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["keepers"], np.int64))
                    continue
                if loaded[0] != row["shard"]:
                    continue  # no key of this shard is repeated
                _, numbering, fingerprints, keepers = loaded
                owners = np.frombuffer(row["owners"], np.int64)
                keys = np.frombuffer(row["probes"], np.uint8).reshape(-1, 16)
                high, low = keys.view(">u8").astype(np.uint64).T
                number = numbering.numbers(high, low)
                lost = (number >= 0) & (fingerprints[number] == low) & (keepers[number] != owners)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(owners[lost], pa.int64()), "key": as_binary(list(keys[lost]))})

    return (stream_by(copies, probes, ["shard", "replica"], look_up, "id long, key binary")
            .groupBy("id").agg(F.collect_set("key").alias("keys")))
