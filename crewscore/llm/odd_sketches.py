"""Finds near-duplicate documents by MinHash samples folded into odd sketches.

Each document's set of word sequences (shingles) is sampled by MinHash.  Runs of samples are the
band keys under which similar documents meet; all samples together are folded into a parity
bitmap, the odd sketch.  The bits in which two sketches differ estimate a high similarity
closely, so only pairs that may be similar enough are compared on their full sets.

Documents with equal sets count as one.  Documents that meet under many bands of the same
members do so once.  The members of a band are compared inside a task that remembers what is
already connected and gives links, never pairs.  A band too large for one task is dealt into
blocks at random, differently for each band, which connects most of it; only documents that are
still apart from the band's largest component are then compared with all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crewscore.llm.components import connected_components
from crewscore.llm.crowds import crowded, in_blocks, still_apart
from crewscore.llm.shared import MarkedIds, checkpointed
from crewscore.llm.textbytes import as_binary, distinct_shingles, mix, text_slices

#: Chance that two documents exactly at the threshold never meet.
MISSED = 1e-7
#: Most bands; a lower threshold has shorter ones.
MOST_BANDS = 40
#: Bits of an odd sketch.
SKETCH_BITS = 1024
#: Standard deviations by which an estimate may fall short of the threshold.
TOLERANCE = 6
#: Shingles of a band that a task compares with each other; more are dealt among tasks.
BLOCK_SHINGLES = 2_000_000

_NULL_ID = -(1 << 63)


def banding(min_percent: int) -> tuple[int, int]:
    """(bands, samples in each): the longest bands under which similar documents surely meet."""
    for length in range(10, 0, -1):
        chance = (min_percent / 100) ** length
        bands = math.ceil(math.log(MISSED) / math.log1p(-chance)) if chance < 1 else 1
        if bands <= MOST_BANDS or length == 1:
            return bands, length
    raise AssertionError


def _samples(shingles: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """MinHash samples of the sets that begin at ``first``: one row for each set, none of them empty."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return np.stack([np.minimum.reduceat(shingles * factor, first) for factor in factors], axis=1)


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Packed odd sketches: every sample flips one bit."""
    places = mix(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flips = np.arange(len(samples))[:, None] * SKETCH_BITS + places.astype(np.int64)
    odd = np.bincount(flips.reshape(-1), minlength=len(samples) * SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def most_bits_apart(min_percent: int) -> int:
    """Bits in which the sketches of two similar documents differ at most."""
    bands, length = banding(min_percent)
    count, alike = bands * length, min_percent / 100
    least = alike - TOLERANCE * math.sqrt(alike * (1 - alike) / count)
    expected = (1 - math.exp(-4 * count * (1 - least) / SKETCH_BITS)) / 2 * SKETCH_BITS
    return math.ceil(expected + math.sqrt(expected))


class _Block:
    """Documents that one task holds, and which of them are connected."""

    def __init__(self, min_percent: int, most_apart: int) -> None:
        self.min_percent, self.most_apart = min_percent, most_apart
        self.size = 0
        self.sketches = np.zeros((16, SKETCH_BITS // 64), np.uint64)
        self.lengths, self.components = np.zeros(16, np.int64), np.zeros(16, np.int64)
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        self.merged: dict[int, int] = {}

    def component(self, own: int) -> int:
        while own in self.merged:
            own = self.merged[own]
        return own

    def links(self, number: int, component: int, sketch: bytes, grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links between this document and components that it was not connected with yet."""
        sketch, component, length = np.frombuffer(sketch, np.uint64), self.component(component), len(grams)
        held = slice(0, self.size)
        smaller, larger = np.minimum(self.lengths[held], length), np.maximum(self.lengths[held], length)
        near = np.flatnonzero((self.components[held] != component) & (100 * smaller >= self.min_percent * larger))
        apart = np.bitwise_count(self.sketches[near] ^ sketch).sum(1)
        for at in near[apart <= self.most_apart][np.argsort(apart[apart <= self.most_apart], kind="stable")]:
            if self.components[at] == component:
                continue
            other = self.sets[at]
            places = np.minimum(np.searchsorted(other, grams), len(other) - 1)
            shared = int((other[places] == grams).sum())
            if 100 * shared >= self.min_percent * (length + len(other) - shared):
                yield number, self.ids[at]
                low, high = sorted((component, int(self.components[at])))
                self.merged[high] = component = low
                self.components[held][self.components[held] == high] = low

    def hold(self, number: int, component: int, sketch: bytes, grams: np.ndarray) -> None:
        if self.size == len(self.lengths):
            self.sketches, self.lengths, self.components = (
                np.concatenate([old, np.zeros_like(old)]) for old in (self.sketches, self.lengths, self.components))
        self.sketches[self.size] = np.frombuffer(sketch, np.uint64)
        self.lengths[self.size], self.components[self.size] = len(grams), self.component(component)
        self.ids.append(number)
        self.sets.append(grams)
        self.size += 1


def _links(rows: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between the documents of each group of ``rows``, enough to connect them.

    ``rows`` has key, part, other (a group), id, component and held: held documents are compared
    with all of their group, others only with the held ones.
    """
    most_apart = most_bits_apart(min_percent)
    group = ["key", "part", "other"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = None, None
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, part, other, number, component, held, sketch, grams in zip(*(column.to_pylist() for column in batch)):
                if (key, part, other) != own:
                    own, block = (key, part, other), _Block(min_percent, most_apart)
                document = (number, component, sketch, np.frombuffer(grams, np.uint64))
                found.extend(block.links(*document))
                if held:
                    block.hold(*document)
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    return checkpointed(rows.join(sets, "id").select(*group, "id", "component", "held", "sketch", "grams")
                        .repartition(*group).sortWithinPartitions(*group, F.desc("held"), "id")
                        .mapInArrow(compare, "a long, b long"))


def deduplicate(documents: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of the documents.

    Two documents are linked when 100 * shared shingles >= min_percent * all their shingles;
    a component's ID is the smallest ID that links reach, and that document is kept.  Words are
    what stands between white space, with A-Z in lower case.  A document of fewer than
    ``shingle_words`` words has its whole sequence as one shingle; one without words, or without
    text, is linked with nothing.  Rows without an ID share one null ID that counts as the
    smallest; rows that repeat an ID are kept or not together.
    """
    bands, length = banding(min_percent)
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID)).alias("id"),
                             F.col(text_column).alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                shingles, owner = distinct_shingles(data, offsets, shingle_words)
                size = np.bincount(owner, minlength=end - begin)
                first = (np.cumsum(size) - size)[size > 0]
                samples = _samples(shingles, first, bands * length) if len(first) else np.zeros((0, bands * length), np.uint64)
                steps = np.arange(1, 2 * length, 2, dtype=np.uint64)
                keys = mix((mix(samples).reshape(-1, bands, length) * steps).sum(2, dtype=np.uint64)
                           + np.arange(bands, dtype=np.uint64))
                digests = [np.add.reduceat(mix(shingles + np.uint64(salt)), first) if len(first) else np.zeros(0, np.uint64)
                           for salt in (11, 29)]
                filled = np.flatnonzero(size)
                place = np.zeros(len(size), np.int64)
                place[filled] = np.arange(len(filled))
                own = [None if not n else at for n, at in zip(size, place)]
                take = lambda column: column.take(pa.array(own, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, end - begin), pa.array(size.astype(np.int32)),
                     *(take(pa.array(digest.view(np.int64))) for digest in digests),
                     take(as_binary(list(keys))), take(as_binary(list(_sketches(samples))))],
                    ["id", "n", "high", "low", "keys", "sketch"])

    sets = checkpointed(texts.mapInArrow(summarise, "id long, n int, high long, low long, keys binary, sketch binary"))
    # Equal sets are one from here on.
    classes = checkpointed(sets.filter("n > 0").groupBy("high", "low", "n").agg(
        F.min("id").alias("class"), F.min_by(F.struct("keys", "sketch"), "id").alias("own"))
        .select("high", "low", "n", "class", "own.*"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 10_000) for at in range(0, len(batch), 10_000)):
                keys = np.frombuffer(b"".join(part.column("keys").to_pylist()), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.repeat(part.column("class").to_numpy(), bands)),
                     pa.array(np.repeat(part.column("n").to_numpy(), bands))], ["key", "id", "n"])

    keys = classes.select("class", "n", "keys").mapInArrow(explode, "key long, id long, n int")
    members = crowded(keys, BLOCK_SHINGLES)

    needed = MarkedIds(members.select("id"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = needed.filter(batch)
            for begin, end, data, offsets in text_slices(batch.column("text")):
                shingles, owner = distinct_shingles(data, offsets, shingle_words)
                edges = np.searchsorted(owner, np.arange(1, end - begin))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(begin, end - begin),
                                                  as_binary(np.split(shingles, edges))], ["id", "grams"])

    wanted = members.select("id").distinct()
    grams = (needed.with_mark(texts).mapInArrow(gather, "id long, grams binary").join(wanted, "id")
             .dropDuplicates(["id"]))
    compared = checkpointed(grams.join(classes.select(F.col("class").alias("id"), "sketch"), "id"))

    links = _links(in_blocks(members), compared, min_percent)
    found = connected_components(links)
    large = members.filter("parts > 1")
    if not large.isEmpty():
        links = links.unionByName(_links(still_apart(large, found, BLOCK_SHINGLES), compared, min_percent))
        found = connected_components(links)

    classes = classes.select("high", "low", F.col("n").alias("set_n"), "class")
    sets = sets.drop("keys", "sketch")
    same = ((sets["high"] == classes["high"]) & (sets["low"] == classes["low"]) & (sets["n"] == classes["set_n"]))
    component = F.coalesce("component", "class", sets["id"])
    shown = lambda column: F.when(column != _NULL_ID, column)
    return (sets.join(classes, same, "left").join(found.withColumnRenamed("id", "class"), "class", "left")
            .select(shown(sets["id"]).alias(id_column), sets["n"].cast("long").alias("n_shingles"),
                    shown(component).alias("component_id"), (sets["id"] == component).alias("kept")))
