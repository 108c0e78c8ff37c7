"""Finds near-duplicate documents: an exact Jaccard join of word sequences (shingles).

Every document is a set of shingle hashes in one global order, common ones last.  Two sets can
only be similar enough if they share a shingle among the first few, so documents meet under
those.  Where they meet, small parity maps rule out most of them: sets differ in at least as many
shingles as their maps differ in bits.  What is left is compared on the full sets, but only
between documents that are not connected yet, and a few at a time: most links follow from those
already found, so a large group of copies is never paired up.

The sets to compare with a document arrive in order, which is a depth-first walk through their
prefix tree: a set takes over the overlap counted so far for the beginning it shares with the
last one, and is left as soon as the remaining length cannot make up for what is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crewscore.llm.components import connected_components
from crewscore.llm.crowds import crowded, in_blocks, still_apart
from crewscore.llm.shared import MarkedIds, checkpointed, stream_by
from crewscore.llm.textbytes import as_binary, distinct_shingles, mix, text_slices

#: Cells in which the documents of each shingle are counted; the order affects speed only.
CELL_BITS = 21
#: Rows in which a task sends its counts.
CELL_SLICES = 64
#: Comparisons with one document that a task makes; more are dealt among tasks.
TASK_COMPARISONS = 10_000
#: Bits of a set's parity map.
MAP_BITS = 2048
#: Shingles of a group whose maps one task compares; more are dealt among tasks.
BLOCK_SHINGLES = 2_000_000

_NULL_ID = -(1 << 63)


def _parity_maps(shingles: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Packed bits for each document: which hash buckets hold an odd number of its shingles."""
    places = owner * MAP_BITS + (shingles % np.uint64(MAP_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=count * MAP_BITS) % 2).astype(np.uint8).reshape(-1, MAP_BITS), axis=1)


def _most_apart(shingles: np.ndarray) -> np.ndarray:
    """Bits in which the maps of sets that differ in so many shingles differ at most.

    Never more than the shingles; maps of very long sets fill up and stay below their expected
    number plus six standard deviations.
    """
    expected = MAP_BITS * -np.expm1(-2 * shingles / MAP_BITS) / 2
    return np.minimum(shingles, expected + 6 * np.sqrt(expected) + 1)


class _Order:
    """The global order of shingles: by about how many documents hold them, rare ones first."""

    def __init__(self, counts: np.ndarray) -> None:
        # What a cell holds beyond its share of all shingles is due to common ones.
        share = counts.mean()
        beyond = counts - share
        self.ranks = np.where(beyond > 4 * np.sqrt(share) + 1, np.log2(np.maximum(beyond, 1)) + 1, 0).astype(np.uint8)

    def sort(self, shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The shingles, sorted by document and then in the global order."""
        return shingles[np.lexsort((shingles, self.ranks[_cells(shingles)], owner))]


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _counts(texts: DataFrame, words: int) -> np.ndarray:
    """Documents that hold a shingle of each cell: a table of fixed size, added up over all tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                own += np.bincount(_cells(distinct_shingles(data, offsets, words)[0]), minlength=len(own))
        parts = np.split(np.minimum(own, 255).astype(np.uint8), CELL_SLICES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CELL_SLICES), pa.int32()), as_binary(parts)], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts, np.uint8).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), as_binary(list(sums.values()))], ["slice", "counts"])

    schema = "slice int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    found = {row["slice"]: np.frombuffer(row["counts"], np.uint32) for row in rows}
    return np.concatenate([found.get(number, np.zeros((1 << CELL_BITS) // CELL_SLICES, np.uint32))
                           for number in range(CELL_SLICES)])


class _Meeting:
    """Documents that meet in one task, and which of them are, or may be, connected."""

    def __init__(self, min_percent: int, width: int) -> None:
        self.min_percent, self.width, self.size = min_percent, width, 0
        self.ids, self.components, self.lengths = (np.zeros(16, np.int64) for _ in range(3))
        self.maps = np.zeros((16, MAP_BITS // 64), np.uint64)
        self.merged: dict[int, int] = {}

    def _component(self, own: int) -> int:
        while own in self.merged:
            own = self.merged[own]
        return own

    def pairs(self, number: int, component: int, length: int, bits: bytes, refuted: list[int]) -> Iterator[tuple[int, int]]:
        """Pairs with documents of other components that may be links: a few for each component."""
        bits, component, held = np.frombuffer(bits, np.uint64), self._component(component), slice(0, self.size)
        smaller, larger = np.minimum(self.lengths[held], length), np.maximum(self.lengths[held], length)
        near = np.flatnonzero((self.components[held] != component) & (100 * smaller >= self.min_percent * larger))
        sizes = self.lengths[near] + length
        apart = np.bitwise_count(self.maps[near] ^ bits).sum(1)
        near = near[apart <= _most_apart(sizes - 2 * _least_overlap(sizes, self.min_percent))]
        if refuted:
            near = near[~np.isin(self.ids[near], refuted)]
        for other in np.unique(self.components[near]).tolist():
            for at in near[self.components[near] == other][:self.width]:
                yield min(number, int(self.ids[at])), max(number, int(self.ids[at]))
        if self.width > 1:
            return  # what looked alike has turned out to differ, so no pair stands for others
        for other in {self._component(own) for own in self.components[near].tolist()} - {component}:
            low, high = sorted((component, other))
            self.merged[high] = component = low
            self.components[held][self.components[held] == high] = low

    def hold(self, number: int, component: int, length: int, bits: bytes) -> None:
        if self.size == len(self.ids):
            self.ids, self.components, self.lengths, self.maps = (
                np.concatenate([old, np.zeros_like(old)]) for old in (self.ids, self.components, self.lengths, self.maps))
        at, self.size = self.size, self.size + 1
        self.ids[at], self.components[at], self.lengths[at] = number, self._component(component), length
        self.maps[at] = np.frombuffer(bits, np.uint64)


def _candidates(rows: DataFrame, maps: DataFrame, refuted: DataFrame, min_percent: int, width: int) -> DataFrame:
    """Distinct pairs (a, b) that may be links between components, enough to connect all that can be."""
    group = ["key", "part", "other"]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, meeting = None, None
        for batch in batches:
            found: list[tuple[int, int]] = []
            for *place, number, component, held, length, bits, past in zip(*(column.to_pylist() for column in batch)):
                if place != own:
                    own, meeting = place, _Meeting(min_percent, width)
                found.extend(meeting.pairs(number, component, length, bits, past or []))
                if held:
                    meeting.hold(number, component, length, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    past = (refuted.unionByName(refuted.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy(F.col("a").alias("id")).agg(F.collect_list("b").alias("past")))
    return checkpointed(rows.join(maps, "id").join(past, "id", "left")
                        .select(*group, "id", "component", "held", "n", "map", "past").repartition(*group)
                        .sortWithinPartitions(*group, F.desc("held"), "id").mapInArrow(meet, "a long, b long").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of the documents.

    Two documents are linked when 100 * shared shingles >= min_percent * all their shingles;
    a component's ID is the smallest ID that links reach.  Words are what stands between white
    space, with A-Z in lower case.  A document of fewer than ``shingle_words`` words has its
    whole sequence as one shingle; one without words, or without text, is linked with nothing.
    Rows without an ID share one null ID that counts as the smallest.
    """
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID)).alias("id"),
                             F.col(text_column).alias("text"))
    order = texts.sparkSession.sparkContext.broadcast(_Order(_counts(texts, shingle_words)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                shingles, owner = distinct_shingles(data, offsets, shingle_words)
                size = np.bincount(owner, minlength=end - begin)
                first = np.cumsum(size) - size
                prefix = np.where(size > 0, size - (min_percent * size + 99) // 100 + 1, 0)
                ordered = order.value.sort(shingles, owner)
                digests = [np.concatenate([[0], np.cumsum(mix(shingles + np.uint64(salt)))]).astype(np.uint64)
                           for salt in (11, 29)]
                high, low = (sums[first + size] - sums[first] for sums in digests)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, end - begin), pa.array(size.astype(np.int32)),
                     pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                     as_binary([ordered[a:a + n] for a, n in zip(first, prefix)]),
                     as_binary(list(_parity_maps(shingles, owner, len(size))))],
                    ["id", "n", "high", "low", "prefix", "map"])

    sets = checkpointed(texts.mapInArrow(
        summarise, "id long, n int, high long, low long, prefix binary, map binary"))
    # Equal sets are one from here on.
    classes = checkpointed(sets.filter("n > 0").groupBy("high", "low", "n").agg(
        F.min("id").alias("class"), F.min_by(F.struct("prefix", "map"), "id").alias("own"))
        .select("high", "low", "n", "class", "own.*"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                keys = [np.frombuffer(prefix, np.int64) for prefix in part.column("prefix").to_pylist()]
                times = [len(own) for own in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), pa.array(np.repeat(part.column("class").to_numpy(), times)),
                     pa.array(np.repeat(part.column("n").to_numpy(), times))], ["key", "id", "n"])

    keys = classes.select("class", "n", "prefix").mapInArrow(explode, "key long, id long, n int")
    members = crowded(keys, BLOCK_SHINGLES)
    maps = classes.select(F.col("class").alias("id"), "n", "map")
    links = refuted = texts.sparkSession.createDataFrame([], "a long, b long")
    rows, width = in_blocks(members), 1
    while True:
        pairs = _candidates(rows, maps, refuted, min_percent, width)
        if width > 1 and pairs.isEmpty():
            break
        linked = checkpointed(_verified(pairs, texts, order, shingle_words, min_percent))
        links = links.unionByName(linked)
        refuted = refuted.unionByName(pairs.join(linked, ["a", "b"], "left_anti"))
        found = connected_components(links)
        rows = checkpointed(still_apart(members, found, BLOCK_SHINGLES))
        width *= 4

    classes = classes.select("high", "low", F.col("n").alias("set_n"), "class")
    sets = sets.drop("prefix", "map")
    same = ((sets["high"] == classes["high"]) & (sets["low"] == classes["low"]) & (sets["n"] == classes["set_n"]))
    component = F.coalesce("component", "class", sets["id"])
    shown = lambda column: F.when(column != _NULL_ID, column)
    return (sets.join(classes, same, "left").join(found.withColumnRenamed("id", "class"), "class", "left")
            .select(shown(sets["id"]).alias(id_column), sets["n"].cast("long").alias("n_shingles"),
                    shown(component).alias("component_id")))


def _least_overlap(sizes, min_percent: int):
    """Shingles that two sets of this size together must share."""
    return -(-min_percent * sizes // (100 + min_percent))


def _verified(pairs: DataFrame, texts: DataFrame, order, words: int, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = MarkedIds(ids)

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = needed.filter(batch)
            for begin, end, data, offsets in text_slices(batch.column("text")):
                shingles, owner = distinct_shingles(data, offsets, words)
                edges = np.searchsorted(owner, np.arange(1, end - begin))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, end - begin),
                     as_binary(np.split(order.value.sort(shingles, owner), edges))], ["id", "grams"])

    sets = checkpointed(needed.with_mark(texts).mapInArrow(ordered, "id long, grams binary")
                        .join(ids, "id").dropDuplicates(["id"]))
    tasks = pairs.groupBy("a").agg(F.ceil(F.count("*") / TASK_COMPARISONS).alias("tasks"))
    pairs = pairs.join(tasks, "a").select("a", "b", F.pmod(F.xxhash64("b"), "tasks").cast("int").alias("replica"))
    rows = pairs.join(sets.withColumnRenamed("id", "b"), "b")
    hubs = pairs.select("a", "replica").distinct().join(sets.withColumnRenamed("id", "a"), "a")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = last = np.zeros(0, np.uint64)
        overlap = np.zeros(1, np.int64)
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in batch.to_pylist():
                grams = np.frombuffer(row["grams"], np.uint64)
                if not row["is_row"]:
                    hub, last, overlap = np.sort(grams), grams[:0], np.zeros(1, np.int64)
                    continue
                least = _least_overlap(len(hub) + len(grams), min_percent)
                # How far this set runs along the last one in the prefix tree.
                shared = min(len(last), len(grams))
                differs = np.flatnonzero(last[:shared] != grams[:shared])
                shared = int(differs[0]) if len(differs) else shared
                last = grams
                if overlap[shared] + len(grams) - shared < least:
                    overlap = overlap[:shared + 1]
                    last = grams[:shared]
                    continue  # the whole subtree is too far away
                at = np.minimum(np.searchsorted(hub, grams[shared:]), len(hub) - 1)
                overlap = np.concatenate([overlap[:shared + 1],
                                          overlap[shared] + np.cumsum(hub[at] == grams[shared:])])
                if overlap[-1] >= least:
                    found.append((row["a"], row["b"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    return stream_by(hubs, rows, ["a", "replica"], walk, "a long, b long", ("grams",))
