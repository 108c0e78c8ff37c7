"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by their turns and
dealt into shards by splitters, sampled conversations that range over the sorted order.  A node
can only lie in more than one shard if it is a prefix of a splitter, so the prefix tree of the
splitters, the skeleton, is sent to all tasks: a shard finishes every other node on its own and
gives partial aggregates for the skeleton's, which add up to the whole.

A conversation counts as one row of turn keys (48 bytes a turn), never as text, and equal
conversations, however many, are spread over shards by their IDs.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from crewscore.llm.shared import checkpointed

#: Turns in a shard, about; it keeps their nodes in memory.
SHARD_TURNS = 250_000
#: Conversations sampled for each splitter.
SAMPLES = 20
#: IDs in one piece of a list that shards share.
PIECE_IDS = 10_000

_KEY = 16
_NOTHING = hashlib.sha256().hexdigest()
_NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string"
_PARTS = f"{_NODE}, node long, parent_node long, shard int, piece int, ids string"


def turn_key(role: Column, text: Column) -> Column:
    """A turn's identity as 32 hex digits; a missing role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _KEY)


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): every conversation's turns in order, each as (key, n_bytes).

    A missing turn number comes first; turns with equal numbers, repeated rows among them, all
    count, in the order of their keys.  Rows without a conversation ID belong to none.
    """
    turn = F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key"),
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (turns.filter("conv_id IS NOT NULL").select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda own: F.struct(own["key"], own["n_bytes"])).alias("turns")))


class _Skeleton:
    """Splitters in order, and the number of each node on their paths; the root is node 0."""

    def __init__(self, splitters: list[tuple[bytes, int]]) -> None:
        self.splitters = splitters
        self.nodes: list[list[int]] = []
        last, nodes, count = b"", [0], 1
        for path, _ in splitters:
            shared = _common(last, path)
            nodes = nodes[:shared + 1] + list(range(count, count + len(path) // _KEY - shared))
            count = max(count, nodes[-1] + 1)
            self.nodes.append(nodes)
            last = path

    def border(self, number: int) -> tuple[bytes, list[int]] | None:
        return (self.splitters[number][0], self.nodes[number]) if 0 <= number < len(self.nodes) else None


def _common(left: bytes, right: bytes) -> int:
    """Turns that two paths begin with in common."""
    longest = min(len(left), len(right)) // _KEY
    if left[:longest * _KEY] == right[:longest * _KEY]:
        return longest
    return next(at for at in range(longest) if left[at * _KEY:(at + 1) * _KEY] != right[at * _KEY:(at + 1) * _KEY])


class _Node:
    """An open node of a shard.  ``below`` and ``above`` tell whether it lies on the shard's borders."""

    __slots__ = ("number", "below", "above", "n_bytes", "least", "convs", "children", "leaves", "saved",
                 "digest", "ids", "piece", "waiting")

    def __init__(self, number: int | None, below: bool, above: bool, n_bytes: int) -> None:
        self.number, self.below, self.above, self.n_bytes = number, below, above, n_bytes
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.digest, self.ids, self.piece, self.waiting = None, [], 0, []


class _Shard:
    """Builds one shard's nodes from its conversations in sorted order."""

    def __init__(self, skeleton: _Skeleton, number: int, out: list[tuple]) -> None:
        self.number, self.out = number, out
        self.lower, self.upper = skeleton.border(number - 1), skeleton.border(number)
        self.path = b""
        self.open = [_Node(0, self.lower is not None, self.upper is not None, 0)]

    def add(self, path: bytes, conversation: int, sizes: list[int]) -> None:
        shared = _common(self.path, path)
        while len(self.open) > shared + 1:
            self.close()
        for depth in range(shared + 1, len(sizes) + 1):
            parent, key = self.open[-1], path[(depth - 1) * _KEY:depth * _KEY]
            below, above = (on and border[0][(depth - 1) * _KEY:depth * _KEY] == key
                            for on, border in ((parent.below, self.lower), (parent.above, self.upper)))
            number = self.lower[1][depth] if below else self.upper[1][depth] if above else None
            self.open.append(_Node(number, below, above, sizes[depth - 1]))
        self.path = path
        node = self.open[-1]
        node.convs += 1
        node.least = conversation if node.least is None else min(node.least, conversation)
        if node.number is not None:
            node.ids.append(str(conversation))
            if len(node.ids) == PIECE_IDS:
                self.give_ids(node)
        elif node.digest is None:
            node.digest = hashlib.sha256(str(conversation).encode())
        else:
            node.digest.update(f",{conversation}".encode())

    def give_ids(self, node: _Node) -> None:
        self.out.append((None,) * 8 + (node.number, None, self.number, node.piece, ",".join(node.ids)))
        node.ids, node.piece = [], node.piece + 1

    def close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        parent = self.open[-1] if self.open else None
        first = not node.below  # no earlier shard has this node
        if first:
            node.leaves += not node.children
        elif node.children and len(self.lower[0]) == depth * _KEY:
            node.leaves -= 1  # earlier shards took it for a leaf
        node.saved += (node.convs - first) * node.n_bytes
        if parent is not None:
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
            parent.convs += node.convs
            parent.children += first
            parent.leaves += node.leaves
            parent.saved += node.saved
        for child in node.waiting:
            self.out.append((*child[:2], node.least, *child[3:]))
        own = (depth, node.least, None, node.convs, node.children, node.leaves, node.saved)
        if node.number is None:
            own += (node.digest.hexdigest() if node.digest else _NOTHING, None, parent.number, None, None, None)
            (parent.waiting if parent.number is None else self.out).append(own)
        else:
            if node.ids:
                self.give_ids(node)
            self.out.append((*own, None, node.number, parent and parent.number, self.number, None, None))


def _skeleton(paths: DataFrame, shards: int, conversations: int) -> _Skeleton:
    """Splitters that deal the conversations into about equal shards.

    The driver sees ``SAMPLES`` conversations for each shard, on average.
    """
    chance = min(1.0, SAMPLES * shards / max(conversations, 1))
    sample = sorted((bytes(row[0]), row[1]) for row in paths.select("path", "conv_id").sample(chance, 5).collect())
    places = {len(sample) * number // shards for number in range(1, shards)}
    return _Skeleton([sample[place] for place in sorted(places) if place < len(sample)])


def _batches(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for begin in range(0, len(rows), 10_000):
        columns = zip(*rows[begin:begin + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``conversations``: (conv_id, turns), see above.

    A node stands for the conversations that begin with its ``depth`` turns, the root (depth 0)
    for all of them, those without turns included.  ``conv_id`` is the smallest of them and names
    the node together with its depth; ``parent_conv_id`` names its parent and is null at the root.
    ``n_convs`` counts them, ``n_children`` the nodes one turn longer, ``n_leaves`` the childless
    nodes from here on.  ``saved_tokens`` adds up, from here on, the bytes of each node's last
    turn for every conversation but one: what a cache of shared openings need not process again.
    ``ends_sha256`` is the digest of the conversations that end here, as ascending decimal IDs
    joined by commas.  An ID that stands in several rows counts once for each.  A table without
    conversations has no nodes.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast("array<struct<key:string,n_bytes:bigint>>"))
    paths = checkpointed(conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, lambda turn: turn["key"]), "")).alias("path"),
        F.transform(turns, lambda turn: turn["n_bytes"]).alias("sizes")))
    count, length = paths.agg(F.count("*"), F.sum(F.size("sizes") + 1)).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (length or 0) // SHARD_TURNS)
    skeleton = spark.sparkContext.broadcast(_skeleton(paths, shards, count))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters = skeleton.value.splitters
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([bisect_left(splitters, key) for key in keys], pa.int32()))

    names = [field.split()[0] for field in _PARTS.split(", ")]
    types = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[field.split()[1]] for field in _PARTS.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, out = None, []
        for batch in batches:
            for path, conversation, sizes, number in zip(*(batch.column(name).to_pylist()
                                                           for name in ("path", "conv_id", "sizes", "shard"))):
                if shard is None or number != shard.number:
                    while shard is not None and shard.open:
                        shard.close()
                    shard = _Shard(skeleton.value, number, out)
                shard.add(path, conversation, sizes)
            yield from _batches(out, names, types)
            out.clear()
        while shard is not None and shard.open:
            shard.close()
        yield from _batches(out, names, types)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, sizes array<long>, shard int")
    parts = checkpointed(dealt.repartitionById(shards, F.col("shard"))
                         .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(build, _PARTS))

    # The skeleton's nodes: partial aggregates add up, and lists of IDs follow each other by shard.
    whole = parts.filter("node IS NOT NULL AND depth IS NOT NULL").groupBy("node").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_node").alias("parent_node"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, own, out = None, None, []
        for batch in batches:
            for number, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if number != node:
                    if own is not None:
                        out.append((node, own.hexdigest()))
                    node, own = number, hashlib.sha256(ids.encode())
                else:
                    own.update(f",{ids}".encode())
        if own is not None:
            out.append((node, own.hexdigest()))
        yield from _batches(out, ["node", "ends"], [pa.int64(), pa.string()])

    ends = (parts.filter("ids IS NOT NULL").select("node", "shard", "piece", "ids").repartition("node")
            .sortWithinPartitions("node", "shard", "piece").mapInArrow(digest, "node long, ends string"))
    parents = whole.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(_NOTHING)).alias("ends_sha256")]
    spanning = (whole.join(ends, "node", "left").join(parents, "parent_node", "left")
                .withColumnRenamed("above", "parent_conv_id"))
    local = parts.filter("node IS NULL")
    below_skeleton = (local.filter("parent_node IS NOT NULL").drop("parent_conv_id").join(parents, "parent_node")
                      .withColumnRenamed("above", "parent_conv_id"))
    return (local.filter("parent_node IS NULL").select(*columns)
            .unionByName(below_skeleton.select(*columns)).unionByName(spanning.select(*columns)))
