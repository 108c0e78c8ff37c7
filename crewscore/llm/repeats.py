"""Finds long byte strings that occur more than once anywhere, and removes them.

A document is read through windows of ``length`` bytes.  Every window is assigned to its
smallest 64-byte gram (by hash), so equal windows meet under the same gram wherever they are,
and neighbouring windows with the same gram travel as one segment: about one row per 70 bytes,
with hashes instead of text.  A segment whose exact content occurs again is repeated throughout.
Only where segments share a gram but differ, at the edges of repeated passages, are their bytes
fetched: they are sorted as suffixes, and the previous and next smaller position within equal
factors tell whether a window occurred before.  Where too many segments share a gram to be sorted
together, as around a passage that much of the corpus quotes, their windows are hashed and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crewscore.llm.shared import checkpointed, free_name
from crewscore.llm.textbytes import prefix_hash, span_hash, text_slices

GRAM_BYTES = 64
#: Bytes of segments sorted at once; the segments of one gram stay together, or are not sorted if they have more.
SORT_BYTES = 2 << 20

_SEGMENT = "gram long, content long, id long, start int, windows int, loops boolean"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, start, windows, gram, content, loops) of every segment in a slice of texts.

    ``loops`` marks segments that hold their gram twice, which may repeat within themselves.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    sums, grams = prefix_hash(data), len(data) - GRAM_BYTES + 1
    hashes = span_hash(sums, np.arange(grams), np.arange(GRAM_BYTES, len(data) + 1))
    width = length - GRAM_BYTES + 1
    smallest = _sliding_minimum(hashes, width)
    at = np.arange(len(smallest))
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = offsets[row + 1] - at >= length
    change = np.ones(len(at), bool)
    change[1:] = (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    start = np.flatnonzero(change & inside)
    borders = np.append(np.flatnonzero(change | ~inside), len(at))
    end = borders[np.searchsorted(borders, start, side="right")]
    gram = smallest[start]
    steps = np.arange(width)
    loops = np.zeros(len(start), bool)
    for part in np.array_split(np.arange(len(start)), len(start) // 4096 + 1):
        first = hashes[start[part, None] + steps] == gram[part, None]
        last = hashes[end[part, None] - 1 + steps] == gram[part, None]
        loops[part] = (first.sum(1) > 1) | (last.sum(1) > 1) | (
            start[part] + first.argmax(1) != end[part] - 1 + last.argmax(1))
    content = span_hash(sums, start, end - 1 + length)
    return row[start], start - offsets[row[start]], end - start, gram, content, loops


def suffix_classes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of all positions by their first ``length`` bytes, and each one's class.

    Classes are numbered in suffix order; positions in one class agree in all ``length`` bytes.
    Built by prefix doubling; past the end of the data follow zero bytes.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for step in range(8):
        keys = keys << np.uint64(8) | padded[step:step + len(data)]
    known = 8
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        steps = np.concatenate([[False], ranked[1:] != ranked[:-1]])
        classes = np.empty(len(data), np.int64)
        classes[order] = np.cumsum(steps)
        if known >= length:
            return order, classes
        shift = min(known, length - known)
        later = np.zeros(len(data), np.int64)
        later[:len(data) - shift] = classes[shift:] + 1
        keys = classes * (len(data) + 1) + later
        known += shift


def _repeated_windows(group: dict[str, np.ndarray], texts: list[bytes], length: int, keep_first: bool,
                      apart: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, first window, windows) of the runs of repeated windows in fetched segments.

    ``apart`` asks for windows that two documents hold.
    """
    sizes = np.array([len(text) for text in texts])
    base = np.cumsum(sizes) - sizes
    order, classes = suffix_classes(np.frombuffer(b"".join(texts), np.uint8), length)
    owner = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(owner)) - base[owner]
    valid = offset < group["windows"][owner]
    order = order[valid[order]]
    # Number positions by document and place, so that smaller means earlier in the corpus.
    place = np.empty(len(owner), np.int64)
    place[np.lexsort((group["start"][owner] + offset, group["id"][owner]))] = np.arange(len(owner))
    opens = np.flatnonzero(np.concatenate([[True], np.diff(classes[order]) != 0]))
    members = np.diff(np.append(opens, len(order)))
    if keep_first:
        earliest = np.minimum.reduceat(place[order], opens)
        found = place[order] > np.repeat(earliest, members)
    else:
        ids = group["id"][owner[order]]
        again = members > 1
        if apart and len(order):
            again = np.minimum.reduceat(ids, opens) < np.maximum.reduceat(ids, opens)
        found = np.repeat(again, members) | (group["n"][owner[order]] > 1)
    hit = np.zeros(len(owner) + 1, bool)
    hit[order[found]] = True
    begins = hit[:-1].copy()
    begins[1:] &= ~(hit[:-2] & (owner[1:] == owner[:-1]))
    first = np.flatnonzero(begins)
    stops = np.flatnonzero(hit[:-1] & (~hit[1:] | np.append(begins[1:], True)))
    return group["id"][owner[first]], group["start"][owner[first]] + offset[first], stops - first + 1


def remove_repeats(documents: DataFrame, length: int = 200, keep_first: bool = True,
                   id_column: str = "doc_id", text_column: str = "text",
                   group_column: str | None = None) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also occurs earlier.

    Earlier means in a smaller ID, or before it in the same document; with ``keep_first`` off,
    all copies go, the first one too.  Strings are judged on the input texts as UTF-8 and never
    cross documents.  Returns all columns but the text, and ``kept`` (the remaining bytes, which
    may cut a character in two), ``n_bytes``, ``n_removed`` and ``n_spans``.  A missing text is
    empty.  Rows that share an ID are taken for one document: what goes in one goes in all.

    With a ``group_column``, only strings that another document of the same group holds count.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    key = free_name(documents, "repeat_id")
    null_id = F.lit(-(1 << 63))
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), null_id).alias("id"),
                             F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                             (F.lit(0) if group_column is None else F.xxhash64(group_column))
                             .cast("long").alias("salt"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            salts = batch.column(2).to_numpy(zero_copy_only=False).view(np.uint64)
            for first, _, data, offsets in text_slices(batch.column(1)):
                row, start, windows, gram, content, loops = segments(data, offsets, length)
                gram, content = gram + salts[first + row], content + salts[first + row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(ids[first + row]), pa.array(start.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(loops)],
                    ["gram", "content", "id", "start", "windows", "loops"])

    found = texts.mapInArrow(cut, _SEGMENT)
    copies_found = F.count("*")
    if group_column is not None:
        copies_found = F.when(F.min("id") == F.max("id"), 1).otherwise(copies_found)
    contents = found.groupBy("gram", "content").agg(
        copies_found.alias("n"), F.min(F.struct("id", "start", "windows")).alias("first"),
        F.max("loops").alias("loops"))
    shared = contents.groupBy("gram").agg(
        F.sum("n").alias("uses"), F.count("*").alias("kinds"),
        (F.sum(F.col("first.windows") + F.lit(length - 1).cast("long")) > SORT_BYTES).alias("crowded"))
    shared = shared.filter("uses > 1").drop("uses")
    repeated = checkpointed(contents.join(shared, "gram", "left").filter("n > 1 or kinds > 1 or loops"))

    copies = (found.drop("loops").join(
        repeated.filter("n > 1").select("gram", "content", F.col("first.id").alias("first_id"),
                                        F.col("first.start").alias("first_start")), ["gram", "content"])
        .filter(F.lit(not keep_first) | (F.col("id") != F.col("first_id"))
                | (F.col("start") != F.col("first_start"))).select("id", "start", "windows"))

    differing = repeated.filter("kinds > 1 or loops").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    wanted = (differing.filter("not crowded")
              .groupBy(F.col("first.id").alias("id"))
              .agg(F.collect_list(F.struct("gram", "n", "first.start", "first.windows")).alias("wanted")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                parts = batch.column("wanted")[row].as_py()
                yield pa.RecordBatch.from_pylist(
                    [part | {"id": batch.column("id")[row].as_py(),
                             "piece": text[part["start"]:part["start"] + part["windows"] + length - 1]}
                     for part in parts], _PIECE)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush(table: pa.Table) -> pa.RecordBatch:
            numbers = {name: table.column(name).to_numpy() for name in ("id", "n", "start", "windows")}
            ids, start, windows = _repeated_windows(numbers, table.column("piece").to_pylist(),
                                                    length, keep_first, group_column is not None)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
                ["id", "start", "windows"])

        for batch in batches:
            held.append(batch)
            size += batch.column("piece").nbytes
            if size >= SORT_BYTES:
                table = pa.Table.from_batches(held)
                grams = table.column("gram").to_numpy()
                end = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on
                if end:
                    for part in _by_size(table.slice(0, end)):
                        yield flush(part)
                    held = table.slice(end).combine_chunks().to_batches()
                    size = sum(part.column("piece").nbytes for part in held)
        if held and sum(map(len, held)):
            for part in _by_size(pa.Table.from_batches(held)):
                yield flush(part)

    pieces = texts.drop("salt").join(wanted, "id").mapInArrow(
        fetch, "gram long, n long, start int, windows int, id long, piece binary")
    edges = (pieces.repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(sort, "id long, start int, windows int"))
    found_again = copies.unionByName(edges)
    crowded = differing.filter("crowded")
    if not crowded.isEmpty():
        found_again = found_again.unionByName(
            _counted_windows(texts, crowded, length, keep_first, group_column is not None))
    spans = found_again.groupBy("id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + length - 1).alias("end")))
        .alias("spans"))
    return _without(documents, texts, spans, key, id_column, text_column)


def _counted_windows(texts: DataFrame, crowded: DataFrame, length: int, keep_first: bool, apart: bool) -> DataFrame:
    """(id, start, windows) of the repeated windows in segments whose grams have too many to sort.

    Equal windows share their gram, so all that could be equal are among these.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column("text")[row].as_py().encode(), np.uint8)
                start = np.concatenate([np.arange(part["start"], part["start"] + part["windows"])
                                        for part in batch.column("wanted")[row].as_py()])
                start = start[start + length <= len(data)]
                window = span_hash(prefix_hash(data), start, start + length)
                window += np.uint64(batch.column("salt")[row].as_py() % (1 << 64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), pa.array(np.full(len(start), batch.column("id")[row].as_py())),
                     pa.array(start.astype(np.int32))], ["window", "id", "start"])

    wanted = crowded.groupBy(F.col("first.id").alias("id")).agg(
        F.collect_list(F.struct("first.start", "first.windows")).alias("wanted"))
    windows = checkpointed(texts.join(wanted, "id").mapInArrow(cut, "window long, id long, start int"))
    again = F.min("id") < F.max("id") if apart else F.count("*") > 1
    repeated = windows.groupBy("window").agg(
        again.alias("again"), F.min(F.struct("id", "start")).alias("earliest")).filter("again")
    return (windows.join(repeated, "window")
            .filter(F.lit(not keep_first) | (F.struct("id", "start") > F.col("earliest")))
            .select("id", "start", F.lit(1).alias("windows")))


_PIECE = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("start", pa.int32()),
                    ("windows", pa.int32()), ("id", pa.int64()), ("piece", pa.binary())])


def _by_size(table: pa.Table) -> Iterator[pa.Table]:
    """Parts of about SORT_BYTES that keep each gram's rows together; rows are in gram order."""
    grams = table.column("gram").to_numpy()
    sizes = np.cumsum([len(piece) for piece in table.column("piece").to_pylist()])
    begin = 0
    while begin < len(grams):
        before = sizes[begin - 1] if begin else 0
        end = max(int(np.searchsorted(sizes, before + SORT_BYTES)), begin + 1)
        end = int(np.searchsorted(grams, grams[min(end, len(grams)) - 1], side="right"))
        yield table.slice(begin, end - begin)
        begin = end


def _without(documents: DataFrame, texts: DataFrame, spans: DataFrame, key: str, id_column: str,
             text_column: str) -> DataFrame:
    """The documents without the text column, and what is left of each text."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, parts, at, runs = text.encode(), [], 0, 0
                reach = -1
                for span in sorted(spans or (), key=lambda span: span["start"]):
                    if span["start"] > reach:
                        parts.append(data[at:span["start"]])
                        runs += 1
                    reach = at = max(reach, span["end"])
                parts.append(data[at:])
                rest = b"".join(parts)
                kept.append(rest)
                counts.append((len(data), len(data) - len(rest), runs))
            columns = [pa.array(column, pa.int64()) for column in zip(*counts)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), *columns],
                ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    left = texts.drop("salt").join(spans, "id", "left").mapInArrow(
        strip, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    others = [name for name in documents.columns
              if name not in (id_column, text_column, "kept", "n_bytes", "n_removed", "n_spans")]
    if not others:
        return left.select(F.when(F.col("id") != -(1 << 63), F.col("id")).alias(id_column),
                           "kept", "n_bytes", "n_removed", "n_spans")
    rest = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias(key),
                            id_column, *others)
    return rest.join(left.withColumnRenamed("id", key).dropDuplicates([key]), key).drop(key)
