"""Scores texts with a language model that mixes predictions, learned from the training texts.

A text is read as its lower-cased words and an end, and all of them are turned into bits.  Those
that the training texts hold have a prefix code by their counts.  Each of its bits is predicted from
the counts alone, after the last word and after the last two words.  Rare words share codes, and
their exact counts tell how likely each is among those with its code.  Words that the training
texts lack are spelled: a prefix code turns their bytes into bits, predicted from the last one, two
and three bytes and the word so far.

What a context saw in the training texts is a table of bit counts, added up over all tasks; those
for spelling grow with the number of rare words, up to what a task can hold.  The predictions are
mixed in the logistic domain by weights that go on learning while the document is read; for
spelling they also depend on how well the word so far is known.  A word that the document held
before is more likely than its bits say.

Beside it stands a plain word-count model as a baseline.  Word counts grow with the corpus:
those that make up more than a millionth of it are sent to all tasks (at most 2**20 by
definition), and each text is joined to the counts of its other words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from crewscore.llm.shared import checkpointed
from crewscore.llm.textbytes import IS_SPACE, LOWER, mix, prefix_hash, span_hash, text_slices, word_hashes, words

CONTEXTS = 4
#: A table has eight slots for each word that teaches spelling, but at least and at most so many (log2).
TABLE_BITS = (19, 21)
#: Most bits of a word's code.  Each bit has as many cells (log2): the later it comes, the more nodes
#: share them, and the fewer are left to tell what came before.
CODE_BITS = 15
CELLS = CODE_BITS << CODE_BITS
#: Groups of rare words that are coded as one (log2).
SHARED_BITS = 12
#: What the counts alone weigh against those of a cell, in occurrences.
CELL_PRIOR = 20
#: First weights of a word's bits: from counts alone, after one word and after two.
FIRST_WORD_WEIGHTS = (0.2, 0.5, 0.3)
#: Words of a document after which the weights for its words are first updated, then after twice as
#: many each time, and how fast.
STEP_WORDS = 64
WORD_RATE = 0.03
#: Counts in one row while the tables are added up.
PART_COUNTS = 1 << 16
#: Partial sums of each part that one task adds up first.
BRANCHES = 32
#: At most so many words can each be a 2**-20th of all.
FREQUENT_WORDS = 1 << 20
PIECE_BYTES = 1 << 18
#: Bits of a document after which its weights are updated, and how fast.
STEP_BITS = 256
RATE = 0.002
#: First weights of the contexts, by how often the word so far was seen: never, rarely, often, very often.
FIRST_WEIGHTS = np.array([[0.15, 0.3, 0.6, 0.0], [0.05, 0.15, 0.4, 0.4],
                          [0.0, 0.05, 0.2, 0.75], [0.0, 0.0, 0.05, 0.95]], np.float32)

#: Occurrences in training from which a frequent word no longer teaches spelling: rare words, which
#: all do, show best how unseen ones look.
COMMON_FROM = 10
#: What the word counts weigh against the words that the document held so far: little, for texts
#: that repeat themselves, or much.  The document shows as it goes which suits it.
MEMORY_WORDS = (30, 3000)


class BitCode:
    """A prefix code for bytes: frequent bytes take few bits."""

    def __init__(self, counts: np.ndarray) -> None:
        heap = [(int(count) + 1, byte, byte) for byte, count in enumerate(counts)]
        heapq.heapify(heap)
        inner: list[tuple] = []
        while len(heap) > 1:
            (less, _, left), (more, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            inner.append((left, right))
            heapq.heappush(heap, (less + more, 255 + len(inner), 255 + len(inner)))
        paths: dict[int, list[tuple[int, int]]] = {heap[0][2]: []}
        for node in range(len(inner) - 1, -1, -1):
            for bit, child in enumerate(inner[node]):
                paths[child] = paths[256 + node] + [(node, bit)]
        self.lengths = np.array([len(paths[byte]) for byte in range(256)])
        self.nodes = np.zeros((256, self.lengths.max()), np.int64)
        self.bits = np.zeros((256, self.lengths.max()), np.int8)
        for byte in range(256):
            for depth, (node, bit) in enumerate(paths[byte]):
                self.nodes[byte, depth], self.bits[byte, depth] = node, bit


class WordCode:
    """A prefix code for words by their counts: frequent words take few bits.

    Words stand in a line from the most frequent on, each as wide as its share, and every bit halves
    the line.  Words that the last bit leaves together share a code; ``totals`` are the counts of all
    with a word's code.  ``places`` on the line also tell contexts apart: the first bits do for frequent words.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
        own = counts[order]
        before = np.cumsum(own) - own
        lengths = np.minimum(np.ceil(np.log2(own.sum() / own)), CODE_BITS).astype(np.int64)
        places = (before / own.sum() * 2.0 ** 31).astype(np.int64) >> 31 - lengths << 31 - lengths
        ends = places >> 31 - CODE_BITS
        self.held = np.bincount(ends, own, 1 << CODE_BITS)
        self.lengths, self.places, self.totals = (np.zeros(len(counts), kind) for kind in (np.int8, np.int32, float))
        self.lengths[order], self.places[order], self.totals[order] = lengths, places, self.held[ends]

    def contexts(self, codes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """For each word of the documents, what came before: one word, and two with their bits in turn."""
        last = np.zeros((2, len(codes)), np.int64)
        for distance, own in enumerate(last, 1):
            own[distance:] = np.where(place[distance:] >= distance, self.places[codes[:-distance]], 0)
        spread = last >> 15
        for step, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            spread = (spread | spread << step) & mask
        return np.stack([last[0], (spread[0] << 1 | spread[1]) >> 1]).astype(np.int32)

    @staticmethod
    def cells(depth: int, places: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The first cell of each word's node at the depth, its cells by context, and the next bit."""
        node = places >> 31 - depth << CODE_BITS - depth
        return node, [node + (context >> 31 - CODE_BITS + depth) for context in contexts], places >> 30 - depth & 1

    def log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Log odds of a bit by depth and cell: from the word counts, and from each context's own,
        which the word counts help out where they are few."""
        odds = np.zeros((1 + len(counts), CODE_BITS, 1 << CODE_BITS), np.float32)
        for depth in range(CODE_BITS):
            sides = self.held.reshape(2 << depth, -1).sum(1).reshape(-1, 2) + 1e-6
            shares = np.repeat(sides / sides.sum(1, keepdims=True), 1 << CODE_BITS - depth, axis=0)
            for own, seen in zip(odds, [0, *counts[:, depth]]):
                zeros, ones = (seen + CELL_PRIOR * shares).T
                own[depth] = np.log(ones / zeros)
        return np.clip(odds, -20, 20)


def spelled(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen words of each document in lower case, a space after each; with offsets."""
    starts, ends, first = words(data, offsets)
    lengths, n_words = ends - starts, np.diff(first)
    document = np.repeat(np.arange(len(n_words)), n_words)
    sizes = np.bincount(document[chosen], lengths[chosen] + 1, len(n_words)).astype(np.int64)
    text = np.full(sizes.sum(), ord(" "), np.uint8)
    word = np.repeat(np.arange(chosen.sum()), lengths[chosen])
    letters = np.repeat(chosen, lengths)
    text[np.arange(len(word)) + word] = LOWER[data[~IS_SPACE[data]][letters]]
    return text, np.concatenate([[0], np.cumsum(sizes)])


def _bit_slots(code: BitCode, table_bits: int, text: np.ndarray, edges: np.ndarray, begin: int, end: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(byte number, bit, table slots by context) of the bits of text[begin:end]."""
    sums = prefix_hash(text)
    at = np.arange(begin, end)
    start = edges[np.searchsorted(edges, at, side="right") - 1]
    spaces = np.maximum.accumulate(np.where(text[:end] == ord(" "), np.arange(end) + 1, 0))
    word = np.maximum(np.where(at > 0, spaces[at - 1], 0), start)
    known = [span_hash(sums, np.maximum(at - size, start), at) for size in (1, 2, 3)] + [span_hash(sums, word, at)]
    lengths = code.lengths[text[begin:end]]
    owner = np.repeat(np.arange(end - begin), lengths)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    byte = text[begin:end][owner]
    node = code.nodes[byte, depth].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    slots = np.stack([((context[owner] + node) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - table_bits))
                      .astype(np.int32) for context in known])
    return owner + begin, code.bits[byte, depth], slots


@dataclass
class Model:
    code: BitCode
    table_bits: int
    stretched: np.ndarray
    seen: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray
    words: WordCode
    odds: np.ndarray
    word_rate: float
    unseen: float

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers among the frequent ones (else -1), and their counts in training (else 0)."""
        if not len(self.frequent):
            return np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        found = self.frequent[at] == hashes
        return np.where(found, at, -1), np.where(found, self.counts[at], 0)

    def with_ends(self, hashes: np.ndarray, number: np.ndarray, seen: np.ndarray, first: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes, documents and places of all words and ends, and which are words.

        After the codes of frequent words come those that rare ones share, the end and one without bits
        for unseen words.
        """
        n, end = len(first) - 1, len(self.frequent) + (1 << SHARED_BITS)
        shares = len(self.frequent) + (hashes & np.uint64((1 << SHARED_BITS) - 1)).astype(np.int64)
        document = np.repeat(np.arange(n), np.diff(first) + 1)
        is_word = np.ones(len(document), bool)
        is_word[first[1:] + np.arange(n)] = False
        codes = np.full(len(document), end)
        codes[is_word] = np.where(number >= 0, number, np.where(seen, shares, end + 1))
        return codes, document, np.arange(len(document)) - (first[:-1] + np.arange(n))[document], is_word

    def trained(self, hashes: np.ndarray, rare: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """As ``known``, with the counts of all words; ``rare`` has those of the texts' words that are not frequent."""
        number, counts = self.known(hashes)
        pairs = rare.flatten()
        if len(pairs):
            own, pair = np.unique(pairs.field("word").to_numpy().view(np.uint64), return_index=True)
            others = np.flatnonzero(number < 0)
            at = np.minimum(np.searchsorted(own, hashes[others]), len(own) - 1)
            held = own[at] == hashes[others]
            counts[others[held]] = pairs.field("trained").to_numpy()[pair[at[held]]]
        return number, counts

    def bits(self, text: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Bits that each byte of the spelled texts costs."""
        n = len(edges) - 1
        weights = np.tile(FIRST_WEIGHTS, (n, 1, 1)).reshape(-1, CONTEXTS)
        costs = np.zeros(len(text))
        for begin in range(0, len(text), PIECE_BYTES):  # nothing, if no word is spelled
            byte, bit, slots = _bit_slots(
                self.code, self.table_bits, text, edges, begin, min(begin + PIECE_BYTES, len(text)))
            document = np.searchsorted(edges, byte, side="right") - 1
            inputs = np.stack([table[own] for table, own in zip(self.stretched, slots)], axis=1)
            group = document * len(FIRST_WEIGHTS) + self.seen[slots[-1]]
            opens = np.searchsorted(document, np.arange(n))
            step = (np.arange(len(byte)) - opens[document]) // STEP_BITS
            order = np.argsort(step, kind="stable")
            borders = np.searchsorted(step[order], np.arange(step.max() + 2))
            document, inputs, group = document[order], inputs[order], group[order]
            sign, chance = 2.0 * bit[order] - 1, np.empty(len(order))
            for low, high in zip(borders[:-1], borders[1:]):
                own, given = group[low:high], inputs[low:high]
                score = np.einsum("ij,ij->i", weights[own], given) * sign[low:high]
                odds = np.exp(np.clip(score, -30, 30))
                miss = 1 / (1 + odds)
                chance[low:high] = odds * miss
                push = miss * sign[low:high] * RATE
                active, number = np.unique(own, return_inverse=True)
                for context in range(CONTEXTS):
                    weights[active, context] += np.bincount(number, push * given[:, context], len(active))
            costs += np.bincount(byte[order], -np.log2(chance), len(text))
        return costs

    def word_chances(self, codes: np.ndarray, own_counts: np.ndarray, document: np.ndarray, place: np.ndarray
                     ) -> np.ndarray:
        """Natural logarithm of each word's probability, by the bits of its code."""
        contexts = self.words.contexts(codes, place)
        lengths, places = self.words.lengths[codes], self.words.places[codes]
        chances = np.log(np.maximum(own_counts, 1) / np.maximum(self.words.totals[codes], 1))
        weights = np.repeat(np.array(FIRST_WORD_WEIGHTS)[:, None], document[-1] + 1, axis=1)
        step = np.log2(1 + place / STEP_WORDS).astype(np.int8)
        order = np.lexsort((-lengths, step))  # longest codes first, so that those with a next bit stand together
        for own in np.split(order, np.flatnonzero(np.diff(step[order])) + 1):
            group, at, before, ends = document[own], places[own], contexts[:, own], -lengths[own]
            weight = weights[:, group].astype(np.float32)
            cost, slopes = np.zeros(len(own), np.float32), np.zeros(weight.shape, np.float32)
            for depth in range(-ends[0]):
                n = np.searchsorted(ends, -depth)
                node, cells, bit = self.words.cells(depth, at[:n], before[:, :n])
                sign = (2 * bit - 1).astype(np.float32)
                given = [odds[depth][cell] * sign for odds, cell in zip(self.odds, [node, *cells])]
                score = sum(factor[:n] * value for factor, value in zip(weight, given))
                against = np.exp(-np.clip(score, -30, 30))
                cost[:n] += np.log(1 + against)
                miss = against / (1 + against)
                for slope, value in zip(slopes, given):
                    slope[:n] += miss * value
            chances[own] -= cost
            speed = self.word_rate / np.maximum(np.bincount(group, minlength=weights.shape[1]), 1)
            for total, slope in zip(weights, slopes):
                total += speed * np.bincount(group, slope, len(total))
        return chances

    def log_chances(self, data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, first: np.ndarray,
                    number: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each document's log10 probability."""
        strange = counts == 0
        codes, document, place, is_word = self.with_ends(hashes, number, ~strange, first)
        at = np.flatnonzero(is_word)
        own_counts = self.words.counts[codes]
        own_counts[at] = counts
        # Logarithms, since no float can hold the chance of a long unseen word.
        general = np.log(1 - self.unseen) + self.word_chances(codes, own_counts, document, place)
        text, edges = spelled(data, offsets, strange)
        sums = np.concatenate([[0], np.cumsum(self.bits(text, edges))])
        ends = np.flatnonzero(text == ord(" ")) + 1
        costs = np.diff(sums[np.concatenate([[0], ends])])
        general[at[strange]] = np.log(self.unseen) - costs * np.log(2)
        # How often the document held each word before.
        own = np.zeros(len(codes), np.uint64)
        own[at] = hashes
        order = np.lexsort((own, document))
        opens = np.ones(len(order), bool)
        opens[1:] = (own[order][1:] != own[order][:-1]) | (document[1:] != document[:-1])
        before = np.empty(len(order))
        before[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
        held = np.log(before, out=np.full(len(before), -np.inf), where=before > 0)
        near, far = (np.logaddexp(held, np.log(weight) + general) - np.log(place + weight) for weight in MEMORY_WORDS)
        gain = np.concatenate([[0], np.cumsum(near - far)])
        trust = 1 / (1 + np.exp(-np.clip(gain[:-1] - gain[np.arange(len(place)) - place] - 2, -6, 6)))
        both = np.logaddexp(np.log(trust) + near, np.log(1 - trust) + far)
        return np.bincount(document, both / np.log(10), len(first) - 1)


def _packed(counts: np.ndarray) -> bytes:
    """All lowest bytes, then all next ones and so on: mostly zeros in a row, which compress well."""
    return counts.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]


def _added(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of count arrays by key; a task holds one sum and one array at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        row = lambda: pa.RecordBatch.from_pydict({"part": pa.array([key[0]], pa.int32()), "branch": pa.array(
            [key[1]], pa.int32()), "counts": pa.array([_packed(total)], pa.binary())})
        for batch in batches:
            for part, branch, counts in zip(*(batch.column(name).to_pylist() for name in ("part", "branch", "counts"))):
                own = (part, branch if "branch" in keys else 0)
                if own != key:
                    if key is not None:
                        yield row()
                    key, total = own, np.zeros(PART_COUNTS, np.int64)
                total += _unpacked(counts)
        if key is not None:
            yield row()

    return (parts.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(add, "part int, branch int, counts binary"))


def _tables(texts: DataFrame, model: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Counts of 0 and 1 bits in the training texts: of their rare words' spelling by context and
    slot, and of all words' codes by context and cell."""
    size = 2 << model.value.table_bits
    shape = (CONTEXTS * size + 4 * CELLS) // PART_COUNTS, PART_COUNTS

    def split(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spelling, coded = np.split(totals.reshape(-1), [CONTEXTS * size])
        return spelling.reshape(CONTEXTS, size), coded.reshape(2, CODE_BITS, -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, totals, number = model.value, np.zeros(shape, np.int64), 0
        spelling, coded = split(totals)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                frequent, counts = own.known(hashes)
                text, edges = spelled(data, offsets, counts < COMMON_FROM)
                number += len(data) + 1
                for begin in range(0, len(text), PIECE_BYTES):
                    _, bit, slots = _bit_slots(
                        own.code, own.table_bits, text, edges, begin, min(begin + PIECE_BYTES, len(text)))
                    for total, slot in zip(spelling, slots):
                        total += np.bincount(slot * 2 + bit, minlength=size)
                codes, _, place, _ = own.with_ends(hashes, frequent, np.ones(len(hashes), bool), first)
                lengths = own.words.lengths[codes]
                order = np.argsort(-lengths, kind="stable")
                ends = -lengths[order]
                places, contexts = own.words.places[codes[order]], own.words.contexts(codes, place)[:, order]
                for depth in range(lengths.max(initial=0)):
                    n = np.searchsorted(ends, -depth)
                    _, cells, bit = own.words.cells(depth, places[:n], contexts[:, :n])
                    for total, cell in zip(coded[:, depth], cells):
                        total += np.bincount(cell * 2 + bit, minlength=len(total))
        if number:
            for part, counts in enumerate(totals):
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "branch": pa.array([number % BRANCHES], pa.int32()),
                    "counts": pa.array([_packed(counts)], pa.binary())})

    parts = texts.filter("not held_out").mapInArrow(count, "part int, branch int, counts binary")
    totals = np.zeros(shape, np.int64)
    for row in _added(_added(parts, ["part", "branch"]), ["part"]).toLocalIterator():
        totals[row["part"]] += _unpacked(row["counts"])
    spelling, coded = split(totals)
    return spelling.reshape(CONTEXTS, -1, 2), coded.reshape(2, CODE_BITS, -1, 2)


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, trained): each word's count in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(data, offsets)[0] for _, _, data, offsets in text_slices(batch.column("text"))]
            values, number = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(number)], ["word", "trained"])

    return (texts.filter("not held_out").mapInArrow(count, "word long, trained long")
            .groupBy("word").agg(F.sum("trained").alias("trained")))


def _with_rare_counts(texts: DataFrame, counts: DataFrame, model: Broadcast) -> DataFrame:
    """The texts with ``rare``: training counts of their words that are not frequent but were seen."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for begin, end, data, offsets in text_slices(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                rare = model.value.known(hashes)[0] < 0
                owner, word = np.repeat(keys[begin:end], np.diff(first))[rare], hashes[rare].view(np.int64)
                order = np.lexsort((word, owner))
                owner, word = owner[order], word[order]
                new = np.ones(len(order), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(owner[new]), pa.array(word[new])], ["key", "word"])

    # Texts that share a key get the counts of all their words, which are the same for every text.
    keyed = texts.withColumn("key", F.xxhash64("id", "text"))
    rare = (keyed.select("key", "text").mapInArrow(find, "key long, word long")
            .join(counts, "word")
            .groupBy("key").agg(F.collect_set(F.struct("word", "trained")).alias("rare")))
    return keyed.join(rare, "key", "left").drop("key")


def _byte_counts(texts: DataFrame) -> np.ndarray:

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(256, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                totals += np.bincount(LOWER[data], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(totals)], ["byte", "n"])

    totals = np.zeros(256, np.int64)
    for row in (texts.filter("not held_out").mapInArrow(count, "byte long, n long")
                .groupBy("byte").agg(F.sum("n").alias("n")).collect()):
        totals[row["byte"]] = row["n"]
    return totals


def score_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                held_out_column: str = "held_out") -> DataFrame:
    """Log probabilities of all texts under models learned from those that are not held out.

    Returns for every row the ID, held_out, n_tokens (its words and one end), n_known (those
    seen in training), train_tokens, base_score and score (log10 probabilities under word counts
    with one added to each, and under the mixed model) and bits_per_byte of the text and its end.  A
    missing text is empty and has only its end; a row whose held_out is missing is trained on.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.coalesce(held_out_column, F.lit(False)).alias("held_out"))
    ends = texts.filter("not held_out").count()
    counts = checkpointed(_word_counts(texts))
    trained, kinds, once = counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count("*"), F.count_if(F.col("trained") == 1)).first()
    tokens_trained = trained + ends
    total = tokens_trained + kinds + (ends > 0) + 1
    often = F.col("trained") * FREQUENT_WORDS >= trained
    frequent = counts.filter(often).toArrow()
    values = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(values)
    known = frequent.column("trained").to_numpy()[order]
    shared = np.zeros(1 << SHARED_BITS, np.int64)
    for code, n in (counts.filter(~often).groupBy(F.col("word").bitwiseAND(F.lit(len(shared) - 1)))
                    .agg(F.sum("trained")).collect()):
        shared[code] = n
    teaching = kinds - int((known >= COMMON_FROM).sum())
    least, most = TABLE_BITS
    model = Model(
        BitCode(_byte_counts(texts)), min(max((8 * teaching).bit_length(), least), most), np.zeros(0), np.zeros(0),
        values[order], known, WordCode(np.concatenate([known, shared, [max(ends, 1), 0]])), np.zeros(0),
        WORD_RATE, (once + 1) / (tokens_trained + 2))  # unseen words are about as likely as those seen once
    send = texts.sparkSession.sparkContext.broadcast
    first_model = send(model)
    tables, coded = _tables(texts, first_model)
    texts = _with_rare_counts(texts, counts.filter(~often), first_model)
    model = send(replace(
        model, odds=model.words.log_odds(coded), seen=np.digitize(tables[-1].sum(1), (1, 16, 256)).astype(np.int8),
        stretched=np.stack([np.log((table[:, 1] + 0.2) / (table[:, 0] + 0.2)).astype(np.float32) for table in tables])))
    floor = float(np.log10(total))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                document = np.repeat(np.arange(end - begin), np.diff(first))
                number, count = own.trained(hashes, batch.column("rare").slice(begin, end - begin))
                add = lambda values: np.bincount(document, values, end - begin)
                tokens = np.diff(first) + 1
                base = add(np.log10(count + 1.0)) + np.log10(ends + 1.0) - tokens * floor
                chance = own.log_chances(data, offsets, hashes, first, number, count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, end - begin), batch.column("held_out").slice(begin, end - begin),
                     pa.array(tokens), pa.array(add(count > 0).astype(np.int64) + (ends > 0)), pa.array(base),
                     pa.array(chance), pa.array(-chance / np.log10(2) / (np.diff(offsets) + 1))],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"])

    kind = documents.schema[id_column].dataType.simpleString()
    return texts.mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
               "bits_per_byte double").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known",
        F.lit(tokens_trained).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")
