"""Finds benchmark items inside training documents: BM25 retrieval, then an overlap check.

The items, not the documents, are indexed: for each word the items that hold it with their BM25
impacts, and for each word and block of items the largest impact.  Documents are read as
overlapping passages, each of which is a query.  As in block-max WAND, the block maxima bound
what a passage can score, so nearly all passages end after one sum, and only the postings of
blocks that can reach their threshold are scored.  The threshold of an item is the lowest score
of any passage that holds enough of its word sequences, so no such passage is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from crewscore.llm.shared import free_name
from crewscore.llm.textbytes import shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
#: Items indexed and broadcast together, and most bytes of their texts; more take more passes.
INDEX_ITEMS = 2000
INDEX_BYTES = 4 << 20
BLOCK_ITEMS = 32
K1, B = 1.2, 0.75

LEAKS = "array<struct<item_id: long, score: double, overlap: double, question_overlap: double, answer_overlap: double>>"


class ItemIndex:
    """Block-max inverted index of some benchmark items, with their word sequences."""

    def __init__(self, items: list[tuple[int | None, str]], min_overlap: float) -> None:
        self.min_overlap = min_overlap
        column = pa.array([text for _, text in items], pa.string())
        _, _, data, offsets = next(text_slices(column, 1 << 40))
        hashes, first = word_hashes(data, offsets)
        # Items of similar length share a block, so that its bounds are tight.
        order = np.argsort(np.diff(first), kind="stable")
        self.ids = [items[number][0] for number in order]
        words = [hashes[first[number]:first[number + 1]] for number in order]
        lengths = np.array([len(own) for own in words])
        blocks = np.arange(0, len(words), BLOCK_ITEMS)
        self.strides = np.maximum.reduceat(lengths, blocks)
        self.terms, term = np.unique(np.concatenate(words), return_inverse=True)
        owner = np.repeat(np.arange(len(words)), lengths)
        pairs, counts = np.unique(term * len(words) + owner, return_counts=True)
        term, self.items = pairs // len(words), pairs % len(words)
        holders = np.bincount(term)
        idf = np.log1p((len(words) - holders + 0.5) / (holders + 0.5))
        self.impacts = idf[term] * counts * (K1 + 1) / (
            counts + K1 * (1 - B + B * lengths[self.items] / lengths.mean()))
        self.block_max = np.zeros((len(blocks), len(self.terms)))
        np.maximum.at(self.block_max, (self.items // BLOCK_ITEMS, term), self.impacts)
        # Where each word's postings for the items of a block begin and end.
        borders = np.arange(len(self.terms)) * len(words) + np.append(blocks, len(words))[:, None]
        edges = np.searchsorted(pairs, borders)
        self.postings = np.stack([edges[:-1], edges[1:]], axis=-1)
        self.questions, self.answers, self.thresholds = [], [], np.zeros(len(words))
        for number, own in enumerate(words):
            runs, _ = shingle_hashes(own, np.array([0, len(own)]), SHINGLE_WORDS)
            self.questions.append(np.unique(runs[:(len(runs) + 1) // 2]))
            self.answers.append(np.unique(runs[(len(runs) + 1) // 2:]))
            # Each missing word takes at least one word sequence with it.  Shares are compared as in
            # the overlap check, so that rounding is the same; one word at least is always there.
            missing = np.count_nonzero(np.arange(len(runs)) / len(runs) >= min_overlap)
            impacts = np.sort(self.impacts[self.items == number])
            self.thresholds[number] = impacts[:max(len(impacts) - missing, 1)].sum() * 0.999
        self.block_thresholds = np.minimum.reduceat(self.thresholds, blocks)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, dict]]:
        """(document number, leak) for every passage and item that pass the overlap check.

        A passage is two strides long and starts one stride after the last, so an item no longer
        than the stride lies wholly in one of them.
        """
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        spots = np.flatnonzero(self.terms[term] == hashes)
        document = np.searchsorted(first, spots, side="right") - 1
        term, place = term[spots], spots - first[document]
        for block, stride in enumerate(self.strides):
            impact = self.block_max[block, term]
            known = np.flatnonzero(impact)
            strides = np.diff(first) // stride + 1
            base = np.cumsum(strides) - strides
            bound = np.bincount(base[document[known]] + place[known] // stride, impact[known],
                                strides.sum() + 1)
            owner = np.repeat(np.arange(len(strides)), strides)
            bound[:-2] += np.where(owner[1:] == owner[:-1], bound[1:-1], 0)
            passages = np.flatnonzero(bound[:-1] >= self.block_thresholds[block])
            number = owner[passages]
            begin = first[number] + (passages - base[number]) * stride
            end = np.minimum(begin + 2 * stride, first[number + 1])
            # The sum so far counts repeated words each time; now every word counts once.
            low, high = np.searchsorted(spots[known], (begin, end))
            which = np.repeat(np.arange(len(passages)), high - low)
            inside = np.arange(len(which)) + np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low)
            pairs = np.unique(which * len(self.terms) + term[known[inside]])
            which, words = pairs // len(self.terms), pairs % len(self.terms)
            bound = np.bincount(which, self.block_max[block, words], len(passages))
            for passage in np.flatnonzero(bound >= self.block_thresholds[block]):
                terms = words[slice(*np.searchsorted(which, (passage, passage + 1)))]
                for leak in self._score(block, terms, hashes[begin[passage]:end[passage]]):
                    yield number[passage], leak

    def _score(self, block: int, terms: np.ndarray, hashes: np.ndarray) -> Iterator[dict]:
        spots = np.concatenate([np.arange(*self.postings[block, term]) for term in terms])
        scores = np.bincount(self.items[spots], self.impacts[spots], len(self.ids))
        found = np.flatnonzero((scores >= self.thresholds) & (scores > 0))
        if not len(found):
            return
        runs, _ = shingle_hashes(hashes, np.array([0, len(hashes)]), SHINGLE_WORDS)
        for item in found:
            question = np.isin(self.questions[item], runs)
            answer = np.isin(self.answers[item], runs)
            overlap = float(np.concatenate([question, answer]).mean())
            parts = [float(part.mean()) if len(part) else overlap for part in (question, answer)]
            if overlap >= self.min_overlap and min(parts) >= self.min_overlap / 2:
                yield {"item_id": self.ids[item], "score": float(scores[item]), "overlap": overlap,
                       "question_overlap": parts[0], "answer_overlap": parts[1]}


def _indexes(benchmark: DataFrame, id_column: str, text_column: str, min_overlap: float
             ) -> Iterator[ItemIndex]:
    held: list[tuple[int | None, str]] = []
    size = 0
    rows = benchmark.select(F.col(id_column).cast("long"), text_column).filter(
        F.col(text_column).rlike(r"[^ \t-\r]"))
    for item, text in rows.toLocalIterator():
        if held and (len(held) == INDEX_ITEMS or size + len(text) > INDEX_BYTES):
            yield ItemIndex(held, min_overlap)
            held, size = [], 0
        held.append((item, text))
        size += len(text)
    if held:
        yield ItemIndex(held, min_overlap)


def _searcher(index: Broadcast) -> Callable[[str], Column]:

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        leaks: list[dict[int | None, dict]] = [{} for _ in range(len(texts))]
        for begin, _, data, offsets in text_slices(texts):
            for document, leak in index.value.search(*word_hashes(data, offsets)):
                best = leaks[begin + document].setdefault(leak["item_id"], leak)
                if leak["overlap"] > best["overlap"]:
                    leaks[begin + document][leak["item_id"]] = leak
        return pa.array([list(own.values()) for own in leaks], _LEAKS)

    return search


def with_leaks(documents: DataFrame, benchmark: DataFrame, min_overlap: float = 0.8,
               text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", name: str = "leaks") -> DataFrame:
    """Add the benchmark items found in each document, with their scores and overlaps.

    An item is found where one passage holds at least ``min_overlap`` of its five-word
    sequences, and half that share of those of its first half (the question) and of its second
    (the answer).  Items of fewer than five words are found only as whole documents; empty items
    and documents match nothing.  Repeated items are reported each.
    """
    found: list[str] = []
    frame = documents
    for number, index in enumerate(_indexes(benchmark, item_column, item_text_column, min_overlap)):
        search = _searcher(documents.sparkSession.sparkContext.broadcast(index))
        found.append(free_name(documents, f"{name}_{number}"))
        frame = frame.withColumn(found[-1], search(text_column))
    every = F.concat(*found) if found else F.array().cast(LEAKS)
    return frame.withColumn(name, every).drop(*(column for column in found if column != name))


_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64()),
                             ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
