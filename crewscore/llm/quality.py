"""Scores documents as junk or toxic with classifiers that learn from weak labels.

Several overlapping labellers vote on each document of a bounded, labelled sample: people's
labels, simple measures of the text, and words and word pairs that give toxic texts away, each
free to abstain.  No word list is given: the telltale words come from the labels of the other half
of the sample, so that a document's own label has no say in them.  Expectation
maximisation estimates how often each labeller votes which way for either class, without knowing
the truth, and so gives every document a posterior label.  These train a linear scorer over
hashed byte sequences of 4 and 5 bytes, which also catches word forms that no list holds, and
over coarse measures of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from crewscore.llm.shared import checkpointed
from crewscore.llm.textbytes import IS_SPACE, LOWER, mix, shingle_hashes, text_slices, word_hashes

#: Bytes of text handled at once, as each takes some 200 bytes of memory on the way to its features.
SLICE_BYTES = 1 << 17
#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
FEATURE_BITS = 20
#: Features kept for each question: those that separate the classes best, and only if the gap
#: between the classes is so many standard errors wide.
KEPT_FEATURES = 1000
LEAST_ERRORS = 6.0

#: A telltale word is held by at least so many toxic texts, and by few others.
LEAST_TOXIC = 3
LEAST_TOXIC_SHARE = 0.8

#: How often people's labels are expected to be right.
PEOPLE_RIGHT = 0.98

QUESTIONS = ("junk", "toxic")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each document: symbols for each word, the share of capitals among ASCII letters, and
    the share of words equal to the word before.  A few such words say little in a short text."""
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    count = lambda marks: np.bincount(owner[marks], minlength=len(lengths))
    hashes, first = word_hashes(data, offsets)
    word_owner = np.repeat(np.arange(len(lengths)), np.diff(first))
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1]))
    n_words = np.maximum(np.diff(first), 1)
    letters = (LOWER[data] >= ord("a")) & (LOWER[data] <= ord("z"))
    return np.stack([count(_SYMBOL[data]) / n_words, count(_UPPER[data]) / np.maximum(count(letters), 1),
                     np.bincount(word_owner[again], minlength=len(lengths)) / (n_words + 8)], axis=1)


def _terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and document numbers of all words, then of all pairs of words, without punctuation."""
    plain = np.where(_SYMBOL[data] | np.isin(data, list(b".,;:?\"'()")), ord(" "), data).astype(np.uint8)
    hashes, first = word_hashes(plain, offsets)
    yield hashes, np.repeat(np.arange(len(first) - 1), np.diff(first))
    yield shingle_hashes(hashes, first, 2)


def _held_by(texts: DataFrame, wanted: list[np.ndarray] | None = None) -> pd.DataFrame:
    """(half, kind, term, n): how many of the texts hold each word and word pair, or each ``wanted`` one."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch.column("half").to_numpy()
            for begin, _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                for kind, (found, owner) in enumerate(_terms(data, offsets)):
                    if wanted is not None:
                        held = np.isin(found, wanted[kind])
                        found, owner = found[held], owner[held]
                    order = np.lexsort((found, owner))
                    found, owner = found[order], owner[order]
                    new = np.ones(len(found), bool)
                    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(halves[begin + owner[new]]), pa.array(np.full(new.sum(), kind, np.int32)),
                         pa.array(found[new].view(np.int64))], ["half", "kind", "term"])

    counted = (texts.select("half", "text").mapInArrow(terms, "half int, kind int, term long")
               .groupBy("half", "kind", "term").agg(F.count("*").alias("n")))
    return (counted if wanted is not None else counted.filter(F.col("n") >= LEAST_TOXIC)).toArrow().to_pandas()


def _telltales(sample: DataFrame) -> list[list[np.ndarray]]:
    """For either half of the sample, the words and the word pairs that give its toxic texts away.

    Other texts are only searched for what several toxic ones hold.
    """
    toxic = _held_by(sample.filter("toxic = 1"))
    as_hashes = lambda rows: [rows.term[rows.kind == kind].unique().view(np.uint64) for kind in (0, 1)]
    both = toxic.merge(_held_by(sample.filter("toxic = 0"), as_hashes(toxic)), "left", ["half", "kind", "term"],
                       suffixes=("", "_clean")).fillna({"n_clean": 0})
    shares = {row["half"]: row["share"] for row in sample.groupBy("half").agg(F.avg("toxic").alias("share")).collect()}
    share, n = both.half.map(shares).astype(float), both.n + both.n_clean
    # Where all texts are toxic, no word tells them from others.
    beyond = (both.n - n * share) > LEAST_ERRORS * np.sqrt(n * share * (1 - share))
    found = both[beyond & (both.n >= LEAST_TOXIC_SHARE * n)]
    return [as_hashes(found[found.half == half]) for half in (0, 1)]


def votes(data: np.ndarray, offsets: np.ndarray, labels: dict[str, np.ndarray], half: np.ndarray,
          telltales: list[list[np.ndarray]]) -> dict[str, np.ndarray]:
    """For each question an array of votes, a row for each document: 1 yes, 0 no, 2 abstains.

    ``labels`` has people's answers, -1 where there is none.  ``telltales`` has each half's words
    and word pairs; a document is held against those of the half it is not in.
    """
    symbols, capitals, again = measures(data, offsets).T
    ternary = lambda values, low, high: np.where(values > high, 1, np.where(values < low, 0, 2))
    asked = {question: np.where(labels[question] < 0, 2, labels[question]) for question in QUESTIONS}
    tells = []
    for kind, (terms, owner) in enumerate(_terms(data, offsets)):
        held = [np.isin(terms, own[kind]) for own in telltales]
        given_away = np.bincount(owner[np.where(half[owner] == 0, held[1], held[0])], minlength=len(half)) > 0
        tells.append(np.where(given_away, 1, 2))
    plain = (symbols < 0.05) & (capitals < 0.2) & (again < 0.1)
    return {
        "junk": np.stack([asked["junk"], ternary(symbols, 0, 0.25), ternary(capitals, 0, 0.5),
                          ternary(again, 0, 0.25), np.where(plain, 0, 2)], axis=1),
        "toxic": np.stack([asked["toxic"], *tells], axis=1)}


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of yes for each vote pattern, by expectation maximisation.

    Every labeller has its own chances of voting yes and no for either class.  Abstaining says
    nothing about a document: a text without a telltale word may still be toxic.
    The first labeller, people, is expected to be right as often as PEOPLE_RIGHT; the votes shift
    that, but cannot turn the classes round.
    """
    yes, no = (patterns == 1).sum(1), (patterns == 0).sum(1)
    belief = (yes + 0.1) / (yes + no + 0.2 + (yes + no == 0))
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for side, weight in ((1, belief * counts), (-1, (1 - belief) * counts)):
            odds += side * np.log(weight.sum() + 0.01)
            for number, labeller in enumerate(patterns.T):
                chances = np.bincount(labeller, weight, 3) + 0.01
                if number == 0:
                    right = PEOPLE_RIGHT if side == 1 else 1 - PEOPLE_RIGHT
                    chances += counts.sum() * np.array([1 - right, right, 0])
                odds += side * np.where(labeller == 2, 0, np.log(chances / chances.sum())[labeller])
        belief = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
    return belief


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document number, feature) pairs, repeated where a byte sequence repeats."""
    low = np.where(IS_SPACE[data], ord(" "), LOWER[data]).astype(np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rows, found, gram = [], [], low
    for size in range(2, 6):
        gram = gram[:-1] << np.uint64(8) | low[size - 1:] if len(gram) else gram
        if size > 3:
            whole = owner[:len(gram)] == owner[size - 1:]
            rows.append(owner[:len(gram)][whole])
            found.append(mix(gram[whole] + np.uint64(size)) >> np.uint64(64 - FEATURE_BITS))
    levels = np.minimum((measures(data, offsets) * 10).astype(np.uint64), 10)
    rows += [np.arange(len(levels))] * levels.shape[1]
    found += [mix(level + np.uint64(100 * (number + 1))) >> np.uint64(64 - FEATURE_BITS)
              for number, level in enumerate(levels.T)]
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def _fit(rows: np.ndarray, columns: np.ndarray, answers: np.ndarray, n_columns: int,
         rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression over 0/1 features, both classes counting alike."""
    weights, bias = np.zeros(n_columns), 0.0
    share = np.clip(answers.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(answers > 0.5, 0.5 / share, 0.5 / (1 - share)) / len(answers)
    speed, bias_speed = np.full(n_columns, 1e-8), 1e-8
    for _ in range(rounds):
        scores = np.bincount(rows, weights[columns], len(answers)) + bias
        miss = importance * (1 / (1 + np.exp(-np.clip(scores, -40, 40))) - answers)
        slope = np.bincount(columns, miss[rows], n_columns) + 1e-5 * weights
        speed += slope ** 2
        bias_speed += miss.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
        bias -= 0.3 * miss.sum() / np.sqrt(bias_speed)
    return weights, float(bias)


def fit(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
        ) -> Callable[[Column | str], Column]:
    """A column function that gives a text's chances of being junk and of being toxic.

    ``labels`` has people's labels: the document's ID, quality (0 is junk) and toxic (1 is
    toxic), either of them possibly missing.  At most about SAMPLE_DOCUMENTS labelled documents
    are used, chosen by their IDs' hashes.  A missing text counts as empty, and of several labels
    for one ID any one counts.  Without any labelled document nothing is scored
    above 0.5.
    """
    known = labels.select(F.col(id_column).alias("id"), (1 - F.col("quality")).alias("junk"), "toxic")
    share = min(1.0, SAMPLE_DOCUMENTS / max(known.count(), 1))
    chosen = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = checkpointed(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .filter(chosen("id")).join(known.filter(chosen("id")).dropDuplicates(["id"]), "id")
        .withColumn("half", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)).cast("int")))
    telltales = _telltales(sample)

    def each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            given = {question: batch.column(question).fill_null(-1).to_numpy(zero_copy_only=False)
                     for question in QUESTIONS}
            for begin, end, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                labelled = {question: given[question][begin:end].astype(np.int64) for question in QUESTIONS}
                half = batch.column("half").to_numpy()[begin:end]
                yield data, offsets, votes(data, offsets, labelled, half, telltales)

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, voted in each_slice(batches):
            for question, own in voted.items():
                yield pa.RecordBatch.from_pydict({"question": [question] * len(own),
                                                  "votes": pa.array(own.tolist(), pa.list_(pa.int32()))})

    counted = (sample.mapInArrow(count_votes, "question string, votes array<int>")
               .groupBy("question", "votes").count().collect())  # at most 3 ** labellers patterns
    beliefs: dict[str, dict[tuple, float]] = {}
    for question in QUESTIONS:
        rows = [row for row in counted if row["question"] == question]
        patterns = np.array([row["votes"] for row in rows]) if rows else np.zeros((0, 1), int)
        believed = posteriors(patterns, np.array([row["count"] for row in rows], float))
        beliefs[question] = dict(zip(map(tuple, patterns.tolist()), believed.tolist()))

    def answers(voted: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {question: np.array([beliefs[question][tuple(own)] > 0.5 for own in voted[question].tolist()],
                                   bool) for question in QUESTIONS}

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, 1 << FEATURE_BITS), np.int64)
        for data, offsets, voted in each_slice(batches):
            row, feature = features(data, offsets)
            pairs = np.unique(row << FEATURE_BITS | feature)
            row, feature = pairs >> FEATURE_BITS, pairs & (1 << FEATURE_BITS) - 1
            answered = answers(voted)
            totals[0] += np.bincount(feature, minlength=totals.shape[1])
            for number, question in enumerate(QUESTIONS, 1):
                totals[number] += np.bincount(feature[answered[question][row]], minlength=totals.shape[1])
        held = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, totals[:, held])],
                                         ["feature", "n", *QUESTIONS])

    sums = checkpointed(
        sample.mapInArrow(count_features, "feature long, n long, junk long, toxic long")
        .groupBy("feature").agg(*[F.sum(name).alias(name) for name in ("n", *QUESTIONS)]).filter("n > 2"))
    size = sample.count()
    size_of = {question: sum(row["count"] for row in counted if row["question"] == question
                             and beliefs[question][tuple(row["votes"])] > 0.5) for question in QUESTIONS}
    models = {}
    for question in QUESTIONS:
        yes, no = size_of[question], size - size_of[question]
        if not yes or not no:
            continue
        n, hits = F.col("n"), F.col(question)
        errors = F.abs(hits / yes - (n - hits) / no) / F.sqrt(n / size * (1 - n / (size + 1)) * (1 / yes + 1 / no))
        models[question] = np.sort([row[0] for row in sums.filter(errors > LEAST_ERRORS)
                                    .orderBy(errors.desc(), "feature").limit(KEPT_FEATURES).select("feature").collect()])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, voted in each_slice(batches):
            row, feature = features(data, offsets)
            answered = answers(voted)
            for question, kept in models.items():
                lists = _chosen(row, feature, kept, len(offsets) - 1)
                yield pa.RecordBatch.from_pydict({
                    "question": [question] * len(lists), "answer": pa.array(answered[question]),
                    "features": pa.array(lists, pa.list_(pa.int32()))})

    picked = sample.mapInArrow(pick, "question string, answer boolean, features array<int>")
    scorers = {}
    for question, kept in models.items():
        rows = picked.filter(F.col("question") == question).select("answer", "features").toArrow().combine_chunks()
        lists = rows.column("features").combine_chunks()
        owner = np.repeat(np.arange(len(rows), dtype=np.int32), pc.list_value_length(lists).to_numpy())
        scorers[question] = (kept, *_fit(owner, lists.flatten().to_numpy(), rows.column("answer").to_numpy() * 1.0,
                                         len(kept)))

    @F.arrow_udf("struct<junk: double, toxic: double>")
    def score(texts: pa.Array) -> pa.Array:
        chances = {question: np.zeros(len(texts)) for question in QUESTIONS}
        for begin, end, data, offsets in text_slices(texts, SLICE_BYTES):
            row, feature = features(data, offsets)
            for question, (kept, weights, bias) in scorers.items():
                lists = _pairs(row, feature, kept)
                scores = np.bincount(lists[0], weights[lists[1]], end - begin) + bias
                chances[question][begin:end] = 1 / (1 + np.exp(-np.clip(scores, -40, 40)))
        return pa.StructArray.from_arrays([pa.array(chances[question]) for question in QUESTIONS], list(QUESTIONS))

    return score


def _pairs(row: np.ndarray, feature: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document number, number of a kept feature) pairs, in order."""
    number = np.full(1 << FEATURE_BITS, -1, np.int32)
    number[kept] = np.arange(len(kept))
    column = number[feature]
    held = column >= 0
    pairs = np.unique(row[held] * len(kept) + column[held])
    return pairs // len(kept), pairs % len(kept)


def _chosen(row: np.ndarray, feature: np.ndarray, kept: np.ndarray, n_rows: int) -> list[np.ndarray]:
    row, column = _pairs(row, feature, kept)
    return np.split(column.astype(np.int32), np.searchsorted(row, np.arange(1, n_rows)))
