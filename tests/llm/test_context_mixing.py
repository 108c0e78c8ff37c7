import math
import random
from collections import Counter

import numpy as np
import pytest

from crewscore.llm import context_mixing
from tests.llm.samples import documents, frame, word_list


@pytest.fixture(scope="module")
def scored(spark):
    rows = frame(spark).selectExpr("doc_id", "text", "doc_id % 4 = 1 AS held_out")
    return {r.doc_id: r for r in context_mixing.score_texts(rows).collect()}


def test_baseline_equals_plain_counts(scored):
    held = lambda number: math.fmod(number, 4) == 1
    texts = {number: word_list(text) + [None] for number, text, *_ in documents()}
    counts = Counter(word for number, own in texts.items() if not held(number) for word in own)
    total, kinds = sum(counts.values()), len(counts)
    assert set(scored) == set(texts)
    for number, own in texts.items():
        row = scored[number]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held(number), len(own), sum(word in counts for word in own), total)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[word] + 1) / (total + kinds + 1)) for word in own))
        assert row.score < 0


def test_rare_words_are_looked_up(spark, scored, monkeypatch):
    rows = frame(spark).selectExpr("doc_id", "text", "doc_id % 4 = 1 AS held_out")
    # Where contexts say nothing, a word is as likely under a shared code as under its own.
    monkeypatch.setattr(context_mixing, "CELL_PRIOR", 1e12)
    monkeypatch.setattr(context_mixing, "WORD_RATE", 0)
    plain = {row.doc_id: row.score for row in context_mixing.score_texts(rows).collect()}
    monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", 50)
    for row in context_mixing.score_texts(rows).collect():
        assert row.base_score == pytest.approx(scored[row.doc_id].base_score)
        assert row.n_known == scored[row.doc_id].n_known
        if row.n_known == row.n_tokens:  # nothing is spelled
            assert row.score == pytest.approx(plain[row.doc_id])


def test_known_words_depend_on_those_before(spark):
    # Made-up words in fixed pairs.
    rng, pairs = random.Random(4), [(f"first{number}", f"second{number}") for number in range(40)]
    rows = [(number, " ".join(word for pair in rng.choices(pairs, k=100) for word in pair), None, None)
            for number in range(200)]
    chosen = rng.sample(pairs, 40)
    broken = [word for (word, _), (_, other) in zip(chosen, chosen[1:] + chosen[:1]) for word in (word, other)]
    rows += [(-1, " ".join(word for pair in chosen for word in pair), None, None), (-2, " ".join(broken), None, None)]
    out = context_mixing.score_texts(frame(spark, rows).selectExpr("doc_id", "text", "doc_id < 0 AS held_out"))
    scores = {row.doc_id: row.score for row in out.collect()}
    assert scores[-1] > scores[-2] + 20


def test_word_chances_add_up_to_one():
    counts = np.array([4, 0, 8, 1, 2, 16, 1])
    code = context_mixing.WordCode(counts)
    cells = 2, context_mixing.CODE_BITS, 1 << context_mixing.CODE_BITS, 2
    odds = code.log_odds(np.random.default_rng(2).integers(0, 50, cells))
    model = context_mixing.Model(None, 0, None, None, None, None, code, odds, 0.0, 0.0)
    words = np.flatnonzero(counts)
    chances = model.word_chances(words, counts[words], np.arange(len(words)), np.zeros(len(words), int))
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-4)


def test_every_byte_of_a_long_unseen_word_counts(spark):
    # Random letters, made up for this test.
    letters = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=10_000))
    rows = [(number, text, None, None) for number, text, *_ in documents()] + [(-10, letters, None, None), (-11, letters[:5000], None, None)]
    out = context_mixing.score_texts(frame(spark, rows).selectExpr("doc_id", "text", "doc_id <= -10 AS held_out"))
    scores = {row.doc_id: row.score for row in out.collect()}
    assert -math.inf < scores[-10] < 1.8 * scores[-11] < -5000


def test_the_byte_code_is_complete():
    code = context_mixing.BitCode(np.arange(256) ** 2)
    paths = {tuple(zip(code.nodes[byte, :n], code.bits[byte, :n])) for byte, n in enumerate(code.lengths)}
    assert len(paths) == 256 and sum(2.0 ** -code.lengths) == 1


def test_empty_table(spark):
    assert context_mixing.score_texts(frame(spark, []).selectExpr("doc_id", "text", "true AS held_out")).count() == 0
