import random

import numpy as np
import pytest

from crewscore.llm import odd_sketches
from tests.llm.samples import documents, frame
from tests.llm.test_near_duplicates import expected


def found(spark, rows, words, percent):
    out = odd_sketches.deduplicate(frame(spark, rows), words, percent).collect()
    assert len(out) == len(rows) and all(row.kept == (row.doc_id == row.component_id) for row in out)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in out}


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80), (1, 50)])
def test_components_equal_a_full_comparison(spark, words, percent):
    assert found(spark, documents(), words, percent) == expected(documents(), words, percent)


def near_copies(seed, count):
    """Made-up copies of one text, from hardly to heavily changed, so that links form chains."""
    rng = random.Random(seed)
    words = [f"w{number}" for number in range(150)]
    return [(number, " ".join(word if rng.random() > number / count / 12 else f"x{rng.randrange(10 ** 6)}" for word in words),
             None, None) for number in rng.sample(range(count), count)]


@pytest.mark.parametrize("block", [2_000_000, 3000])
def test_crowds_dealt_among_tasks(spark, monkeypatch, block):
    monkeypatch.setattr(odd_sketches, "BLOCK_SHINGLES", block)
    rows = near_copies(3, 150)
    out = expected(rows, 3, 85)
    assert 3 < len({component for _, component in out.values()}) < 150
    assert found(spark, rows, 3, 85) == out


def test_sketches_estimate_high_similarities():
    """Sketches of sets above the threshold differ in fewer bits than allowed, others in more."""
    rng = np.random.default_rng(4)
    bands, length = odd_sketches.banding(85)
    allowed = odd_sketches.most_bits_apart(85)
    for shared, alike in ((920, True), (990, True), (500, False), (0, False)):
        left = rng.integers(1, 1 << 63, 1000, dtype=np.uint64)
        right = np.concatenate([left[:shared], rng.integers(1, 1 << 63, 1000 - shared, dtype=np.uint64)])
        samples = odd_sketches._samples(np.concatenate([left, right]), np.array([0, 1000]), bands * length)
        one, other = odd_sketches._sketches(samples)
        assert (np.bitwise_count(one ^ other).sum() <= allowed) == alike


def test_empty_table_missing_and_repeated_ids(spark):
    assert odd_sketches.deduplicate(frame(spark, [])).count() == 0
    rows = [(None, "a b c", None, None), (4, "a b c", None, None), (5, None, None, None), (6, "x y z", None, None),
            (6, "x y z", None, None), (7, "X  y\nz", None, None)]
    out = odd_sketches.deduplicate(frame(spark, rows), 2).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in out) == [(0, 0), (4, 0), (5, 5), (6, 6), (6, 6), (7, 6)]


def test_very_long_texts(spark):
    long = " ".join(f"w{number}" for number in range(300_000))
    out = found(spark, [(1, long, None, None), (2, long + " end", None, None), (3, long[:700_000], None, None)], 3, 85)
    assert [out[number][1] for number in (1, 2, 3)] == [1, 1, 3]
