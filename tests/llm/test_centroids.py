import hashlib
import math
import random

import numpy as np
import pytest

from crewscore.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, width, count, rounds, scale):
    """The same rounds with every distance measured."""
    kept = [(number, tuple(math.floor(scale * float(np.float32(x))) for x in vector)) for number, vector, *_ in rows
            if vector is not None and len(vector) == width and all(x is not None and math.isfinite(x) for x in vector)]
    centers = [point for _, _, point in sorted((hashlib.sha256(f"1:{number}".encode()).hexdigest(), number, point)
                                               for number, point in kept)][:count]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: [min((distance(point, center), at) for at, center in enumerate(centers)) for _, point in kept]
    for _ in range(rounds):
        places = nearest()
        for at in range(len(centers)):
            own = [point for (_, point), (_, place) in zip(kept, places) if place == at]
            if own:
                centers[at] = tuple(sum(column) // len(own) for column in zip(*own))
    return sorted((number, at, away) for (number, _), (away, at) in zip(kept, nearest())), centers


@pytest.mark.parametrize("seed,count,rounds,spread", [(1, 16, 3, 1.0), (2, 5, 8, 0.1), (3, 16, 1, 1000.0)])
def test_equals_measuring_everything(spark, seed, count, rounds, spread):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, spread) for _ in range(8)] for _ in range(6)]
    rows = [(number, [x + rng.gauss(0, spread / 3) for x in middles[number % 6]], "x") for number in range(400)]
    rows += [(1000 + number, rows[7][1], None) for number in range(50)]
    rows += [(-1, None, None), (-2, [1.0] * 7, None), (-3, [1.0] * 7 + [None], None), (-4, [math.nan] * 8, None),
             (-5, [math.inf] + [0.0] * 7, None), (-6, [], None)]
    points = centroids.whole_vectors(spark.createDataFrame(rows, SCHEMA), 8)
    out, centers = centroids.cluster(points, count, rounds)
    assigned, middle = expected(rows, 8, count, rounds, 64)
    assert sorted(map(tuple, out.collect())) == assigned
    assert centers.tolist() == [list(center) for center in middle]


def test_few_or_no_vectors(spark):
    few = centroids.whole_vectors(spark.createDataFrame([(1, [0.5, 0.5], ""), (1, [0.5, 0.5], ""), (None, [2.0, 0.0], "")],
                                                        SCHEMA), 2)
    out, centers = centroids.cluster(few)
    assert centers.tolist() == [[32, 32], [32, 32], [128, 0]]
    assert sorted(out.collect(), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
    out, centers = centroids.cluster(few.limit(0))
    assert out.count() == 0 and centroids.with_summary(spark, out, centers).count() == 0


def test_a_vector_too_long_is_refused(spark):
    long = centroids.whole_vectors(spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA), 2)
    with pytest.raises(Exception, match="too long"):
        centroids.cluster(long)


def test_bounds_spare_measurements():
    """Bounds loosen by the total displacement: a centroid that comes back costs nothing again."""
    points = np.array([[0, 0], [1, 0], [100, 0], [101, 0]], np.int64)
    home = np.array([[0, 0], [100, 0]], np.int64)
    history, measured = home[None], []
    own, low, seen = np.zeros(4, np.int64), np.zeros((4, 2)), np.zeros((4, 2), np.int8)
    for moved in (0, 90, 0):
        if measured:
            history = np.concatenate([history, home[None] - [[[0, 0], [moved, 0]]]])
        own, _, count = centroids._nearest(points, own, low, seen, history)
        measured.append(count)
    assert own.tolist() == [0, 0, 1, 1]
    assert measured[0] == 8 and measured[2] < 8
