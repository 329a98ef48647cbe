import math
import random

import numpy as np
import pytest

from staylens.llm.hard_negatives import exact_products, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def expected(rows, every):
    """Compare every anchor with every row."""
    usable = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], y)
        for i, v, y, _ in rows
        if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, va, ya in usable:
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in usable if i != a)
        for score, p, _ in [r for r in ranked if r[2] == ya][:5]:
            near = [(s, i) for s, i, y in ranked if y != ya and 80 * -score <= 100 * -s <= 100 * -score][:5]
            out += [(a, p, k + 1, i, -score, -s) for k, (s, i) in enumerate(near)]
    return sorted(out)


def clustered(seed, count, width, labels=4):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    points = centres[rng.integers(0, 6, count)] + 0.4 * rng.normal(size=(count, width))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return [(i, p.tolist(), int(rng.integers(0, labels)), 7) for i, p in enumerate(points)]


@pytest.mark.parametrize("width, first_rows", [(8, 20), (7, 200)])
def test_equals_comparing_all_rows(spark, width, first_rows):
    rows = clustered(width, 600, width)
    # A third of the rows share one vector; others are odd.
    rows += [(1000 + i, rows[10][1], i % 3, 7) for i in range(300)]
    rows += [(2000, None, 1, 7), (2010, [None] * width, 1, 7), (2020, [math.nan] * width, 1, 7), (2030, [math.inf] * width, 1, 7)]
    rows += [(2040, rows[5][1], None, 7), (2050, rows[5][1][:3], 1, 7), (2060, [], 1, 7), (2070, [0.0] * width, 2, 7), rows[20], rows[20]]
    random.Random(1).shuffle(rows)
    got = hard_negatives(
        spark.createDataFrame(rows, SCHEMA), anchor_every=10, codewords=5, block_rows=50, part_rows=100, pack_rows=16, first_rows=first_rows
    )
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_large_components_keep_exact_scores(spark):
    rows = [(i, [float(x * 3000) for x in v], y, 0) for i, v, y, _ in clustered(3, 150, 6, 2)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor_every=10)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_products_are_exact_in_every_range():
    for size in (100, 10**5, 2**28):
        a = np.random.default_rng(size).integers(-size, size, (5, 8))
        assert (exact_products(a, a) == np.array([[sum(int(x) * int(y) for x, y in zip(p, q)) for q in a] for p in a])).all()


def test_tables_without_anchors_or_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [0.5, 0.5], 1, 0)], SCHEMA)).collect() == []
