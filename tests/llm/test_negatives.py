"""Hard negatives against a plain search over all pairs of small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixturelab.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def _plain(rows, is_anchor):
    """Every (anchor, positive, rank, negative, scores) by scoring all pairs."""
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a in filter(is_anchor, rows):
        scored = sorted((-sum(x * y for x, y in zip(a[1], b[1])), b[0], b[2]) for b in rows if b is not a)
        for s, positive, _ in [x for x in scored if x[2] == a[2]][:5]:
            fitting = [(-t, n) for t, n, label in scored if label != a[2] and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(a[0], positive, k + 1, n, -s, t) for k, (t, n) in enumerate(fitting[:3])]
    return sorted(out, key=str)


def _mined(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted((tuple(r) for r in negatives.mine_negatives(df, F.col("vec_id") % 5 == 0).collect()), key=str)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", (40, 40))


def test_all_pairs_agree(spark, small_blocks):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(x) for x in np.round(centres[i % 6] + rng.normal(size=5) * .3, 1)], int(i % 4), "x") for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.0, 0.0], int(i % 2), "x") for i in range(60)]  # one vector many times over
    found = _mined(spark, rows)
    assert found == _plain(rows, lambda r: r[0] % 5 == 0) and len(found) > 300


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, None), (1, [0.9, 0.1], 1, None), (2, [0.6, 0.3], 2, None), (3, None, 2, None),
            (4, [0.6, None], 2, None), (5, [nan, 0.0], 2, None), (6, [inf, 0.0], 2, None), (7, [0.6, 0.3], None, None),
            (8, [], 2, None), (9, [0.7], 3, None), (10, [0.0, 0.0], 2, None), (11, [5e4, 7e4], 2, None), (15, [4e4, 1.0], 2, None)]
    assert _mined(spark, rows) == _plain(rows, lambda r: r[0] % 5 == 0)


def test_rows_that_share_an_id_and_empty_tables(spark):
    twice = [(None, [1.0], 1, None), (0, [1.0], 1, None), (0, [1.0], 1, None), (2, [0.6], 2, None)]
    assert _mined(spark, twice) == [(0, 0, 1, 2, 65536, 39168)] * 2 + [(0, None, 1, 2, 65536, 39168)] * 2
    assert _mined(spark, []) == []


def test_bounds_hold_for_every_row_of_a_tile():
    rng = np.random.default_rng(2)
    a, b = np.floor(256 * rng.normal(size=(50, 4))), np.floor(256 * (rng.normal(size=(30, 4)) * .2 + 1))
    refs = negatives.spread_directions(b, 3)
    norms = [np.linalg.norm(x, axis=1) for x in (a, b)]
    low, high = negatives.score_bounds(negatives.angles_to(refs, a, norms[0]), norms[0],
                                       negatives.angles_to(refs, b, norms[1]).astype(np.float32), norms[1])
    scores = a @ b.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
    assert (high < norms[0] * norms[1].max() * .9).any()
