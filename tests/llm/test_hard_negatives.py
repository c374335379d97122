"""Hard negatives against plain sorting, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortie.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, row int, codes string"


def plain(rows: list[tuple], anchor, positives: int = 5, negatives: int = 3) -> list[tuple]:
    size = max(len(v) for _, v, *_ in rows)
    kept = [(i, np.floor(256 * np.pad(np.array(v, np.float32).astype(float), (0, size - len(v)))).astype(int), label) for i, v, label, *_ in rows]
    out = []
    for k, (i, v, label) in enumerate(kept):
        if not anchor(i):
            continue
        ranked = sorted([(-int(v @ w), j is None, j, own) for m, (j, w, own) in enumerate(kept) if m != k], key=lambda x: (x[0], x[1], x[2] or 0))
        for s, _, j, _ in [r for r in ranked if r[3] == label][:positives]:
            fits = [r for r in ranked if r[3] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out += [(i, j, n + 1, r[2], -s, -r[0]) for n, r in enumerate(fits)]
    return out


def made_up(n: int, size: int, seed: int) -> list[tuple]:
    """Vectors around a few centres; a third are one vector, and a few have no id."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(4, size))
    vectors = centres[chance.integers(0, 4, n)] + chance.normal(size=(n, size)) / 2
    vectors[chance.random(n) < 0.33] = centres[0]
    return [(None if k % 31 == 5 else k, [float(x) for x in v], int(chance.integers(0, 3)), 1, "x") for k, v in enumerate(vectors)]


@pytest.mark.parametrize(("n", "size", "block"), [(300, 8, 50), (400, 70, 10**6)])
def test_negatives_equal_plain_version(spark, monkeypatch, n, size, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up(n, size, n)
    got = hard_negatives.mine_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(plain(rows, lambda i: i is not None and i % 10 == 0), key=key)


def test_odd_vectors(spark):
    good = [(0, [1.0, 1.0], 1, 1, ""), (1, [1.0, 1.0], 1, 1, ""), (0, [1.0, 1.0], 1, 1, ""), (2, [1.5], 2, 1, ""), (3, [0.0, 0.0], 2, 1, ""), (4, [], 2, 1, ""), (5, [-1.0, 0.5], 1, 1, "")]
    bad = [(10, None, 1, 1, ""), (20, [float("nan"), 1.0], 1, 1, ""), (30, [float("inf"), 1.0], 2, 1, ""), (40, [None, 1.0], 2, 1, ""), (50, [1.0, 1.0], None, 1, ""), (60, [1e30, 0.0], 1, 1, "")]
    mine = lambda rows: hard_negatives.mine_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, mine(good + bad).collect())) == sorted(plain(good, lambda i: i % 10 == 0)) != []
    assert mine(bad).count() == 0 and mine([]).count() == 0


def test_intervals_hold_the_scores():
    vectors = np.floor(256 * np.random.default_rng(2).normal(size=(200, 70)))
    codes, fit, rest = hard_negatives.one_bit_codes(vectors)
    rows = object.__new__(hard_negatives.Rows)
    rows.codes, rows.fit, rows.rest, rows.length = codes, fit.astype(np.float32), rest, np.linalg.norm(vectors, axis=1)
    estimate, off = hard_negatives.intervals(hard_negatives.Anchors(vectors[:50]), slice(0, 50), rows, slice(0, 200))
    scores, lengths = vectors[:50] @ vectors.T, rows.length[:50, None] * rows.length
    assert (abs(estimate - scores) <= off).all() and (off < 0.35 * lengths).mean() > 0.9
