"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestry.llm import hard_negatives as H


def brute(rows, is_anchor, positives=5, negatives=5):
    """Every pair scored.  rows: (id, vector, label)."""
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = max((len(v) for _, v, _ in good), default=0)
    good = [(i, np.array(v + [0] * (size - len(v)), object), label) for i, v, label in good]
    out = []
    for a, v, label in {i: row for row in reversed(good) if is_anchor(i := row[0])}.values():
        scored = sorted((-int(v @ w), i, other) for i, w, other in good)
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            hard = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:negatives]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [3, 64, 70])
def test_same_rows_as_scoring_every_pair(spark, monkeypatch, size):
    monkeypatch.setattr(H, "ROWS", 97)  # several blocks of each kind
    monkeypatch.setattr(H, "ANCHORS", 9)
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((12, size))
    vectors = [(centres[i % 12] + rng.standard_normal(size) * (i % 3)).astype(np.float32).tolist() for i in range(400)]
    vectors[50:90] = [vectors[50]] * 40  # copies, with equal scores
    rows = [(i, v, int(rng.integers(4))) for i, v in enumerate(vectors)]
    rows += [(401, None, 1), (410, vectors[0], None), (403, [float("nan")] * size, 1), (404, [None] * size, 1), (420, [0.0] * size, 2),
             (406, [float("inf")] * size, 1), (407, [1.0], 2), (430, [], 2), rows[17], rows[20]]
    table = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<float>, label int, id int")
    got = H.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = brute(rows, lambda i: i % 10 == 0)
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_intervals_hold_and_rule_out_most_rows():
    rng = np.random.default_rng(4)
    numbers = np.floor(256 * rng.standard_normal((3000, 64)) / 8).astype(np.int64)
    codes, steps, held, rest = H.one_bit_codes(numbers @ H.rotation(64))
    block = object.__new__(H.Block)
    block.size, block.id, block.numbers, block.codes, block.steps, block.held, block.rest = 64, np.arange(3000), numbers, codes, steps, held, rest
    block.ones = np.bitwise_count(codes).sum(axis=2, dtype=np.int64)
    estimate, off = block.intervals(numbers[:50])
    true = numbers[:50] @ numbers.T
    assert (np.abs(true - estimate) <= off).all()
    fifth = np.sort(true, axis=1)[:, -6:-5]
    assert (estimate + off >= fifth).mean() < 0.25


def test_empty_and_lonely_rows(spark):
    table = spark.createDataFrame([(100, [1.0, 0.0], 1)], "vec_id long, embedding array<float>, label int")
    for rows in (table, table.limit(0)):
        assert H.mine_hard_negatives(rows, F.lit(True)).count() == 0
    pair = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [-1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in H.mine_hard_negatives(pair, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
