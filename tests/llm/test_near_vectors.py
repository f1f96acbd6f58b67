"""Links of near vectors, against all pairs."""

import math
import random

import numpy as np
import pytest

from dimsync.llm import near_vectors
from dimsync.llm.near_vectors import find_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, space string"


def some_vectors(n, dimensions=12):
    """Loose vectors, groups around some of them, copies, multiples, and odd rows."""
    r = np.random.default_rng(n)
    base = r.normal(size=(n, dimensions))
    near = base[r.integers(0, n // 10, n)] + r.normal(size=(n, dimensions)) * 0.22
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.concatenate([base, near]).astype(np.float32))]
    rows += [(len(rows) + i, rows[7][1], 1) for i in range(20)] + [(len(rows) + 30 + i, [2 * x for x in rows[i][1]], i % 3) for i in range(9)]
    odd = [None, [], [0.0] * dimensions, [math.nan] * dimensions, [None, *[1.0] * (dimensions - 1)], [math.inf] * dimensions, [1.0, 2.0], [2.0, 4.0]]
    rows += [(9000 + i, v, 1) for i, v in enumerate(odd)] + [(9100, rows[0][1], None), (None, rows[0][1], 0), (None, None, None), (3, rows[3][1], 0)]
    random.Random(1).shuffle(rows)
    return rows


def expected(rows, min_cosine=0.93):
    usable = lambda v, label: label is not None and bool(v) and None not in v and np.isfinite(v).all() and any(v)
    sets = list(range(len(rows)))
    links = [0] * len(rows)
    kinds = {}
    for i, (_, v, label) in enumerate(rows):
        if usable(v, label):
            kinds.setdefault((label, len(v)), []).append(i)
    for members in kinds.values():
        x = np.array([rows[i][1] for i in members], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= min_cosine, 1)), strict=True):
            a, b = members[a], members[b]
            links[a] += 1
            links[b] += 1
            if sets[a] != sets[b]:
                old, new = sets[a], sets[b]
                sets = [new if s == old else s for s in sets]
    first = {}
    for (i, _, _), s in zip(rows, sets, strict=True):
        first[s] = min((x for x in (first.get(s), i) if x is not None), default=None)
    return sorted(((i, n, first[s], i == first[s]) for (i, *_), n, s in zip(rows, links, sets, strict=True)), key=repr)


def found(spark, rows):
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, find_near_vectors(frame).collect()), key=repr)


def test_links_equal_all_pairs(spark):
    rows = some_vectors(700)
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("cell_rows", [60, 150])
def test_many_cells_find_nearly_all(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    rows = some_vectors(700)
    got, want = ({r[0]: r[1:] for r in x if r[0] is not None} for x in (found(spark, rows), expected(rows)))
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(r[0] for r in got.values()) >= 0.95 * sum(r[0] for r in want.values())


def test_a_dense_group_over_many_cells_is_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 100)
    r = np.random.default_rng(2)
    rows = [(i, (np.ones(16) + r.normal(size=16) * 0.05).tolist(), 0) for i in range(600)]
    assert found(spark, rows) == sorted(((i, 599, 0, i == 0) for i in range(600)), key=repr)


def test_no_vectors(spark):
    assert find_near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
