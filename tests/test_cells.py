"""Neighbour search in cells against comparing all pairs."""

import numpy as np
import pytest

from fieldwork.operators import cells


def tables(spark, queries, points):
    return (spark.createDataFrame([(i, q.tolist()) for i, q in enumerate(queries)], "qid long, qvec array<double>"),
            spark.createDataFrame([(1000 - i, p.tolist()) for i, p in enumerate(points)], "rid long, rvec array<double>"))


def all_pairs(queries, points, k, decimals=9):
    ids = 1000 - np.arange(len(points))
    out = {}
    for i, q in enumerate(queries):
        d = np.sqrt(((points - q) ** 2).sum(1)).round(decimals)
        out[i] = ids[np.lexsort((ids, d))[:k]].tolist()
    return out


@pytest.mark.parametrize("n,block", [(600, 8192), (600, 50), (2, 8192)])
def test_exact_neighbours_equal_all_pairs(spark, monkeypatch, n, block):
    monkeypatch.setattr(cells, "BLOCK", block)
    rng = np.random.default_rng(6)
    # whole numbers make many ties; a third of all points are the same
    points = np.where(rng.random((n, 1)) < 0.33, 2.0, np.round(rng.normal(size=(n, 3)) * 4))
    queries = np.concatenate([np.round(rng.normal(size=(40, 3)) * 4), [[90.0, -90.0, 0.0], [2.0, 2.0, 2.0]]])
    found = cells.exact_neighbours(*tables(spark, queries, points), k=3, decimals=9, cell_rows=40).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["qid"], r["rank"])):
        got.setdefault(r["qid"], []).append(r["rid"])
    assert got == all_pairs(queries, points, 3)


def test_search_in_clusters_finds_most_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 20)) * 3
    points = centres[rng.integers(0, 30, 900)] + rng.normal(size=(900, 20))
    queries = centres[rng.integers(0, 30, 60)] + rng.normal(size=(60, 20))
    q, r = tables(spark, queries, points)
    found = {(x["qid"], x["rid"]) for x in cells.approximate_neighbours(q, r, k=3, clusters=60, probes=12).collect()}
    expected = {(i, rid) for i, ids in all_pairs(queries, points, 3).items() for rid in ids}
    assert len(found) == len(expected) and len(found & expected) >= 0.9 * len(expected)


def test_no_points(spark):
    q, r = tables(spark, np.zeros((2, 2)), np.zeros((1, 2)))
    assert cells.exact_neighbours(q, r.limit(0), 3).count() == cells.approximate_neighbours(q, r.limit(0), 3).count() == 0


def test_sample_of_long_vectors_is_small(spark, monkeypatch):
    monkeypatch.setattr(cells, "SAMPLE_NUMBERS", 4000)
    _, points = tables(spark, np.zeros((1, 40)), np.ones((1000, 40)))
    assert 20 < len(cells._sample(points, 1000)) < 200
