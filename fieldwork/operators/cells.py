"""Nearest neighbours of many points among many others, without comparing all pairs.

The reference points are dealt into cells.  Exact search uses the boxes of a k-d
partition: a query looks through its own cell first, and then only through those whose
box is no farther away than the k-th neighbour found.  Approximate search uses
clusters: a query looks through the few whose centres are nearest.

Cells are bounded in number, so their boxes and centres can go everywhere.  A
cell with many points or queries is searched in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS, MOST_CELLS = 2048, 1 << 14
#: Points that show where cells should lie, and the most numbers that they may hold: 64 MB.
SAMPLE, SAMPLE_NUMBERS = 50_000, 1 << 23
#: Points of either side that meet in one task.
BLOCK = 8192


def _search(k: int, decimals: int | None):
    def run(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(r):
            r = r.sort_values("rid")
            points, ids = np.stack(r["rvec"].to_numpy()).astype(float), r["rid"].to_numpy()
            for first in range(0, len(q), 256):
                some = q.iloc[first:first + 256]
                distance = np.sqrt(sum((x[:, None] - p[None, :]) ** 2 for x, p in zip(np.stack(some["qvec"].to_numpy()).astype(float).T, points.T)))
                if decimals is not None:
                    distance = distance.round(decimals)
                # ids are in order, so a stable sort gives ties to the smaller one
                best = np.argsort(distance, 1, kind="stable")[:, :k]
                found.append(pd.DataFrame({"qid": np.repeat(some["qid"].to_numpy(), best.shape[1]), "rid": ids[best].ravel(),
                                           "distance": np.take_along_axis(distance, best, 1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"qid": [], "rid": [], "distance": []}).astype({"qid": "int64", "rid": "int64"})
    return run


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("qid").orderBy("distance", "rid")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def _in_cells(queries: DataFrame, reference: DataFrame, k: int, decimals: int | None) -> DataFrame:
    """The k nearest of each query within each cell it names."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    sizes = F.broadcast(blocks(queries, "q_blocks").join(blocks(reference, "r_blocks"), "cell"))

    def dealt(rows: DataFrame, own: str, other: str, key: str) -> DataFrame:
        return rows.join(sizes, "cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}_blocks"))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks").cast("long") - 1))).drop("q_blocks", "r_blocks")

    meet = ["cell", "q", "r"]
    return dealt(queries, "q", "r", "qid").groupBy(*meet).cogroup(dealt(reference, "r", "q", "rid").groupBy(*meet)).applyInPandas(
        _search(k, decimals), "qid long, rid long, distance double")


def _sample(reference: DataFrame, n: int) -> np.ndarray:
    rows = max(1, min(SAMPLE, SAMPLE_NUMBERS // max(1, len(reference.first()["rvec"]))))
    some = reference.where(F.pmod(F.xxhash64("rid"), F.lit(-(-n // rows))) == 0)
    return np.stack(some.select("rvec").toPandas()["rvec"].to_numpy()).astype(float)


def _halves(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A complete tree of cuts: node ``i`` cuts its widest side at the median; its halves are nodes ``2i + 1`` and ``2i + 2``."""
    side, cut = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
    parts = {0: points}
    for i in range(len(side)):
        here = parts.pop(i)
        if len(here):
            side[i] = np.ptp(here, 0).argmax()
            cut[i] = np.median(here[:, side[i]])
        right = here[:, side[i]] > cut[i]
        parts[2 * i + 1], parts[2 * i + 2] = here[~right], here[right]
    return side, cut


def _cell_of(vector: str, side: np.ndarray, cut: np.ndarray) -> Column:
    def find(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_numpy()).astype(float) if len(vectors) else np.zeros((0, 1))
        node, at = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(x) and node[0] < len(side):
            node = 2 * node + 1 + (x[at, side[node]] > cut[node])
        return pd.Series(node - len(side))

    return F.pandas_udf(find, "long")(vector)


def exact_neighbours(queries: DataFrame, reference: DataFrame, k: int, decimals: int | None = None, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``qid, rank, rid, distance`` of the k nearest reference points by Euclidean distance; ties go to the smaller ``rid``.

    ``queries`` holds ``qid long, qvec array<double>``, ``reference`` ``rid
    long, rvec array<double>``.  With ``decimals``, distances are rounded
    before they are compared.  With fewer than k reference points, all are neighbours.
    """
    n = reference.count()
    if not n:
        return queries.sparkSession.createDataFrame([], "qid long, rank int, rid long, distance double")
    depth = int(np.ceil(np.log2(max(1, min(MOST_CELLS, n / cell_rows)))))
    side, cut = _halves(_sample(reference, n), depth)
    placed = reference.withColumn("cell", _cell_of("rvec", side, cut)).persist()
    asked = queries.withColumn("cell", _cell_of("qvec", side, cut)).persist()
    dims = len(placed.first()["rvec"])
    boxes = placed.groupBy("cell").agg(*[f(F.col("rvec")[i]) for f in (F.min, F.max) for i in range(dims)]).toPandas().to_numpy(float)
    cells, low, high = boxes[:, 0].astype(int), boxes[:, 1:dims + 1], boxes[:, dims + 1:]

    near = _nearest(_in_cells(asked, placed, k, decimals), k).drop("rank").persist()
    reach = near.groupBy("qid").agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("reach"))
    slack = 1e-9 if decimals is None else 10.0 ** -decimals

    def cells_within(frames):
        for frame in frames:
            for first in range(0, len(frame), 256):
                some = frame.iloc[first:first + 256]
                x = np.stack(some["qvec"].to_numpy()).astype(float)
                gap = np.sqrt(sum(np.maximum(np.maximum(lo[None, :] - v[:, None], v[:, None] - hi[None, :]), 0) ** 2 for v, lo, hi in zip(x.T, low.T, high.T)))
                reached = (gap <= some["reach"].fillna(np.inf).to_numpy()[:, None] * (1 + 1e-12) + slack) & (cells[None, :] != some["cell"].to_numpy()[:, None])
                q, c = np.nonzero(reached)
                yield pd.DataFrame({"qid": some["qid"].to_numpy()[q], "qvec": some["qvec"].to_numpy()[q], "cell": cells[c]})

    more = asked.join(reach, "qid", "left").mapInPandas(cells_within, "qid long, qvec array<double>, cell long")
    return _nearest(near.unionByName(_in_cells(more, placed, k, decimals)), k).select("qid", "rank", "rid", "distance")


def _centres(points: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, n).astype(int)]
    for _ in range(rounds):
        own = (-2 * points @ centres.T + (centres ** 2).sum(1)).argmin(1)
        count = np.bincount(own, minlength=n)
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def _nearest_centres(vector: str, centres: np.ndarray, n: int) -> Column:
    def find(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        x = np.stack(vectors.to_numpy()).astype(float)
        return pd.Series(list(np.argsort(-2 * x @ centres.T + (centres ** 2).sum(1), 1, kind="stable")[:, :n].astype(np.int64)))

    return F.pandas_udf(find, "array<long>")(vector)


def approximate_neighbours(queries: DataFrame, reference: DataFrame, k: int, clusters: int | None = None, probes: int = 16) -> DataFrame:
    """As ``exact_neighbours``, but only among the ``probes`` clusters nearest to each query.

    By default there are about as many clusters as the square root of the
    number of points.  Distances are exact; a neighbour may be missed.
    """
    n = reference.count()
    if not n:
        return queries.sparkSession.createDataFrame([], "qid long, rank int, rid long, distance double")
    points = _sample(reference, n)
    centres = _centres(points, min(len(points), clusters or min(4096, int(n ** 0.5) + 1)))
    placed = reference.withColumn("cell", F.explode(_nearest_centres("rvec", centres, 1)))
    asked = queries.withColumn("cell", F.explode(_nearest_centres("qvec", centres, probes)))
    return _nearest(_in_cells(asked, placed, k, None), k).select("qid", "rank", "rid", "distance")
