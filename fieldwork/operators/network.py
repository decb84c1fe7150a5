"""A data-parallel trainer for small dense networks (local SGD with model averaging).

Rows never leave the executors.  Each epoch is one Spark job: the current
weights (and Adam moments) are broadcast, every partition of the training
rows runs mini-batch Adam over its own rows in ``mapInArrow`` and returns
its updated parameters, and the driver averages them weighted by row count
(McMahan et al., 2017).  A second job scores the validation rows for the
epoch's validation loss, which drives early stopping with best-weight
restore.  Only parameters (model-sized) cross the driver.  The training rows
are repartitioned once by a hash of their key and persisted, so results do
not depend on how the input happened to be split.

Supported: ReLU hidden layers, dropout, L1 and L2 weight penalties, batch
normalisation (running statistics averaged across partitions like the
weights), embedding tables
for hashed categorical buckets, and linear (MSE or MAE), sigmoid
(binary cross-entropy) or softmax (sparse categorical cross-entropy) heads.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)
#: Partitions of a table whose rows would fit in fewer.
SMALL_TABLE_PARTITIONS = 32
#: Inputs and labels that a task holds while it trains, about 64 MB and as much again while they are put together.
NUMBERS_A_TASK = 8_000_000
#: Rows that a task sends through the layers at a time when it measures or scores.
ROWS_AT_ONCE = 1024


@dataclass
class NetworkSpec:
    hidden: list[int]
    output: str = "sigmoid"          # sigmoid | softmax | linear
    loss: str = "bce"                # bce | ce | mse | mae
    n_out: int = 1
    dropout: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    batch_norm: bool = False
    bn_momentum: float = 0.99
    learning_rate: float = 1e-3
    batch_size: int = 256
    epochs: int = 50
    patience: int | None = 5
    min_delta: float = 1e-3
    seed: int = 0
    embeddings: list[tuple[str, int, int]] = field(default_factory=list)   # (column, buckets, dim)


@dataclass
class TrainedNetwork:
    spec: NetworkSpec
    params: list[np.ndarray]
    n_inputs: int
    history: list[tuple[int, float, float]]
    #: (epoch, training loss, validation loss, training accuracy, validation accuracy), measured after each epoch if asked for
    measures: list[tuple[int, float, float, float, float]] = field(default_factory=list)

    def embedding(self, i: int) -> np.ndarray:
        return self.params[i]


def _layout(spec: NetworkSpec) -> list[dict]:
    """Parameter indices per layer: W, b and, with batch normalisation of its inputs, gamma, beta, running mean and variance."""
    i = len(spec.embeddings)
    out = []
    for _ in range(len(spec.hidden) + 1):
        layer = {"w": i, "b": i + 1}
        i += 2
        if spec.batch_norm:
            layer.update({"g": i, "be": i + 1, "rm": i + 2, "rv": i + 3})
            i += 4
        out.append(layer)
    return out


def init_params(spec: NetworkSpec, n_inputs: int) -> list[np.ndarray]:
    rng = np.random.default_rng(spec.seed)
    params: list[np.ndarray] = []
    for _, buckets, dim in spec.embeddings:
        params.append(rng.uniform(-0.05, 0.05, (buckets, dim)))
    width = n_inputs + sum(d for _, _, d in spec.embeddings)
    for h in spec.hidden + [spec.n_out]:
        limit = math.sqrt(6.0 / (width + h))
        params.append(rng.uniform(-limit, limit, (width, h)))
        params.append(np.zeros(h))
        if spec.batch_norm:
            params += [np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)]
        width = h
    return params


BN_EPS = 1e-3


def _forward(spec, params, x, idx, rng=None, train_stats=False):
    """Output, what each layer was given, and how that was made: (active units before, normalisation, dropout mask).

    ``train_stats`` normalises with batch statistics (training) instead of running ones.
    """
    n_emb = len(spec.embeddings)
    parts = [x] + [params[i][idx[:, i]] for i in range(n_emb)]
    h = np.concatenate(parts, axis=1) if n_emb else x
    cache, made = [], []
    lay = _layout(spec)
    for li, L in enumerate(lay):
        active, bn, mask = h > 0, None, None
        if spec.batch_norm:
            mu, var = (h.mean(0), h.var(0)) if train_stats else (params[L["rm"]], params[L["rv"]])
            zhat = (h - mu) / np.sqrt(var + BN_EPS)
            bn = (zhat, var, mu)
            h = params[L["g"]] * zhat + params[L["be"]]
        if li and rng is not None and spec.dropout > 0:
            mask = (rng.random(h.shape) >= spec.dropout) / (1.0 - spec.dropout)
            h = h * mask
        cache.append(h)
        made.append((active, bn, mask))
        h = h @ params[L["w"]] + params[L["b"]]
        if li < len(lay) - 1:
            h = np.maximum(h, 0.0)
    return h, cache, made


def _activate(spec, out):
    if spec.output == "sigmoid":
        return 1.0 / (1.0 + np.exp(-np.clip(out, -60, 60)))
    if spec.output == "softmax":
        e = np.exp(out - out.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)
    return out


def _loss(spec, prob, y):
    eps = 1e-7
    if spec.loss == "bce":
        p = np.clip(prob[:, 0], eps, 1 - eps)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p))
    if spec.loss == "ce":
        p = np.clip(prob[np.arange(len(y)), y.astype(int)], eps, 1.0)
        return -np.log(p)
    if spec.loss == "mae":
        return np.abs(prob[:, 0] - y)
    return (prob[:, 0] - y) ** 2


def _grad_out(spec, prob, y):
    n = len(y)
    if spec.loss == "bce":
        return (prob - y[:, None]) / n
    if spec.loss == "ce":
        g = prob.copy()
        g[np.arange(n), y.astype(int)] -= 1.0
        return g / n
    if spec.loss == "mae":
        return np.sign(prob - y[:, None]) / n
    return 2.0 * (prob - y[:, None]) / n


def _backward(spec, params, x, idx, y, rng):
    out, cache, made = _forward(spec, params, x, idx, rng, train_stats=spec.batch_norm)
    prob = _activate(spec, out)
    loss = _loss(spec, prob, y)
    lay = _layout(spec)
    grads = [np.zeros_like(a) for a in params]
    g = _grad_out(spec, prob, y)
    for li in reversed(range(len(lay))):
        L = lay[li]
        active, bn, mask = made[li]
        grads[L["w"]] = cache[li].T @ g
        grads[L["b"]] = g.sum(0)
        g = g @ params[L["w"]].T
        if mask is not None:
            g = g * mask
        if bn is not None:
            zhat, var, _ = bn
            grads[L["g"]] = (g * zhat).sum(0)
            grads[L["be"]] = g.sum(0)
            gh = g * params[L["g"]]
            g = (gh - gh.mean(0) - zhat * (gh * zhat).mean(0)) / np.sqrt(var + BN_EPS)
        if li:
            g = g * active
    for L in lay:
        w = params[L["w"]]
        if spec.l2 > 0:
            grads[L["w"]] = grads[L["w"]] + 2.0 * spec.l2 * w
        if spec.l1 > 0:
            grads[L["w"]] = grads[L["w"]] + spec.l1 * np.sign(w)
    col = x.shape[1]
    for i, (_, buckets, dim) in enumerate(spec.embeddings):
        ge = np.zeros((buckets, dim))
        np.add.at(ge, idx[:, i], g[:, col:col + dim])
        grads[i] = ge
        col += dim
    running = None
    if spec.batch_norm:
        running = [(L["rm"], L["rv"], bn[2], bn[1]) for L, (_, bn, _) in zip(lay, made)]
    return grads, float(loss.sum()), running


def _arrays(rows: pa.RecordBatch, features: str, label: str | None, buckets: list[str]):
    x = rows.column(features).flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(rows), -1)
    y = rows.column(label).to_numpy(zero_copy_only=False).astype(np.float64, copy=False) if label else np.zeros(len(rows))
    idx = np.column_stack([rows.column(b).to_numpy(zero_copy_only=False) for b in buckets]).astype(np.int64) if buckets else np.zeros((len(rows), 0), np.int64)
    return x, y, idx


def _few_rows(batches):
    """The batches in slices, so that memory doesn't grow with them."""
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _flat(arrs):
    return np.concatenate([a.ravel() for a in arrs])


def _unflat(vec, like):
    out, i = [], 0
    for a in like:
        out.append(vec[i:i + a.size].reshape(a.shape))
        i += a.size
    return out


def _training_tasks(rows: int, width: int, batch_size: int) -> int:
    """Several mini-batches for each task, and a bounded part of the table; the cluster's size doesn't matter, so weights are the same on any."""
    return max(1, math.ceil(rows * width / NUMBERS_A_TASK), min(SMALL_TABLE_PARTITIONS, rows // (batch_size * 4)))


def train_network(df: DataFrame, spec: NetworkSpec, key: str, features: str = "features", label: str = "label",
                  part: str = "part", buckets: list[str] | None = None, n_partitions: int | None = None,
                  measure: bool = False) -> TrainedNetwork:
    """Fit on rows with ``part == 'train'``; early-stop on rows with ``part == 'valid'`` (if any).

    ``measure`` adds losses and accuracies of both parts after each epoch, without dropout.
    """
    spark = df.sparkSession
    buckets = buckets or [c for c, _, _ in spec.embeddings]
    cols = [key, features, label] + buckets
    train = df.where(F.col(part) == "train").select(*cols)
    valid = df.where(F.col(part) == "valid").select(*cols)
    n_train = train.count()
    first = train.select(features).first()
    n_inputs = len(first[0]) if first else 0
    p = n_partitions or _training_tasks(n_train, n_inputs + len(buckets) + 1, spec.batch_size)
    used = [features, label] + buckets
    train = train.repartition(p, key).select(*used).persist()
    valid = valid.repartition(max(1, p // 4), key).select(*used).persist()
    has_valid = valid.limit(1).count() > 0
    params = init_params(spec, n_inputs)
    m = [np.zeros_like(a) for a in params]
    v = [np.zeros_like(a) for a in params]
    step = 0
    history: list[tuple[int, float, float]] = []
    measures: list[tuple[int, float, float, float, float]] = []
    best = (float("inf"), None, 0)
    wait = 0
    sc = spark.sparkContext
    size = sum(a.size for a in params)
    for epoch in range(1, spec.epochs + 1):
        state = sc.broadcast((_flat(params), _flat(m), _flat(v), step))
        like = params

        def local_epoch(batches, state=state, epoch=epoch):
            w0, m0, v0, t0 = state.value
            parts = [_arrays(rows, features, label, buckets) for rows in batches if len(rows)]
            if not parts:
                return
            x, y, idx = (np.concatenate(a) for a in zip(*parts))
            del parts
            pid = TaskContext.get().partitionId()
            rng = np.random.default_rng([spec.seed, epoch, pid])
            w, mm, vv = _unflat(w0.copy(), like), _unflat(m0.copy(), like), _unflat(v0.copy(), like)
            order = rng.permutation(len(y))
            t = t0
            total = 0.0
            b1, b2, eps, lr = 0.9, 0.999, 1e-7, spec.learning_rate
            for s in range(0, len(order), spec.batch_size):
                sel = order[s:s + spec.batch_size]
                grads, loss_sum, running = _backward(spec, w, x[sel], idx[sel], y[sel], rng)
                total += loss_sum
                t += 1
                if running:
                    mom = spec.bn_momentum
                    for rm, rv, mu, var in running:
                        w[rm] = mom * w[rm] + (1 - mom) * mu
                        w[rv] = mom * w[rv] + (1 - mom) * var
                for i, g in enumerate(grads):
                    mm[i] = b1 * mm[i] + (1 - b1) * g
                    vv[i] = b2 * vv[i] + (1 - b2) * g * g
                    mhat = mm[i] / (1 - b1 ** t)
                    vhat = vv[i] / (1 - b2 ** t)
                    w[i] = w[i] - lr * mhat / (np.sqrt(vhat) + eps)
            # moments only scale the steps, so half the digits do
            state = [_flat(w).tobytes(), *(_flat(a).astype(np.float32).tobytes() for a in (mm, vv))]
            yield pa.RecordBatch.from_pydict({"n": [len(y)], "loss": [total], "steps": [t - t0], **{c: pa.array([a], pa.binary()) for c, a in zip("wmv", state)}})

        res = train.mapInArrow(local_epoch, "n long, loss double, steps long, w binary, m binary, v binary")
        tot = _sum_on_executors(res.rdd.map(_weighted), p)
        total_n = tot[0]
        params = _unflat(tot[3] / total_n, params)
        m = _unflat(tot[4].astype(float) / total_n, params)
        v = _unflat(tot[5].astype(float) / total_n, params)
        step += int(round(tot[2] / total_n))
        train_loss = tot[1] / total_n
        valid_loss, valid_accuracy = evaluate(valid, spec, params, features, label, buckets) if has_valid else (train_loss, float("nan"))
        if measure:
            loss, accuracy = evaluate(train, spec, params, features, label, buckets)
            measures.append((epoch, loss, float(valid_loss), accuracy, valid_accuracy))
        history.append((epoch, float(train_loss), float(valid_loss)))
        state.unpersist()
        if valid_loss < best[0] - (spec.min_delta if best[1] is not None else 0.0):
            best = (valid_loss, [a.copy() for a in params], epoch)
            wait = 0
        else:
            wait += 1
            if spec.patience is not None and wait >= spec.patience:
                break
    train.unpersist()
    valid.unpersist()
    final = best[1] if (best[1] is not None and spec.patience is not None) else params
    return TrainedNetwork(spec, final, n_inputs, history, measures)


def _weighted(r):
    n = r["n"]
    return (n, r["loss"], r["steps"] * n, np.frombuffer(r["w"]) * n, *(np.frombuffer(r[c], np.float32) * np.float32(n) for c in "mv"))


def _add(a, b):
    return tuple(x + y for x, y in zip(a, b))


def _sum_on_executors(rows, partitions: int):
    """The sum of an RDD's rows, added up by groups first: the driver receives one row however many partitions trained."""
    if partitions > 1:
        groups = math.isqrt(partitions)
        rows = rows.mapPartitionsWithIndex(lambda i, some: ((i % groups, r) for r in some)).reduceByKey(_add, groups) \
            .map(lambda group: (0, group[1])).reduceByKey(_add, 1).values()
    return rows.first()


def evaluate(df: DataFrame, spec: NetworkSpec, params, features: str, label: str, buckets: list[str]) -> tuple[float, float]:
    """Mean loss and, for classifiers, the share of rows whose most probable class (the lowest on ties) is right."""
    bc = df.sparkSession.sparkContext.broadcast(params)

    def run(batches):
        for rows in _few_rows(batches):
            x, y, idx = _arrays(rows, features, label, buckets)
            prob = _activate(spec, _forward(spec, bc.value, x, idx)[0])
            predicted = prob.argmax(1) if spec.output == "softmax" else prob[:, 0] > 0.5
            yield pa.RecordBatch.from_pydict({"n": [len(rows)], "loss": [float(_loss(spec, prob, y).sum())], "right": [int((predicted == y).sum())]})

    n, loss, right = df.mapInArrow(run, "n long, loss double, right long").agg(F.sum("n"), F.sum("loss"), F.sum("right")).first()
    bc.unpersist()
    return (loss / n, right / n) if n else (float("nan"), float("nan"))


def score_network(df: DataFrame, net: TrainedNetwork, keep: list[str], features: str = "features",
                  buckets: list[str] | None = None, out_col: str = "probability") -> DataFrame:
    """Add the network output: a probability (sigmoid), class probabilities (softmax) or a value (linear)."""
    spec = net.spec
    buckets = buckets or [c for c, _, _ in spec.embeddings]
    bc = df.sparkSession.sparkContext.broadcast(net.params)
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(
        out_col, T.ArrayType(T.DoubleType()) if spec.output == "softmax" else T.DoubleType())])

    def run(batches):
        for rows in _few_rows(batches):
            x, _, idx = _arrays(rows, features, None, buckets)
            prob = _activate(spec, _forward(spec, bc.value, x, idx)[0])
            out = pa.array(list(prob) if spec.output == "softmax" else prob[:, 0])
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), out], names=[*keep, out_col])

    return df.select(*set(keep + [features] + buckets)).mapInArrow(run, schema)


def history_frame(spark: SparkSession, net: TrainedNetwork) -> DataFrame:
    """(epoch, train_loss, valid_loss, best, final) of a trained network."""
    hist = net.history
    best_epoch = min(hist, key=lambda h: (h[2], h[0]))[0] if hist else None
    last = hist[-1][0] if hist else None
    rows = [(e, tl, vl, e == best_epoch, e == last) for e, tl, vl in hist]
    return spark.createDataFrame(rows, "epoch int, train_loss double, valid_loss double, best boolean, final boolean")
