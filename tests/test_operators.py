"""Operators checked against brute force on small rows built here (including nulls, ties and repeats)."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldwork.operators import images, network, split
from fieldwork.plans.census import age_bucket


def test_hash_split_exact_and_partition_independent(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "key")
    a = split.hash_split(df.repartition(1), "key", 7, 0.2).toPandas().sort_values("key")
    b = split.hash_split(df.repartition(7), "key", 7, 0.2).toPandas().sort_values("key")
    assert (a["part"] == "valid").sum() == 200
    assert list(a["part"]) == list(b["part"])


def test_kth_smallest_matches_sort_with_band_search(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 50, 3000)  # many ties on purpose
    df = spark.createDataFrame(pd.DataFrame({"v": vals, "id": np.arange(3000)}))
    for k in (1, 17, 1500, 3000):
        row = split.kth_smallest(df, ["v", "id"], k, exact_limit=100)
        want = sorted(zip(vals, range(3000)))[k - 1]
        assert (row["v"], row["id"]) == want


def test_stratified_split_counts(spark):
    pdf = pd.DataFrame({"key": np.arange(103), "y": [0] * 70 + [1] * 33})
    out = split.stratified_split(spark.createDataFrame(pdf), "key", "y", 0, 0.25).toPandas()
    counts = out[out["part"] == "valid"].groupby("y").size().to_dict()
    assert counts == {0: math.ceil(0.25 * 70), 1: math.ceil(0.25 * 33)}


def test_stratified_split_holds_out_the_least_hashes(spark, monkeypatch):
    monkeypatch.setattr(split, "SLOT_ROWS", 20)
    labels = [None] * 30 + ["common"] * 900 + [f"c{i}" for i in range(25)]
    df = spark.createDataFrame([(i, y) for i, y in enumerate(labels)], "key long, y string")
    out = split.stratified_split(df, "key", "y", 3, 0.3).toPandas()
    assert list(out.columns) == ["key", "y", "part"] and len(out) == len(labels)
    order = {k: (int(hashlib.md5(f"3:{k}".encode()).hexdigest()[:8], 16), k) for k in range(len(labels))}
    want = set()
    for y in set(labels):
        members = sorted((k for k, label in enumerate(labels) if label == y), key=order.get)
        want |= set(members[:math.ceil(0.3 * len(members))])
    assert set(out.loc[out["part"] == "valid", "key"]) == want
    assert set(split.stratified_split(df, "key", "y", 3, 0.0).toPandas()["part"]) == {"train"}


def test_group_split_keeps_groups_whole(spark):
    # one heavy group holding most rows, as in a skewed artist column
    groups = ["heavy"] * 500 + [f"g{i}" for i in range(40) for _ in range(3)]
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "r": range(len(groups))}))
    out = split.group_split(df, "g", 0, 0.75).toPandas()
    assert out.groupby("g")["part"].nunique().max() == 1
    assert out.drop_duplicates("g")["part"].eq("train").sum() == math.floor(0.75 * 41)


def test_contiguous_folds(spark):
    df = spark.createDataFrame(pd.DataFrame({"id": [5, 1, 9, 3, 7, 11, 2]}))
    out = split.contiguous_folds(df, "id", 3).toPandas().sort_values("id")
    assert list(out["fold"]) == [0, 0, 0, 1, 1, 2, 2]


def test_kernel_cases_from_worked_examples():
    # difference kernel on 1, 4, 9 gives 3, 5; the symmetric Spencer weights sum to 1
    from fieldwork.plans.sales import KERNELS
    y = [1.0, 4.0, 9.0]
    w = KERNELS["diff"]
    assert [sum(w[j] * y[i + j] for j in range(2)) for i in range(2)] == [3.0, 5.0]
    assert math.isclose(sum(KERNELS["spencer"]) * 320, 320.0)


def test_emboss_on_ones_and_pooling():
    out = images.convolve_same(np.ones((3, 3)), images.EMBOSS)
    assert out[1, 1] == 1 and out[0, 0] == 5 and out[2, 2] == -3
    assert images.max_pool(np.arange(16.0).reshape(4, 4)).tolist() == [[5.0, 7.0], [13.0, 15.0]]
    img = np.arange(12.0).reshape(3, 4)
    assert np.allclose(images.resize_bilinear(img, 3, 4), img)


def test_augment_is_seeded_and_bounded():
    x = np.random.default_rng(0).random((16, 16))
    a = images.augment(x, 0, 5, 1)
    b = images.augment(x, 0, 5, 1)
    assert np.array_equal(a, b) and a.min() >= 0 and a.max() <= 1


def test_age_buckets(spark):
    df = spark.createDataFrame([(17,), (18,), (64,), (65,)], "age long")
    assert [r[0] for r in df.select(age_bucket()).collect()] == [0, 1, 9, 10]


@pytest.mark.parametrize("batch_norm", [False, True])
def test_network_gradients_match_finite_differences(batch_norm):
    spec = network.NetworkSpec(hidden=[5, 4], output="sigmoid", loss="bce", embeddings=[("e", 6, 2)], l2=0.01,
                               l1=0.003, batch_norm=batch_norm)
    params = network.init_params(spec, 3)
    rng = np.random.default_rng(0)
    params = [p + rng.normal(scale=0.1, size=p.shape) for p in params]
    x, idx, y = rng.normal(size=(7, 3)), rng.integers(0, 6, size=(7, 1)), rng.integers(0, 2, 7).astype(float)
    weights = [L["w"] for L in network._layout(spec)]

    def total(ps):
        out, _, _ = network._forward(spec, ps, x, idx, train_stats=batch_norm)
        reg = sum(spec.l2 * (ps[i] ** 2).sum() + spec.l1 * np.abs(ps[i]).sum() for i in weights)
        return network._loss(spec, network._activate(spec, out), y).sum() / len(y) + reg

    grads, _, _ = network._backward(spec, params, x, idx, y, None)
    running = {L[k] for L in network._layout(spec) for k in ("rm", "rv") if k in L}
    for pi in range(len(params)):
        if pi in running:
            continue
        flat = params[pi].ravel()
        for j in range(0, flat.size, max(1, flat.size // 5)):
            old = flat[j]
            flat[j] = old + 1e-6
            up = total(params)
            flat[j] = old - 1e-6
            down = total(params)
            flat[j] = old
            assert math.isclose(grads[pi].ravel()[j], (up - down) / 2e-6, rel_tol=1e-4, abs_tol=1e-7)


def test_network_fits_a_separable_problem(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    rows = [(i, v.tolist(), float(v[0] + v[1] > 0), "train" if i % 4 else "valid") for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "k long, features array<double>, label double, part string")
    spec = network.NetworkSpec(hidden=[8], batch_size=32, epochs=40, patience=10, learning_rate=0.01, batch_norm=True)
    net = network.train_network(df, spec, key="k")
    scored = network.score_network(df.where("part = 'valid'"), net, ["k", "label"]).toPandas()
    assert ((scored.probability > 0.5) == (scored.label == 1)).mean() > 0.9


def test_order_statistics_with_ties_at_every_rank(spark):
    values = sorted([1.0] * 400 + [2.0] * 400 + [float(v) for v in range(3, 203)])
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v double, i long")
    ranks = [0, 399, 400, 799, 800, 999]
    assert split.order_statistics(df, "v", ranks, exact_limit=5) == {k: values[k] for k in ranks}
    for k in (1, 400, 401, 1000):
        row = split.kth_smallest(df, ["v", "i"], k, exact_limit=5)
        assert (row["v"], row["i"]) == (values[k - 1], k - 1)


def test_exact_quantile_by_selection_matches_pandas(spark):
    rng = np.random.default_rng(10)
    vals = np.concatenate([rng.normal(size=5000), np.full(300, 1.25), [np.nan] * 20])  # ties and nulls
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    from fieldwork.operators.split import order_statistics
    ranks = [0, 17, 2500, 4999, 5299]
    got = order_statistics(df, "v", ranks, exact_limit=500)
    srt = np.sort(vals[~np.isnan(vals)])
    assert [got[r] for r in ranks] == [srt[r] for r in ranks]
    q = split.exact_quantile(df, "v", [0.25, 0.5, 0.75])
    assert np.allclose(q, pd.Series(vals).dropna().quantile([0.25, 0.5, 0.75]).to_numpy())
