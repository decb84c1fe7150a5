"""The network trainer's gradients against finite differences."""

import numpy as np
import pyarrow as pa
import pytest

from fieldwork.operators import network
from fieldwork.operators.network import NetworkSpec


@pytest.mark.parametrize("hidden", [[], [5], [6, 4]])
@pytest.mark.parametrize("batch_norm", [False, True])
def test_gradients_equal_finite_differences(hidden, batch_norm):
    rng = np.random.default_rng(3)
    spec = NetworkSpec(hidden=hidden, output="softmax", loss="ce", n_out=3, batch_norm=batch_norm, l2=0.01, embeddings=[("b", 4, 2)])
    params = [p + rng.normal(size=p.shape) * 0.1 for p in network.init_params(spec, 3)]
    x, idx, y = rng.normal(size=(12, 3)), rng.integers(0, 4, (12, 1)), rng.integers(0, 3, 12).astype(float)
    weights = [layer["w"] for layer in network._layout(spec)]

    def loss():
        out = network._forward(spec, params, x, idx, train_stats=batch_norm)[0]
        return network._loss(spec, network._activate(spec, out), y).mean() + spec.l2 * sum((params[i] ** 2).sum() for i in weights)

    grads = network._backward(spec, params, x, idx, y, rng)[0]
    running = {layer[k] for layer in network._layout(spec) if batch_norm for k in ("rm", "rv")}
    for i, p in enumerate(params):
        if i in running:
            continue
        for at in list(np.ndindex(p.shape))[:: max(1, p.size // 5)]:
            old, step = p[at], 1e-5
            p[at] = old + step
            above = loss()
            p[at] = old - step
            below = loss()
            p[at] = old
            assert np.isclose(grads[i][at], (above - below) / (2 * step), atol=1e-6)


def test_rows_reach_the_layers_in_small_slices_and_sums_in_one_row(spark):
    batches = [pa.RecordBatch.from_pydict({"i": np.arange(n)}) for n in (5000, 0, 7)]
    slices = list(network._few_rows(batches))
    assert max(map(len, slices)) <= network.ROWS_AT_ONCE and sum(map(len, slices)) == 5007
    for partitions in (1, 9):
        rows = spark.sparkContext.parallelize([(i, np.full(3, i)) for i in range(9)], partitions)
        n, total = network._sum_on_executors(rows if partitions > 1 else rows.filter(lambda r: r[0] == 4), partitions)
        assert (n, total.tolist()) == ((36, [36] * 3) if partitions > 1 else (4, [4] * 3))


def test_training_learns_and_scores_all_rows(spark):
    rows = spark.range(3000).selectExpr("id", "array(id % 10 / 10.0D, 1.0D) AS features", "double(id % 10 > 4) AS label", "if(id % 5 = 0, 'valid', 'train') AS part")
    net = network.train_network(rows, NetworkSpec(hidden=[8], batch_size=64, epochs=30, patience=None, learning_rate=0.01), key="id", measure=True)
    assert net.measures[-1][3] > 0.95 and net.measures[-1][1] < net.measures[0][1]
    scored = network.score_network(rows, net, ["id", "label"]).toPandas()
    assert len(scored) == 3000 and ((scored.probability > 0.5) == scored.label).mean() > 0.95


@pytest.mark.parametrize("width", [61, 785])
def test_wide_rows_are_dealt_to_more_tasks(width):
    rows = 16_000_000
    assert rows * width / network._training_tasks(rows, width, 256) <= network.NUMBERS_A_TASK
    assert network._training_tasks(2_000, width, 256) == 1
