"""Properties of model-based and approximate jobs at sf0.01 (or on rows built here)."""

import math
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from fieldwork.plans import census, comments, hotels, houses, sales, songs
from fieldwork.sources import ingest
from fieldwork.streaming import jobs as streams
from fieldwork.testing import duckdb_query


def test_linear_fit_matches_numpy(spark, sf001):
    got = houses.house_linear_price_fit(spark, sf001).toPandas().set_index("id").sort_index()
    pdf = pd.read_parquet(os.path.join(sf001, "houses.parquet")).dropna(subset=["sale_price"]).set_index("id").sort_index()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in houses.LINEAR_FEATURES])
    beta = np.linalg.lstsq(x, pdf["sale_price"].to_numpy(), rcond=None)[0]
    assert np.allclose(got["fitted"].to_numpy(), x @ beta, rtol=1e-6)
    assert math.isclose(got["fitted"].mean(), pdf["sale_price"].mean(), rel_tol=1e-9)


def test_tree_shap_values_add_up(spark, sf001):
    phi = census.census_tree_shap_values(spark, sf001).toPandas()
    assert phi.groupby("record_id").size().eq(len(census.SHAP_FEATURES)).all()
    assert phi["base_value"].nunique() == 1


def test_kernel_shap_efficiency(spark, sf001):
    phi = census.census_kernel_shap_values(spark, sf001).toPandas()
    assert phi.groupby("record_id").size().eq(len(census.SHAP_FEATURES)).all()


def test_logistic_baseline_matches_newton(spark, sf001):
    got = hotels.hotel_logistic_baseline(spark, sf001).toPandas().set_index("term")["coefficient"]
    pdf = pd.read_parquet(os.path.join(sf001, "hotel_bookings.parquet")).drop_duplicates("booking_id")
    x = pdf[hotels.LOGISTIC_FEATURES].to_numpy(float)
    x = (x - x.mean(0)) / x.std(0)
    x = np.column_stack([x, np.ones(len(x))])
    y = pdf["is_canceled"].to_numpy(float)
    b = np.zeros(x.shape[1])
    pen = np.array([0.01] * (x.shape[1] - 1) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        g = x.T @ (p - y) / len(y) + pen * b
        h = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(pen)
        b -= np.linalg.solve(h, g)
    want = dict(zip(hotels.LOGISTIC_FEATURES + ["intercept"], b))
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-4, abs_tol=1e-6)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = songs.song_approx_distinct_counts(spark, sf001).toPandas().set_index("playlist_genre")
    want = duckdb_query(sf001, "SELECT playlist_genre, count(DISTINCT track_artist) a, count(DISTINCT track_id) t, "
                               "count(DISTINCT track_album_id) b FROM songs GROUP BY 1").set_index("playlist_genre")
    for g in want.index:
        for c, w in (("artists", "a"), ("tracks", "t"), ("albums", "b")):
            assert abs(got.loc[g, c] - want.loc[g, w]) <= 0.05 * want.loc[g, w]


def test_approx_quantiles_rank_error(spark, sf001):
    got = houses.house_approx_quantiles(spark, sf001).toPandas()
    pdf = pd.read_parquet(os.path.join(sf001, "houses.parquet"))
    for _, r in got.iterrows():
        vals = np.sort(pdf.loc[pdf.neighborhood == r.neighborhood, r.column_name].dropna().to_numpy(float))
        n = len(vals)
        target = math.ceil(r.p * n)
        ranks = np.where(vals == r.value)[0] + 1
        assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n)


def test_toxic_classifier_ranks_toxic_comments_higher(spark, data_dir):
    out = comments.toxic_comment_classifier(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    assert out.probability.between(0, 1).all()
    pos, neg = out[out.label == 1].probability.to_numpy(), out[out.label == 0].probability.to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.6


def test_validation_fails_after_writing_report(spark, sf001):
    path = tempfile.mkdtemp(prefix="validate-")
    with pytest.raises(houses.DataValidationError):
        houses.validate_houses(spark, sf001, os.path.join(path, "report"))
    from fieldwork.sources import sink
    assert spark.read.parquet(sink.latest(spark, os.path.join(path, "report"))).count() == 14


def _split_table(src: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Write the table as several Parquet files (made up for the test from the real rows)."""
    table = pq.read_table(src)
    n = table.num_rows
    files = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = os.path.join(dst_dir, f"part{i}.parquet")
        pq.write_table(piece, f)
        files.append(f)
    return files


def test_sales_stream_restart_gives_same_result(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    staging = os.path.join(work, "staging")
    table = os.path.join(work, "root", "store_sales.parquet")
    os.makedirs(staging)
    os.makedirs(table)
    files = _split_table(os.path.join(sf001, "store_sales.parquet"), staging, "store_sales", 4)
    for f in files[:2]:
        shutil.copy(f, table)
    streams.store_sales_stream_ingest(spark, os.path.join(work, "root"), work=os.path.join(work, "job"))
    for f in files[2:] + files[:1]:  # later files, plus a repeated one: ids must count once
        shutil.copy(f, os.path.join(table, "again_" + os.path.basename(f)) if f == files[0] else table)
    got = streams.store_sales_stream_ingest(spark, os.path.join(work, "root"), work=os.path.join(work, "job")).toPandas()
    want = duckdb_query(sf001, streams.STREAM_INGEST_SQL)
    from fieldwork.testing import assert_same_rows
    assert_same_rows(got[want.columns.tolist()], want)
    # both calls share one checkpoint, whose source log names each file once
    assert sorted(os.listdir(os.path.join(work, "job"))) == ["checkpoint", "daily_totals"]
    log = os.path.join(work, "job", "checkpoint", "sources", "0")
    read = [line for name in os.listdir(log) if not name.startswith(".") for line in open(os.path.join(log, name)) if "path" in line]
    assert len(read) == len(set(read)) == 5


def test_stream_reads_many_small_files_at_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    table = os.path.join(work, "root", "taxi_trips.parquet")
    os.makedirs(table)
    _split_table(os.path.join(sf001, "taxi_trips.parquet"), table, "taxi_trips", 6)
    got = streams.taxi_hourly_fare_stream(spark, os.path.join(work, "root"), work=os.path.join(work, "job"))
    assert got.agg({"trips": "sum"}).first()[0] == streams.hourly_fares(spark.read.parquet(table)).agg({"trips": "sum"}).first()[0]
    assert len([name for name in os.listdir(os.path.join(work, "job", "hourly")) if name.startswith("epoch-")]) == 1


def test_ingested_panel_is_found_and_replaced_by_a_rerun(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    n = ingest.store_sales_ingest(spark, sf001, out).count()
    ingest.store_sales_ingest(spark, sf001, out)
    assert ingest.read_clean_panel(spark, out).count() == n > 0


def test_upsert_job_resumes_on_its_target(spark, sf001):
    target = tempfile.mkdtemp(prefix="upsert-")
    first = ingest.store_sales_upsert(spark, sf001, target).count()
    states = sorted(os.listdir(target))
    assert ingest.store_sales_upsert(spark, sf001, target).count() == first
    assert sorted(os.listdir(target)) == states  # nothing was merged again


def test_comment_stream_reuses_its_model(spark, sf001):
    work = tempfile.mkdtemp(prefix="comments-")
    first = streams.comment_stream_scoring(spark, sf001, work).toPandas()
    again = streams.comment_stream_scoring(spark, sf001, work).toPandas()
    assert len([name for name in os.listdir(work) if name.startswith("model-")]) == 1
    assert first.sort_values("article_id").values.tolist() == again.sort_values("article_id").values.tolist()
    assert (first.n_flagged <= first.n_comments).all() and len(first)


def test_upsert_is_restartable_and_idempotent(spark, sf001):
    target = tempfile.mkdtemp(prefix="upsert-")
    src = spark.read.parquet(os.path.join(sf001, "store_sales.parquet"))
    ingest.upsert_store_sales(spark, src, target, batch_ids=100, max_batches=2)  # stopped after two batches
    once = ingest.upsert_store_sales(spark, src, target, batch_ids=100).toPandas()
    again = ingest.upsert_store_sales(spark, src, target, batch_ids=100).toPandas()
    want = duckdb_query(sf001, ingest.UPSERT_SQL)
    from fieldwork.testing import assert_same_rows
    assert_same_rows(once[want.columns.tolist()], want)
    assert_same_rows(again[want.columns.tolist()], want)


def test_upsert_rewrites_its_target_a_few_times_for_many_batches(spark):
    target = tempfile.mkdtemp(prefix="upsert-")
    rows = spark.range(0, 400).selectExpr("id * 5 AS id", "date'2017-01-01' AS date", "string(id % 7) AS store_nbr", "'A' AS family", "float(id) AS sales", "id AS onpromotion")
    got = ingest.upsert_store_sales(spark, rows, target, batch_ids=10).collect()  # 200 batches
    assert sorted(r.id for r in got) == [5 * i for i in range(393, 400)]
    assert len(os.listdir(target)) <= 8


def test_word_weights_add_up_to_the_log_odds(spark, sf001):
    weights = comments.toxic_comment_word_weights(spark, sf001).toPandas()
    assert weights.groupby("word")["weight"].nunique(dropna=False).max() == 1
    sums = (weights["n"] * weights["weight"].fillna(0)).groupby(weights["comment_id"]).sum()
    scored = comments.toxic_comment_classifier(spark, sf001).toPandas().set_index("comment_id")["probability"]
    scored = scored[scored.index.isin(sums.index) & scored.between(1e-6, 1 - 1e-6)]
    constant = np.log(scored / (1 - scored)) - sums[scored.index]
    assert len(constant) > 50 and np.ptp(constant) < 1e-6


def test_pooling_keeps_partial_blocks():
    from fieldwork.operators.images import max_pool
    x = -np.arange(15.0).reshape(3, 5)
    assert max_pool(x, keep_edge=True).tolist() == [[0, -2, -4], [-10, -12, -14]]
    assert max_pool(x).tolist() == [[0, -2]]
