"""Multi-step forecasts and the holiday fit against NumPy and their own laws."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from fieldwork.operators.timeseries import lag_and_step_table
from fieldwork.plans import multistep


def test_lags_and_steps_count_calendar_days(spark):
    rows = spark.createDataFrame([("a", "2020-01-01", 1.0), ("a", "2020-01-02", 2.0), ("a", "2020-01-04", 4.0)], "k string, d string, v double")
    got = lag_and_step_table(rows.withColumn("d", F.to_date("d")), ["k"], "d", "v", 2, 2).toPandas().set_index("d").sort_index()
    assert list(got.columns) == ["k", "lag_1", "lag_2", "step_1", "step_2"]
    days = [str(d) for d in got.index]
    assert days == ["2019-12-31", *(f"2020-01-0{i}" for i in range(1, 7))]
    assert got.loc[got.index[3], ["lag_1", "lag_2", "step_1", "step_2"]].tolist()[:2] == [2.0, 1.0]
    assert np.isnan(got["step_1"].iloc[3]) and got["step_2"].iloc[3] == 4.0
    assert got["lag_1"].iloc[5] == 4.0 and np.isnan(got["step_1"].iloc[5])


def family_series(root):
    sales = pd.read_parquet(os.path.join(root, "store_sales.parquet")).drop_duplicates("id").dropna(subset=["sales"])
    sales["date"] = pd.to_datetime(sales["date"])
    return sales[sales["date"].dt.year == 2017].astype({"sales": float}).groupby(["family", "date"])["sales"].mean()


def test_family_forecasts_equal_numpy(spark, sf001):
    series = family_series(sf001)
    got = multistep.store_family_multioutput_forecast(spark, sf001).toPandas()
    got["origin_date"] = pd.to_datetime(got["origin_date"])
    assert got["step"].between(1, 16).all() and not got.duplicated(["family", "origin_date", "step"]).any()
    compared = 0
    for family, part in got.groupby("family"):
        s = series[family].reindex(pd.date_range("2016-12-25", "2017-09-10"))
        lags = np.column_stack([s.shift(k) for k in range(1, 5)])
        steps = np.column_stack([s.shift(-k) for k in range(16)])
        train = ~np.isnan(np.column_stack([lags, steps])).any(1) & (s.index < "2017-07-01")
        x, y = lags[train], steps[train]
        w = np.linalg.lstsq(x - x.mean(0), y - y.mean(0), rcond=1e-9)[0]
        forecasts = pd.DataFrame(np.maximum(y.mean(0) + (lags - x.mean(0)) @ w, 0), s.index)
        asked = forecasts[(s.index >= "2017-07-01") & (s.index <= "2017-08-16")].dropna()
        assert sorted(part["origin_date"].unique()) == list(asked.index)
        for r in part.itertuples():
            assert np.isclose(r.forecast, asked.loc[r.origin_date, r.step - 1], atol=1e-6)
            compared += 1
    assert compared == len(got) > 0


def test_strategies_are_compared_on_the_same_days(spark, sf001):
    got = multistep.store_family_strategy_comparison(spark, sf001).toPandas().set_index(["strategy", "step"])
    assert len(got) == 4 * 17 and got["n"].nunique() == 1
    for strategy in ("multioutput", "direct", "dirrec", "recursive"):
        assert np.isclose(got.loc[(strategy, 0), "rmse"], got.loc[strategy]["rmse"].drop(0).mean())
    assert got.loc[("direct", 1), "rmse"] == got.loc[("dirrec", 1), "rmse"] == got.loc[("recursive", 1), "rmse"]
    series = family_series(sf001)
    linear = multistep.store_family_multioutput_forecast(spark, sf001).toPandas()
    actual = [series.get((r.family, pd.Timestamp(r.date)), np.nan) for r in linear.itertuples()]
    errors = linear.assign(error=np.array(actual) - linear["forecast"]).pivot(index=["family", "origin_date"], columns="step", values="error").dropna()
    assert np.isclose(got.loc[("multioutput", 3), "rmse"], np.sqrt((errors[3] ** 2).mean()))
