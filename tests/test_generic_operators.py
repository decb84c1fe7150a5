"""Generic frame and time-series operators on small hand-worked cases."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators import frame, timeseries


def test_centred_window_leans_back(spark):
    df = spark.createDataFrame(pd.DataFrame({"t": range(20), "y": [float(v) for v in range(20)]}))
    out = timeseries.rolling_centered(df, [], "t", "y", 12, min_periods=6, name="m").orderBy("t").toPandas()
    assert out.m[0] == 2.5 and out.m[10] == 9.5


def test_lags_and_multistep_frame(spark):
    df = spark.createDataFrame(pd.DataFrame({"year": range(2010, 2030), "y": [float(v) for v in range(20)]}))
    out = timeseries.multistep_target(timeseries.make_lags(df, [], "year", "y", 5, lead_time=2), [], "year", "y", 3)
    row = out.where("year = 2016").collect()[0]
    assert [row[f"y_lag_{k}"] for k in range(2, 7)] == [4.0, 3.0, 2.0, 1.0, 0.0]
    assert [row[f"y_step_{s}"] for s in (1, 2, 3)] == [6.0, 7.0, 8.0]
    assert out.dropna().count() == 12


def test_weekly_indicators_mondays_are_zero(spark):
    dates = timeseries.series_range(spark, "2016-01-04", 8)
    t = F.datediff("date", F.lit("2016-01-04").cast("date")) + 1
    out = dates.select("date", *[c.alias(n) for n, c in timeseries.seasonal_indicators(t, 7).items()]).orderBy("date").toPandas()
    sums = out.drop(columns="date").sum(axis=1).tolist()
    assert sums == [0, 1, 1, 1, 1, 1, 1, 0]


def test_trailing_window_excludes_current_row(spark):
    df = spark.createDataFrame(pd.DataFrame({"k": ["a"] * 5, "t": range(5), "y": [1.0, 2.0, 3.0, 4.0, 100.0]}))
    out = timeseries.rolling_trailing(df, ["k"], "t", "y", 2, name="m").orderBy("t").toPandas()
    assert out.m.isna().tolist()[:2] == [True, True] and out.m[4] == 3.5


def test_pivot_round_trip_keeps_case_distinct_keys(spark):
    df = spark.createDataFrame([("Bread", 1, 2.0), ("BREAD", 1, 3.0), ("Bread", 2, 4.0)], "f string, d int, v double")
    wide, names = frame.pivot_wide(df, "d", "f", "v")
    back = frame.unpivot_long(wide, "d", names, "f", "v")
    assert sorted(map(tuple, back.collect())) == sorted([("Bread", 1, 2.0), ("BREAD", 1, 3.0), ("Bread", 2, 4.0)])


def test_align_columns_and_bins(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("z", T.StringType())])
    out = frame.align_columns(spark.createDataFrame([(1, 2.0)], "a long, b double"), schema)
    assert out.columns == ["a", "z"] and out.collect()[0]["z"] is None
    ages = spark.createDataFrame([(17,), (18,), (64,), (65,), (None,)], "age long")
    edges = [18, 25, 30, 35, 40, 45, 50, 55, 60, 65]
    assert [r[0] for r in ages.select(frame.bucketize("age", edges)).collect()] == [0, 1, 9, 10, None]


def test_shuffle_is_a_reproducible_permutation(spark):
    df = spark.range(50).withColumnRenamed("id", "key")
    a = frame.shuffle_rows(df.repartition(3), "key", 1).toPandas().sort_values("key")
    b = frame.shuffle_rows(df.repartition(5), "key", 1).toPandas().sort_values("key")
    assert sorted(a.position) == list(range(50)) and list(a.position) == list(b.position)


def test_factorize_by_first_appearance(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("b", 0), ("c", 2)], "v string, t int")
    assert {r["v"]: r["code"] for r in frame.factorize(df, "v", "t").collect()} == {"b": 0, "a": 1, "c": 2}
