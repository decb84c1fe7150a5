"""Forecast many days of family sales at once, and compare ways to do so on the same days.

A row of the training table is a family and a date, with the sales of the days
before it and of the days to forecast.  Linear models come from one aggregation
for all families and steps; all trees of all strategies grow together.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.metrics import clip_lower
from fieldwork.operators.grow import TreePlan, grow_trees
from fieldwork.operators.linear import dot, fit_targets
from fieldwork.operators.timeseries import lag_and_step_table
from fieldwork.operators.trees import leaf_index
from fieldwork.plans.sales import family_average, load_sales

log = logging.getLogger(__name__)

LAGS, STEPS = 4, 16
LAG_NAMES = [f"lag_{k}" for k in range(1, LAGS + 1)]
STEP_NAMES = [f"step_{s}" for s in range(1, STEPS + 1)]
CUTOFF, LAST_ORIGIN = "2017-07-01", "2017-08-16"


def family_steps(spark: SparkSession, root: str) -> DataFrame:
    """``family, date``, lags and steps of the families' average sales in 2017."""
    series = family_average(load_sales(spark, root), since="2017-01-01", until="2017-12-31")
    return lag_and_step_table(series, ["family"], "date", "sales", LAGS, STEPS)


def _before(cutoff: str):
    return F.col("date") < F.lit(cutoff).cast("date")


def with_linear_forecasts(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with ``forecasts``, an array by step, from one linear fit for each family; null for families not in ``train``."""
    models = fit_targets(train, ["family"], LAG_NAMES, STEP_NAMES).drop("n")
    lags = F.array(*LAG_NAMES)
    found = F.zip_with("constant", "weights", lambda c, w: c + dot(w, lags))
    return rows.join(models, "family", "left").withColumn("forecasts", F.transform(found, lambda x: clip_lower(x))).drop("constant", "weights")


def store_family_multioutput_forecast(spark: SparkSession, root: str, cutoff: str = CUTOFF, last_origin: str = LAST_ORIGIN) -> DataFrame:
    """16 forecasts for each family and each date from ``cutoff`` to ``last_origin`` whose four days before are known.

    Logs the error of each step, averaged, on training and on later dates.
    """
    rows = family_steps(spark, root).persist()
    complete = rows.dropna()
    scored = with_linear_forecasts(rows.dropna(subset=LAG_NAMES), complete.where(_before(cutoff)))
    errors = [F.sqrt(F.avg(F.pow(F.col(name) - F.col("forecasts")[s], 2))) for s, name in enumerate(STEP_NAMES)]
    for r in scored.dropna(subset=STEP_NAMES).groupBy(_before(cutoff).alias("trains")).agg((sum(errors, F.lit(0.0)) / STEPS).alias("rmse")).collect():
        log.info("multi-output forecast, %s RMSE averaged over steps: %s", "training" if r["trains"] else "validation", r["rmse"])
    rows.unpersist()
    steps = F.transform(F.sequence(F.lit(1), F.lit(STEPS)), lambda s: F.struct(s.alias("step"), F.get("forecasts", s - 1).alias("forecast")))
    return scored.where(~_before(cutoff) & (F.col("date") <= F.lit(last_origin).cast("date"))).select(
        "family", F.col("date").alias("origin_date"), F.explode(steps).alias("at")).select(
        "family", "origin_date", "at.step", F.date_add("origin_date", F.col("at.step") - 1).alias("date"), "at.forecast")


def _tree_forecasts(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``strategy, actual, forecasts`` (arrays by step) for each row and each strategy that uses trees.

    Chained trees also see the steps before theirs: true ones in training, which is
    why all can grow at once, and forecast ones when they are used.
    """
    lags = tuple(range(LAGS))
    direct = [TreePlan(s, lags) for s in range(STEPS)]
    chained = [TreePlan(s, (*lags, *range(LAGS, LAGS + s))) for s in range(1, STEPS)]
    trees = grow_trees(train, LAG_NAMES + STEP_NAMES[:-1], STEP_NAMES, direct + chained, max_leaves=32, min_rows=20)
    direct, chained = trees[:STEPS], [trees[0], *trees[STEPS:]]

    def forecast(frames):
        for frame in frames:
            x = frame[LAG_NAMES].to_numpy(float)
            found = {"direct": [t.prediction[leaf_index(t, x)] for t in direct]}
            known = x
            for t in chained:
                known = np.column_stack([known, t.prediction[leaf_index(t, known)]])
            found["dirrec"] = known[:, LAGS:].T
            last, steps = x, []
            for _ in range(STEPS):
                steps.append(direct[0].prediction[leaf_index(direct[0], last)])
                last = np.column_stack([steps[-1], last[:, :-1]])
            found["recursive"] = steps
            for strategy, values in found.items():
                yield pd.DataFrame({"strategy": strategy, "actual": frame[STEP_NAMES].to_numpy(float).tolist(), "forecasts": np.transpose(values).tolist()})

    return rows.select(*LAG_NAMES, *STEP_NAMES).mapInPandas(forecast, "strategy string, actual array<double>, forecasts array<double>")


def store_family_strategy_comparison(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Error by step of four ways to forecast 16 days, on the same later dates; step 0 is the mean of all steps.

    ``multioutput``: one linear fit for all steps.  ``direct``: a tree for each step.
    ``dirrec``: a tree for each step that is given the steps before.  ``recursive``:
    a one-day tree fed with its own forecasts.  A family without training dates gets the
    last known day from the linear fit.
    """
    rows = family_steps(spark, root).dropna().persist()
    train, later = rows.where(_before(cutoff)), rows.where(~_before(cutoff))
    same = F.transform(F.sequence(F.lit(1), F.lit(STEPS)), lambda s: F.col("lag_1"))
    linear = with_linear_forecasts(later, train).select(
        F.lit("multioutput").alias("strategy"), F.array(*STEP_NAMES).alias("actual"), F.coalesce("forecasts", same).alias("forecasts"))
    both = linear.unionByName(_tree_forecasts(later, train)).select("strategy", F.posexplode(F.arrays_zip("actual", "forecasts")))
    errors = both.groupBy("strategy", (F.col("pos") + 1).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("col.actual") - clip_lower("col.forecasts"), 2))).alias("rmse"))
    all_steps = spark.range(1, STEPS + 1).select(F.col("id").cast("int").alias("step"), F.explode(F.array(
        *map(F.lit, ("multioutput", "direct", "dirrec", "recursive")))).alias("strategy"))
    by_step = all_steps.join(errors, ["strategy", "step"], "left").select("strategy", "step", F.coalesce("n", F.lit(0)).alias("n"), "rmse")
    return by_step.unionByName(by_step.groupBy("strategy").agg(F.lit(0).alias("step"), F.max("n").alias("n"), F.avg("rmse").alias("rmse")))
