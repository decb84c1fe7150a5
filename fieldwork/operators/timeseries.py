"""Generic per-series window operators.

Every operator takes explicit ``keys`` (series columns, possibly empty) and an
``order`` column, because a DataFrame has no row order.  All of them are
window functions over ``Window.partitionBy(*keys).orderBy(order)``, so a
panel is processed with one shuffle by series and one sort per series; shifts
count rows, not calendar days (fill the calendar first when days matter).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _w(keys: list[str], order: str | list[str]):
    order = [order] if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def time_step(df: DataFrame, keys: list[str], order: str, name: str = "time_step") -> DataFrame:
    """Periods counted from 0 in each series."""
    return df.withColumn(name, (F.row_number().over(_w(keys, order)) - 1).cast("int"))


def make_lags(df: DataFrame, keys: list[str], order: str, col: str, lags: int, lead_time: int = 1,
              prefix: str | None = None) -> DataFrame:
    """``{prefix}_lag_k`` for k = lead_time .. lead_time + lags - 1; missing lags are null."""
    w = _w(keys, order)
    p = prefix or col
    return df.withColumns({f"{p}_lag_{k}": F.lag(col, k).over(w) for k in range(lead_time, lead_time + lags)})


def make_leads(df: DataFrame, keys: list[str], order: str, col: str, leads: int, prefix: str | None = None) -> DataFrame:
    """``{prefix}_lead_k`` for k = leads - 1 down to 0 (lead 0 is the value itself)."""
    w = _w(keys, order)
    p = prefix or col
    return df.withColumns({f"{p}_lead_{k}": (F.lead(col, k).over(w) if k else F.col(col)) for k in range(leads - 1, -1, -1)})


def multistep_target(df: DataFrame, keys: list[str], order: str, col: str, steps: int, prefix: str = "y_step") -> DataFrame:
    """``y_step_1 .. y_step_n`` where step 1 is the current row."""
    w = _w(keys, order)
    return df.withColumns({f"{prefix}_{s}": (F.lead(col, s - 1).over(w) if s > 1 else F.col(col)) for s in range(1, steps + 1)})


def rolling_centered(df: DataFrame, keys: list[str], order: str, col: str, window: int, min_periods: int | None = None,
                     how: str = "mean", name: str | None = None) -> DataFrame:
    """Centred moving mean or sum over rows -(w // 2) .. (w - 1) // 2; null with fewer than ``min_periods`` values."""
    frame = _w(keys, order).rowsBetween(-(window // 2), (window - 1) // 2)
    agg = F.avg(col) if how == "mean" else F.sum(col)
    need = window if min_periods is None else min_periods
    return df.withColumn(name or f"{col}_centered_{how}_{window}", F.when(F.count(col).over(frame) >= need, agg.over(frame)))


def rolling_trailing(df: DataFrame, keys: list[str], order: str, col: str, window: int, how: str = "mean",
                     name: str | None = None) -> DataFrame:
    """Statistic of the ``window`` rows before the current one (never the row itself); null unless all are present."""
    frame = _w(keys, order).rowsBetween(-window, -1)
    fns = {"mean": F.avg, "std": F.stddev_samp, "sum": F.sum, "min": F.min, "max": F.max,
           "median": lambda c: F.percentile(c, 0.5)}
    return df.withColumn(name or f"{col}_{how}_{window}",
                         F.when(F.count(col).over(frame) == window, fns[how](col).over(frame)))


def trend_features(t: Column, order: int, constant: bool = True) -> dict[str, Column]:
    """Constant and powers t^1..t^order (t as given; start it at 1 for the usual trend)."""
    out = {"const": F.lit(1.0)} if constant else {}
    out.update({f"trend_{k}" if k > 1 else "trend": F.pow(t.cast("double"), k) for k in range(1, order + 1)})
    return out


def seasonal_indicators(t: Column, period: int, drop_first: bool = True) -> dict[str, Column]:
    """One indicator per position in the season, positions from (t - 1) mod period; the first dropped with a constant."""
    pos = F.pmod(t - 1, F.lit(period))
    start = 1 if drop_first else 0
    return {f"s_{k}": (pos == k).cast("double") for k in range(start, period)}


def fourier_features(t: Column, freq: float, order: int, prefix: str = "f") -> dict[str, Column]:
    """sin and cos of 2 pi k t / freq for k = 1..order (t from 0)."""
    out = {}
    for k in range(1, order + 1):
        ang = F.lit(2 * math.pi * k / freq) * t.cast("double")
        out[f"{prefix}_sin_{k}"] = F.sin(ang)
        out[f"{prefix}_cos_{k}"] = F.cos(ang)
    return out


def series_range(spark: SparkSession, start: str, periods: int, unit: str = "DAY", step: int = 1) -> DataFrame:
    """A regular period index: ``periods`` dates from ``start`` spaced ``step`` units (DAY, WEEK, MONTH, YEAR)."""
    return spark.range(periods).select(
        F.expr(f"to_date(timestampadd({unit}, id * {step}, DATE'{start}'))").alias("date"))


def slice_time(df: DataFrame, ts: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with ``start <= ts <= end`` (both ends inclusive; a date end includes that whole day)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(ts) < F.date_add(F.lit(end).cast("date"), 1))
    return df.where(cond)


def forecast_paths(df: DataFrame, keys: list[str], order: str, step_cols: list[str], every: int = 1,
                   step0: str = "_step0") -> DataFrame:
    """Every ``every``-th multistep row as dated points (step 1 falls on the row's own date)."""
    indexed = df.withColumn(step0, F.row_number().over(_w(keys, order)) - 1).where(F.col(step0) % every == 0)
    ex = indexed.select(*keys, F.col(order).alias("origin"), F.posexplode(F.array(*step_cols)).alias("i", "forecast"))
    return ex.select(*keys, "origin", (F.col("i") + 1).cast("int").alias("step"),
                     F.date_add("origin", F.col("i").cast("int")).alias("date"), "forecast")


def lag_and_step_table(df: DataFrame, keys: list[str], date: str, value: str, lags: int, steps: int) -> DataFrame:
    """``keys, date, lag_1 .. lag_n, step_1 .. step_m``, counted in calendar days: what came before each date, and what follows.

    Step 1 is the date itself.  Dates that only have neighbours in the series
    get a row, too, such as the first day after its end.  Each value is sent
    to the dates it serves, so gaps need no filling.
    """
    spread = df.select(*keys, date, value, F.explode(F.sequence(F.lit(-lags), F.lit(steps - 1))).alias("ahead"))
    ahead = [(f"lag_{k}", -k) for k in range(1, lags + 1)] + [(f"step_{s}", s - 1) for s in range(1, steps + 1)]
    return spread.groupBy(*keys, F.date_sub(date, F.col("ahead")).alias(date)).agg(
        *[F.max(F.when(F.col("ahead") == days, F.col(value))).alias(name) for name, days in ahead])
