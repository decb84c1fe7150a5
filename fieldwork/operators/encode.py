"""Category encoders and imputers fitted on training rows and applied unchanged to any rows.

Fitting collects only dictionaries (distinct category values) and statistics
to the driver; applying them is a projection with literal arrays and maps, so
scoring never shuffles or joins the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CATEGORIES = 100_000


def category_dictionary(train: DataFrame, columns: list[str], max_categories: int = MAX_CATEGORIES) -> dict[str, list[str]]:
    """Sorted (by code point) distinct non-null training values of each column."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("kv")) \
        .select("kv.c", "kv.v").where(F.col("v").isNotNull()).distinct()
    rows = long.limit(max_categories + 1).collect()
    if len(rows) > max_categories:
        raise ValueError("too many categories to encode; use hash buckets instead")
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def ordinal_code(col: str | Column, categories: list[str]) -> Column:
    """0-based position in ``categories``; null when null or unseen."""
    c = F.col(col) if isinstance(col, str) else col
    if not categories:
        return F.lit(None).cast("int")
    pos = F.array_position(F.array(*[F.lit(v) for v in categories]), c.cast("string"))
    return F.when(pos > 0, (pos - 1).cast("int"))


def one_hot_columns(col: str, categories: list[str], prefix: str | None = None) -> dict[str, Column]:
    """One 0/1 column per category; null or unseen values give all zeros."""
    p = prefix or col
    return {f"{p}_{i}": F.coalesce((F.col(col).cast("string") == F.lit(v)).cast("double"), F.lit(0.0))
            for i, v in enumerate(categories)}


def most_frequent(train: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null training value per column, smallest (by code point) on ties."""
    counts = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns])).alias("kv")) \
        .select("kv.c", "kv.v").where(F.col("v").isNotNull()).groupBy("c", "v").count()
    best = counts.groupBy("c").agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("v"))).alias("b"))
    got = {r["c"]: r["b"]["v"] for r in best.collect()}
    return {c: got.get(c) for c in columns}


def column_means(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    row = train.agg(*[F.avg(c).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def column_medians(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians (average of the middle two); distributed selection on large tables."""
    from fieldwork.operators.profile import PERCENTILE_AGGREGATE_MAX_ROWS
    from fieldwork.operators.split import exact_quantile
    if not columns:
        return {}
    if train.count() > PERCENTILE_AGGREGATE_MAX_ROWS:
        return {c: exact_quantile(train, c, [0.5])[0] for c in columns}
    row = train.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def columns_with_nulls(train: DataFrame, columns: list[str]) -> list[str]:
    row = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).collect()[0]
    return [c for c in columns if row[c] > 0]


def standardize_stats(train: DataFrame, columns: list[str], sample: bool = False) -> dict[str, tuple[float, float]]:
    dev = F.stddev_samp if sample else F.stddev_pop
    row = train.agg(*[x for c in columns for x in (F.avg(c).alias(f"m_{c}"), dev(c).alias(f"s_{c}"))]).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardized(col: str | Column, mean: float, std: float | None) -> Column:
    """(x - mean) / std, 0 when the deviation is 0 or unknown."""
    c = F.col(col) if isinstance(col, str) else col
    if not std:
        return F.lit(0.0)
    return (c.cast("double") - F.lit(mean)) / F.lit(std)
