"""Generic table operators: column selection by type, null-column dropping, schema alignment,
wide/long reshaping, positional limits, reproducible row shuffles, factor codes, bins and crosses.

Everything is a projection, an aggregation or a distributed sort; dictionaries
(category lists, pivot columns) are the only things collected, and their size
is the number of distinct categories, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.functions.hashing import hash32
from fieldwork.operators.profile import NUMERIC


def select_by_type(df: DataFrame, include: str | None = None, exclude: str | None = None) -> DataFrame:
    """Keep columns whose type is 'numeric', 'string', 'boolean' or 'date' (``include``), or drop them (``exclude``)."""
    def kind(t):
        if isinstance(t, NUMERIC):
            return "numeric"
        if isinstance(t, T.StringType):
            return "string"
        if isinstance(t, T.BooleanType):
            return "boolean"
        if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return "date"
        return "other"
    cols = [f.name for f in df.schema.fields
            if (include is None or kind(f.dataType) == include) and (exclude is None or kind(f.dataType) != exclude)]
    return df.select(*cols)


def drop_null_columns(train: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Drop, from the training frame and every other frame, the columns with a null in training (one aggregation)."""
    row = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in train.columns]).collect()[0]
    bad = [c for c in train.columns if row[c] > 0]
    return [f.drop(*bad) for f in (train, *others)]


def align_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order; absent ones become typed nulls, extra ones are dropped."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in schema.fields])


def pivot_wide(df: DataFrame, index: str, key: str, value: str, max_keys: int = 10_000) -> tuple[DataFrame, dict[str, str]]:
    """One row per ``index`` and one column per key value (named c0, c1, ... so case-only differences survive).

    Returns the wide frame and the column -> key mapping.
    """
    keys = [r[0] for r in df.select(key).distinct().orderBy(key).limit(max_keys + 1).collect()]
    if len(keys) > max_keys:
        raise ValueError("too many pivot columns")
    names = {f"c{i}": k for i, k in enumerate(keys)}
    wide = df.groupBy(index).agg(*[F.first(F.when(F.col(key) == F.lit(k), F.col(value)), ignorenulls=True).alias(c)
                                   for c, k in names.items()])
    return wide, names


def unpivot_long(wide: DataFrame, index: str, names: dict[str, str], key: str, value: str) -> DataFrame:
    """Back to (key, index, value) rows; rows with a null value are dropped."""
    mapping = F.create_map(*[x for c, k in names.items() for x in (F.lit(c), F.lit(k))])
    long = wide.unpivot(index, list(names), "_slot", value)
    return long.where(F.col(value).isNotNull()).select(mapping[F.col("_slot")].alias(key), index, value)


def limit_rows(df: DataFrame, order: list[str], n: int, offset: int = 0) -> DataFrame:
    """Rows ``offset .. offset + n - 1`` in ``order`` (a distributed top-k for small offsets)."""
    return df.orderBy(*order).offset(offset).limit(n)


def shuffle_rows(df: DataFrame, key: str, seed: int | str, position: str = "position") -> DataFrame:
    """A reproducible permutation: rows ordered by (seeded hash of key, key), numbered by a distributed zipWithIndex."""
    ordered = df.withColumn("_h", hash32(seed, key)).orderBy("_h", key).drop("_h")
    schema = T.StructType(ordered.schema.fields + [T.StructField(position, T.LongType())])
    return ordered.rdd.zipWithIndex().map(lambda t: tuple(t[0]) + (t[1],)).toDF(schema)


def factorize(df: DataFrame, col: str, order: str, code: str = "code") -> DataFrame:
    """(value, code): codes 0, 1, 2... in order of first appearance by ``order`` (ties by the value)."""
    first = df.groupBy(col).agg(F.min(order).alias("_first"))
    return first.select(col, (F.row_number().over(Window.orderBy("_first", col)) - 1).cast("int").alias(code))


def bucketize(col: str | Column, edges: list[float]) -> Column:
    """Left-closed bins: the number of edges at most the value (0 below the first edge); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    total = F.lit(0)
    for e in edges:
        total = total + (c >= F.lit(e)).cast("int")
    return F.when(c.isNull(), None).otherwise(total).cast("int")


def even_edges(df: DataFrame, col: str, n_bins: int) -> list[float]:
    """Evenly spaced edges from int(min) to int(max) of a column."""
    lo, hi = df.agg(F.min(col), F.max(col)).collect()[0]
    lo, hi = int(lo), int(hi)
    return [lo + (hi - lo) * i / n_bins for i in range(1, n_bins)]


def feature_cross(a: str | Column, b: str | Column, buckets: int, seed: str = "cross") -> Column:
    """A stable cell in 0..buckets-1 for the pair of values (null when either is null)."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    key = F.concat_ws("|", ca.cast("string"), cb.cast("string"))
    return F.when(ca.isNull() | cb.isNull(), None).otherwise(F.pmod(hash32(seed, key), F.lit(buckets))).cast("int")


def array_argmax(col: str | Column) -> Column:
    """0-based index of the largest element; the first wins a tie."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")


def indicator_columns(df: DataFrame, key: str, column: str, prefix: str) -> DataFrame:
    """One row for each ``key`` and a column ``{prefix}_{i}`` for each value that ``column`` has, in sorted order: 1.0 where the key has it, else 0.0."""
    values = [r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()]
    return df.groupBy(key).agg(F.collect_set(column).alias("_values")).select(
        key, *[F.array_contains("_values", v).cast("double").alias(f"{prefix}_{i}") for i, v in enumerate(values)])


def join_blocks(rows: DataFrame, key: str, blocks: list[DataFrame]) -> DataFrame:
    """``rows`` with the columns of all feature tables, aligned by ``key``; numbers are 0.0 where a table lacks the key."""
    for block in blocks:
        names = [c for c in block.columns if c != key]
        rows = rows.join(block, key, "left").withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names})
    return rows
