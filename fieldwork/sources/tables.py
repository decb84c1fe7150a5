"""Declared schemas of the subject tables and a loader.

Each table is one Parquet file (or folder) named ``<name>.parquet`` under a root
folder.  Reading with the declared schema keeps types stable whatever the
writer inferred, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.FloatType()),
    T.StructField("onpromotion", T.LongType()),
])

STORE_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("onpromotion", T.LongType()),
])

HOLIDAYS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

TAXI_TRIPS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("pickup_datetime", T.TimestampType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("passenger_count", T.LongType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("rater_count", T.IntegerType()),
])

SCHEMAS = {
    "store_sales": STORE_SALES,
    "store_requests": STORE_REQUESTS,
    "holidays": HOLIDAYS,
    "taxi_trips": TAXI_TRIPS,
    "comments": COMMENTS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with the declared schema when one is known.

    Also makes sure executors can import this package (see ``session.ship_package``).
    """
    from fieldwork.session import ship_package
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn floating NaN into SQL NULL, so aggregates skip it as pandas would."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.when(F.isnan(c), None).otherwise(F.col(c)) for c in cols})
