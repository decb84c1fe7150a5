"""Taxi trips: the city-box filter and permutation importance of a fare forest."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.hashing import hash32
from fieldwork.operators.split import hash_split
from fieldwork.sources.tables import read_table

COORDS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
FEATURES = COORDS + ["passenger_count", "abs_lon_change", "abs_lat_change"]


def load_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_trips")


def in_box(lat_lo: float = 40.7, lat_hi: float = 40.8, lon_lo: float = -74.0, lon_hi: float = -73.9) -> F.Column:
    """Pickup and drop-off strictly inside the box and a positive fare; a null coordinate fails."""
    cond = F.col("fare_amount") > 0
    for c in ("pickup_latitude", "dropoff_latitude"):
        cond = cond & (F.col(c) > lat_lo) & (F.col(c) < lat_hi)
    for c in ("pickup_longitude", "dropoff_longitude"):
        cond = cond & (F.col(c) > lon_lo) & (F.col(c) < lon_hi)
    return F.coalesce(cond, F.lit(False))


def box_trips(spark: SparkSession, root: str) -> DataFrame:
    df = load_trips(spark, root).where(in_box())
    return df.withColumns({"abs_lon_change": F.abs(F.col("dropoff_longitude") - F.col("pickup_longitude")),
                           "abs_lat_change": F.abs(F.col("dropoff_latitude") - F.col("pickup_latitude"))})


def taxi_trip_box_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trips inside the city box with a positive fare, plus absolute coordinate changes."""
    return box_trips(spark, root).select("key", "fare_amount", "passenger_count", *COORDS, "abs_lon_change", "abs_lat_change")


BOX_FILTER_SQL = """
SELECT key, fare_amount, passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  abs(dropoff_longitude - pickup_longitude) AS abs_lon_change, abs(dropoff_latitude - pickup_latitude) AS abs_lat_change
FROM taxi_trips WHERE fare_amount > 0 AND pickup_latitude > 40.7 AND pickup_latitude < 40.8 AND dropoff_latitude > 40.7
  AND dropoff_latitude < 40.8 AND pickup_longitude > -74 AND pickup_longitude < -73.9 AND dropoff_longitude > -74 AND dropoff_longitude < -73.9
"""


def taxi_fare_permutation_importance(spark: SparkSession, root: str, repeats: int = 5, n_trees: int = 50) -> DataFrame:
    """Fall in validation R^2 when each feature is shuffled across validation rows, mean and spread of 5 repeats.

    A shuffle is a permutation defined by two orderings of the validation rows
    (by key, and by a seeded hash of the key), numbered with a distributed
    ``zipWithIndex`` and joined on position.  All feature-by-repeat copies are
    scored in one ``transform`` and one aggregation.
    """
    trips = box_trips(spark, root).withColumn("passenger_count", F.col("passenger_count").cast("double"))
    split = hash_split(trips.select("key", "fare_amount", *FEATURES), "key", 0, 0.25).persist()
    asm = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = RandomForestRegressor(featuresCol="features", labelCol="fare_amount", numTrees=n_trees, maxDepth=10,
                                  featureSubsetStrategy="all", seed=1).fit(asm.transform(split.where(F.col("part") == "train")))
    valid = split.where(F.col("part") == "valid").drop("part").persist()
    base_pos = _positions(valid, F.col("key"), "pos")
    copies = []
    for r in range(repeats):
        shuffled = _positions(valid.select(*[F.col(c).alias(f"s_{c}") for c in FEATURES], F.col("key").alias("s_key")),
                              hash32(f"perm{r}", F.col("s_key")), "pos", tie=F.col("s_key"))
        paired = base_pos.join(shuffled, "pos")
        for f in FEATURES:
            copies.append(paired.select(F.lit(f).alias("feature"), F.lit(r).alias("repeat"), "fare_amount",
                                        *[F.col(f"s_{c}").alias(c) if c == f else F.col(c) for c in FEATURES]))
    allc = copies[0]
    for c in copies[1:]:
        allc = allc.unionByName(c)
    base = model.transform(asm.transform(valid))
    r2_base = _r2(base).collect()[0]["r2"]
    drops = model.transform(asm.transform(allc)).groupBy("feature", "repeat").agg(
        F.sum(F.pow(F.col("fare_amount") - F.col("prediction"), 2)).alias("sse"))
    sst = valid.agg(F.sum(F.pow("fare_amount", 2)) - F.pow(F.sum("fare_amount"), 2) / F.count(F.lit(1))).collect()[0][0]
    drops = drops.withColumn("drop", F.lit(r2_base) - (1 - F.col("sse") / F.lit(sst)))
    return drops.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))


def _r2(scored: DataFrame) -> DataFrame:
    y, p = F.col("fare_amount"), F.col("prediction")
    sse = F.sum(F.pow(y - p, 2))
    sst = F.sum(F.pow(y, 2)) - F.pow(F.sum(y), 2) / F.count(F.lit(1))
    return scored.agg((1 - sse / sst).alias("r2"))


def _positions(df: DataFrame, order: F.Column, name: str, tie: F.Column | None = None) -> DataFrame:
    """Number rows 0..n-1 by ``order`` with a distributed sort and ``zipWithIndex`` (no single-task window)."""
    ordered = df.orderBy(order, tie if tie is not None else order)
    from pyspark.sql import types as T
    schema = T.StructType(ordered.schema.fields + [T.StructField(name, T.LongType())])
    return ordered.rdd.zipWithIndex().map(lambda t: tuple(t[0]) + (t[1],)).toDF(schema)
