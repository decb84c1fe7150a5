"""Streaming jobs: store-sales daily totals, hourly taxi fares and live comment scoring.

Each job reads a table folder as a file stream with its declared schema,
de-duplicates keys across micro-batches with ``dropDuplicates`` (state kept
in the state store, partitioned by key, not on the driver), aggregates in
``complete`` mode, and writes every micro-batch's result to an output table
through ``foreachBatch`` into its own epoch folder (the newest complete one is
the result; nothing earlier is deleted).  Progress lives in the checkpoint folder, so a
stopped query restarted with the same ``work`` folder continues where it stopped,
reads only new files and ends with the same result as an uninterrupted run.  No watermark is set:
late rows for old days or hours must still count, so state is kept for every
key (on a cluster, use the RocksDB state store provider for large state).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import work_dir
from fieldwork.sources import sink
from fieldwork.sources.tables import COMMENTS, STORE_SALES, TAXI_TRIPS


#: Bytes of new files that a micro-batch takes in. Each one costs a pass over the state and a new result, whatever it reads.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """File stream of a table: its folder when it is one, else its file picked out of ``root`` by name."""
    from fieldwork.session import ship_package
    ship_package(spark)
    path = os.path.join(root, f"{name}.parquet")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _epoch_writer(spark: SparkSession, out_path: str):
    """foreachBatch sink: each micro-batch goes to its own ``epoch-<id>-<random>`` folder.

    A micro-batch re-run after a failure finds its epoch already complete and
    writes nothing; an incomplete folder from a crash is ignored by readers.
    """
    def write(batch: DataFrame, epoch: int):
        prefix = f"epoch-{epoch:020d}-"
        if any(name.startswith(prefix) and sink.exists(spark, f"{out_path}/{name}/_SUCCESS")
               for name in sink.child_dirs(spark, out_path)):
            return
        batch.write.mode("errorifexists").parquet(f"{out_path}/{prefix}{uuid.uuid4().hex[:8]}")
    return write


def _latest_epoch(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(sink.latest(spark, out_path, prefix="epoch"))


def _run_to_table(agg: DataFrame, out_path: str, checkpoint: str, name: str) -> None:
    write = _epoch_writer(agg.sparkSession, out_path)

    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write).queryName(name).trigger(availableNow=True).start())
    q.awaitTermination()


def sales_daily_totals(stream: DataFrame) -> DataFrame:
    dedup = stream.dropDuplicates(["id"])
    return dedup.groupBy("store_nbr", "date").agg(F.sum(F.col("sales").cast("double")).alias("total_sales"),
                                                   F.count(F.lit(1)).alias("n_rows"))


def store_sales_stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running daily sales total per store from a stream, each id counted once; restartable from its checkpoint."""
    base = work or work_dir(spark, "sales_stream")
    out = os.path.join(base, "daily_totals")
    _run_to_table(sales_daily_totals(_stream(spark, root, "store_sales", STORE_SALES)), out,
                  os.path.join(base, "checkpoint"), "store_sales_daily_totals")
    return _latest_epoch(spark, out)


STREAM_INGEST_SQL = """
SELECT store_nbr, date, sum(sales::DOUBLE) AS total_sales, count(*) AS n_rows FROM (SELECT DISTINCT * FROM store_sales)
GROUP BY store_nbr, date
"""


def hourly_fares(stream: DataFrame) -> DataFrame:
    dedup = stream.dropDuplicates(["key"])
    ok = (F.col("fare_amount") > 0) & (F.col("fare_amount") < 500) & F.col("passenger_count").between(1, 6)
    return dedup.where(ok).groupBy(F.date_trunc("hour", "pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"), F.sum("fare_amount").alias("total_fare"))


def taxi_hourly_fare_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Trips, mean and total fare of plausible trips per pickup hour, from a restartable stream."""
    base = work or work_dir(spark, "taxi_stream")
    out = os.path.join(base, "hourly")
    _run_to_table(hourly_fares(_stream(spark, root, "taxi_trips", TAXI_TRIPS)), out,
                  os.path.join(base, "checkpoint"), "taxi_hourly_fares")
    return _latest_epoch(spark, out)


HOURLY_FARES_SQL = """
SELECT date_trunc('hour', pickup_datetime AT TIME ZONE 'UTC') AS hour, count(*) AS trips, avg(fare_amount) AS mean_fare,
  sum(fare_amount) AS total_fare FROM (SELECT DISTINCT ON (key) * FROM taxi_trips)
WHERE fare_amount > 0 AND fare_amount < 500 AND passenger_count BETWEEN 1 AND 6 GROUP BY 1
"""


def comment_stream_scoring(spark: SparkSession, root: str, work: str | None = None, cutoff: str = "2017-01-01") -> DataFrame:
    """Score comments from ``cutoff`` on as they stream in, with a model trained and saved beforehand.

    The training rows are comments created before ``cutoff``.  Each streamed
    comment is scored once (repeated ids dropped across batches); scores go
    to a per-comment table and a running per-article count of flagged
    comments is kept.
    """
    from pyspark.ml import PipelineModel

    base = work or work_dir(spark, "comment_stream")
    # a restart scores with the model that the first run has saved
    model_path = sink.latest(spark, base, prefix="model")
    if model_path is None:
        model_path = sink.fresh_dir(base, "model")
        _train_comment_model(spark, root, cutoff).write().save(model_path)
        sink.mark_complete(spark, model_path)
    model = PipelineModel.load(model_path)
    stream = _stream(spark, root, "comments", COMMENTS).where(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    dedup = stream.dropDuplicates(["comment_id"]).withColumn("text", F.coalesce("comment_text", F.lit("")))
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(dedup).select("comment_id", "article_id", vector_to_array("probability")[1].alias("probability"))
    scored = scored.withColumn("flagged", F.col("probability") > 0.5)
    scores_path = os.path.join(base, "scores")

    q1 = (scored.writeStream.option("checkpointLocation", os.path.join(base, "checkpoint_scores"))
          .foreachBatch(_epoch_writer(spark, scores_path))
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    agg = scored.groupBy("article_id").agg(F.count(F.lit(1)).alias("n_comments"),
                                           F.count_if("flagged").alias("n_flagged"))
    out = os.path.join(base, "articles")
    _run_to_table(agg, out, os.path.join(base, "checkpoint_articles"), "comment_flags")
    return _latest_epoch(spark, out)


def _train_comment_model(spark: SparkSession, root: str, cutoff: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, RegexTokenizer

    from fieldwork.functions.text import WORD_PATTERN
    from fieldwork.plans.comments import ALL_WORDS
    from fieldwork.sources.tables import read_table

    df = read_table(spark, root, "comments").dropDuplicates(["comment_id"]) \
        .where((F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("target").isNotNull()
               & F.col("comment_text").isNotNull())
    df = df.select(F.col("comment_text").alias("text"), (F.col("target") > 0.7).cast("double").alias("label"))
    n = max(df.count(), 1)
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN, gaps=False, toLowercase=True),
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=ALL_WORDS),
        LogisticRegression(regParam=1.0 / n, standardization=False, maxIter=500, tol=1e-8),
    ])
    return pipe.fit(df)
