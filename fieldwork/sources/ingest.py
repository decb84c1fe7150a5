"""Ingest and upsert of raw daily store sales.

``ingest_store_sales`` reads with the declared schema, sets bad rows aside
with a reason, removes exact repeats and keeps one row per (store, family,
date) -- the one with the largest id -- and writes the clean panel
partitioned by date.  Each run writes a new run folder and the newest
complete one is the table, so a rerun replaces the table without appending
twice and without deleting anything.

``upsert_store_sales`` merges batches of rows into a keyed target.  Without a
table format that has MERGE, the merge is a keyed union: the target and the
batch are combined and, per key, the row with the largest id survives
(``max_by``-style via ``max(struct(id, ...))``).  Because "largest id wins" is
associative, commutative and idempotent, the result does not depend on batch
size, order or on how often a batch is re-applied after a stop.  Each merged
state is written to a new versioned folder whose name records the last
merged id, so a restart resumes after the last complete merge and nothing
written earlier is removed.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.session import work_dir
from fieldwork.sources import sink
from fieldwork.sources.tables import STORE_SALES, read_table

KEY = ["store_nbr", "family", "date"]
COLUMNS = ["id", "date", "store_nbr", "family", "sales", "onpromotion"]


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def bad_row_reason() -> F.Column:
    blank = _blank
    return (F.when(F.col("sales").isNull(), "null sales")
            .when(F.col("sales") < 0, "negative sales")
            .when(blank("store_nbr"), "blank store_nbr")
            .when(blank("family"), "blank family"))


def latest_per_key(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One row per key: the values of the row with the largest id."""
    rest = [c for c in COLUMNS if c not in key and c != "id"]
    best = df.groupBy(*key).agg(F.max(F.struct("id", *rest)).alias("b"))
    return best.select(F.col("b.id").alias("id"), *key, *[F.col(f"b.{c}").alias(c) for c in rest]).select(*COLUMNS)


def ingest_store_sales(spark: SparkSession, root: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Write a new run of the clean panel under ``out_path`` (and of the bad rows under ``quarantine_path``).

    The newest complete run is the table (``read_clean_panel``); a rerun adds a
    new run instead of appending to or deleting the previous one.
    """
    raw = spark.read.schema(STORE_SALES).parquet(os.path.join(root, "store_sales.parquet"))
    tagged = raw.withColumn("reason", bad_row_reason())
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(sink.fresh_dir(quarantine_path))
    good = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates()
    clean = latest_per_key(good)
    run = sink.fresh_dir(out_path)
    # spread each date over store partitions (no single task per date); adaptive
    # execution coalesces small outputs into few files
    clean.repartition("date", "store_nbr").write.mode("errorifexists").partitionBy("date").parquet(run)
    return spark.read.parquet(run).select(*COLUMNS)


def read_clean_panel(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest complete run of the clean panel."""
    run = sink.latest(spark, out_path)
    if run is None:
        raise FileNotFoundError(f"no complete ingest run under {out_path}")
    return spark.read.parquet(run).select(*COLUMNS)


def store_sales_ingest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Clean store-sales panel: good rows, no repeats, the largest id per (store, family, date).

    ``read_clean_panel(spark, out_path)`` reads the newest run again; bad rows are in ``quarantine`` beside the runs.
    """
    base = out_path or work_dir(spark, "sales_ingest")
    return ingest_store_sales(spark, root, base, os.path.join(base, "quarantine"))


INGEST_SQL = """
WITH g AS (SELECT DISTINCT * FROM store_sales WHERE sales IS NOT NULL AND sales >= 0
           AND trim(store_nbr) <> '' AND trim(family) <> '' AND store_nbr IS NOT NULL AND family IS NOT NULL)
SELECT id, date, store_nbr, family, sales, onpromotion FROM g
QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY id DESC) = 1
"""


def _state(spark: SparkSession, target_path: str) -> tuple[int, int | None, str | None]:
    """(version, last merged id, folder) of the newest complete merged state; (0, None, None) when empty."""
    done = sink.complete_children(spark, target_path, prefix="v")
    if not done:
        return 0, None, None
    name = done[-1].rsplit("/", 1)[1]
    _, stamp, last = name.split("-", 2)
    return len(done), int(last.split("-")[0]), done[-1]


def upsert_store_sales(spark: SparkSession, source: DataFrame, target_path: str, batch_ids: int = 10_000,
                       max_batches: int | None = None) -> DataFrame:
    """Merge ``source`` into the keyed target in ascending-id batches of ``batch_ids`` ids.

    Each merged state is a new folder ``v-<time>-<last id>-<random>`` under
    ``target_path``; the newest complete one is the target.  A restart reads
    the last merged id from that folder's name and continues after it, and
    nothing already written is removed.

    Each state takes in twice as many batches as the one before, so the target
    is rewritten a few times however many batches there are.  Ranges without
    rows are no batches.
    """
    _, last_id, current_path = _state(spark, target_path)
    src = source.select(*COLUMNS).persist()
    first_id = src.agg(F.min("id")).first()[0]
    current = spark.read.parquet(current_path) if current_path else None
    if first_id is None:
        src.unpersist()
        return current
    lo = first_id if last_id is None else last_id + 1
    number = F.expr(f"(id - {lo}) div {batch_ids}")
    batches = sorted(r[0] for r in src.where(F.col("id") >= lo).select(number).distinct().collect())[:max_batches]
    done, together = 0, 1
    while done < len(batches):
        some = batches[done:done + together]
        batch = src.where((F.col("id") >= lo + some[0] * batch_ids) & (F.col("id") < lo + (some[-1] + 1) * batch_ids))
        merged = latest_per_key(current.unionByName(batch) if current is not None else batch)
        folder = f"{target_path.rstrip('/')}/v-{time.time_ns():020d}-{lo + (some[-1] + 1) * batch_ids - 1}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(folder)
        current = spark.read.parquet(folder)
        done, together = done + together, 2 * together
    src.unpersist()
    return current


def store_sales_upsert(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    """Each (store, family, date) holding the values of its row with the largest id, merged batch by batch."""
    source = read_table(spark, root, "store_sales")
    return upsert_store_sales(spark, source, target_path or work_dir(spark, "sales_upsert"))


UPSERT_SQL = """
SELECT id, date, store_nbr, family, sales, onpromotion FROM (SELECT DISTINCT * FROM store_sales)
QUALIFY row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY id DESC) = 1
"""
