"""Mix sources to target weights by repeating documents.

Word counts are summed per source, the targets follow from the weights, and
each source gets a repetition rate (target / size).  A document is taken
``floor(rate)`` times plus once more with a probability of the remaining
fraction, drawn from a seeded hash of the document, so that reruns and other
partitionings take the same documents.  Everything is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.common import settle, text_or_empty, word_count
from fieldwork.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size.  No target exceeds ``max_repeats`` times its source's size;
    what is over goes to the other sources by weight.  A source of size 0 has
    target 0.

    The level ``target / weight`` of the uncapped sources has a closed form:
    sources reach their cap in order of cap / weight, so it is the first level
    at which the sources still uncapped absorb what the capped ones leave
    (the largest of the levels that respect their own source's cap).
    The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    weighed = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    return levels.select("source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target"))


def copies_taken(rate: Column, seed: int, *key: Column) -> Column:
    """``floor(rate)``, plus 1 with a probability of the fraction, decided by a hash of ``key``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(2 ** 53))
    return F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def mixed(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``size, source_size, target, copies`` for each row of ``docs``.

    The size is the number of words; a null or empty text has none and is taken
    ``copies`` times like the others of its source.  A null source is a source.
    Rows that repeat id and text are drawn alike.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                       text_or_empty(text_col).alias("text")).withColumn("size", word_count(F.col("text")))
    targets = settle(source_targets(rows.select("source", "size"), weights, max_repeats), "source-targets").select(
        F.col("source").alias("target_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    return rows.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "row", "size", "source_size", "target", copies_taken(rate, seed, F.col("id"), F.col("text")).alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, each as many times as it is taken, with the columns of ``docs``."""
    return mixed(docs, **options).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")


def document_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 1 : 2 : 3 mix of the sources takes."""
    return mixed(read_table(spark, root, "documents").select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
