"""Exact de-duplication: group by a 128-bit content hash, tell colliding texts apart by their bytes.

Copies collapse before the shuffle (each task sends one row per distinct
text), so a text that makes up a third of all rows costs no more than any
other.  Only (id, digest) pairs travel afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.common import lower_ascii, text_or_empty
from fieldwork.sources.tables import read_table

DOCUMENT_TEXT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
), n AS (
  SELECT *, max(doc_id) OVER (PARTITION BY text_sha256) AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
         row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) = 1 AS kept
  FROM t
)
SELECT doc_id, keep_id, group_size, kept, text_sha256 FROM n
"""


def _digests(docs: DataFrame, id_col: str, text_col: str, *carried) -> DataFrame:
    text = lower_ascii(text_or_empty(text_col))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), *carried).withColumns(
        {"digest": F.md5("text"), "text_sha256": F.sha2("text", 256)})


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z.  Of equal
    texts the row with the smallest id stays (``keep="largest"``: the largest).
    A null text is an empty one.  A null id is kept only when its group has no
    other.  Rows that repeat both id and text count one by one in
    ``group_size``, and exactly one of them is kept.
    """
    rows = _digests(docs, id_col, text_col)
    best = F.min("id") if keep == "smallest" else F.max("id")
    # the text itself is a grouping key: equal digests of different bytes stay apart
    groups = rows.groupBy("digest", "text").agg(best.alias("keep_id"), F.count("*").alias("group_size")).select(
        "digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    members = rows.groupBy("id", "digest", "text_sha256").agg(F.count("*").alias("copies"))
    return members.join(groups, ["digest", "text_sha256"]).select(
        "id", "keep_id", "group_size", "text_sha256", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(
        "id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that ``duplicate_groups`` keeps, with all their columns."""
    stay = duplicate_groups(docs, id_col, text_col, keep).where("kept").select(
        F.col("id").alias("stay_id"), F.col("text_sha256").alias("stay_sha256"))
    rows = _digests(docs, id_col, text_col, F.struct("*").alias("row")).select("id", "text_sha256", "row")
    same = rows.join(stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("text_sha256") == F.col("stay_sha256")))
    # a row that repeats id and text is still there several times
    first = Window.partitionBy("text_sha256").orderBy(F.xxhash64("row"))
    return same.withColumn("place", F.row_number().over(first)).where("place = 1").select("row.*")


def document_text_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return duplicate_groups(read_table(spark, root, "documents"), keep="largest").withColumnRenamed("id", "doc_id")
