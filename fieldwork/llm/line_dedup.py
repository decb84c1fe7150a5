"""Lines that many documents repeat (licence texts, menus, footers) go from all but one of them.

A store of levelled sorted runs knows which lines have been seen: every run
holds distinct line keys in buckets, sorted by key.  Each new batch of
documents is merged against the runs.  Keys that a run already shows to be
frequent drop out (an anti-join), the others are written as a run of their
own.  When a level has ``FAN_IN`` runs, they become one run of the next level,
so a batch meets few runs however many batches came before.  Runs are bucketed
tables: to meet a batch they aren't shuffled, only to be merged with others.
"""

from __future__ import annotations

import hashlib
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import join_uneven, lower_ascii, settle, text_or_empty
from fieldwork.session import work_dir
from fieldwork.sources.tables import read_table

FAN_IN = 4
BATCHES = 8
MIN_CHARS, MIN_DOCS = 40, 5
SPACE = " \t\n\v\f\r"


class LineRuns:
    """Line keys with the number of documents that hold them (``n``) and the largest id of these (``last``).

    ``n`` stops growing once a run shows that ``enough`` documents hold the key.
    """

    def __init__(self, spark: SparkSession, enough: int = MIN_DOCS, fan_in: int = FAN_IN):
        self.spark, self.enough, self.fan_in = spark, enough, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[tuple[str, str]]] = [[]]  # name and path of each run

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name, _ in level]

    def _write(self, rows: DataFrame, level: int) -> None:
        name, path = f"line_run_{uuid.uuid4().hex}", work_dir(self.spark, "line-runs")
        rows.write.bucketBy(self.buckets, "key").sortBy("key").option("path", path).saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append((name, path))

    def _merge(self, runs: list[tuple[str, str]]) -> DataFrame:
        # as plain files: Spark 4.1 takes a union of bucketed tables for bucketed and leaves equal keys apart
        rows = self.spark.read.schema(self.spark.table(runs[0][0]).schema).parquet(*[path for _, path in runs])
        return rows.groupBy("key").agg(F.sum("n").alias("n"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``key, id``, one row for each document and distinct line of it."""
        new = lines.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
        for run in self.runs():
            known = run.where(F.col("n") >= self.enough).select(F.col("key").alias("known"), F.col("last").alias("known_last"))
            new = new.join(known, (F.col("key") == F.col("known")) & (F.col("last") <= F.col("known_last")), "left_anti")
        self._write(new, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                self._write(self._merge(runs), level + 1)
                self.levels[level] = []
                self._forget(runs)

    def frequent(self) -> DataFrame:
        """``key, n, last`` of all keys that enough documents hold; ``n`` is at least the count of one batch."""
        return self._merge([run for level in self.levels for run in level]).where(F.col("n") >= self.enough)

    def close(self) -> None:
        """Take the runs out of the session's catalogue."""
        self._forget([run for level in self.levels for run in level])
        self.levels = [[]]

    def _forget(self, runs: list[tuple[str, str]]) -> None:
        for name, _ in runs:
            self.spark.sql(f"DROP TABLE {name}")


def line_keys(text, min_chars: int = MIN_CHARS):
    """The distinct keys of a text's long lines: hashes of the line without white space at its ends, A to Z in lower case."""
    bare = F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(SPACE)))
    return F.array_distinct(F.transform(F.filter(bare, lambda line: F.length(line) >= min_chars), lambda line: F.md5(line)))


def without_lines(text: str, keys: set[str]) -> tuple[str, int]:
    """The text without the lines of these keys, and how many there were."""
    lines = text.split("\n")
    kept = [line for line in lines if hashlib.md5(line.encode().strip(SPACE.encode()).lower()).hexdigest() not in keys]
    return "\n".join(kept), len(lines) - len(kept)


def _cut(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(None, 0) if text is None else without_lines(text, set(drop)) for text, drop in zip(texts, keys)],
                        columns=["kept", "dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """``id, n_lines, n_dropped, kept_text`` for every row.

    Lines of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stay in the document with the largest id only.  Every row
    counts as a document.  Rows that repeat the largest id all keep the line,
    and so do rows without an id if no other row holds it.  A null text is an
    empty one, which is one empty line.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    lines = settle(rows.select("id", F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch"), F.explode(line_keys(F.col("text"), min_chars)).alias("key")), "lines")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("key", "id"))
    frequent = settle(runs.frequent(), "frequent-lines")
    runs.close()
    repeated = join_uneven(lines.select("key", "id"), frequent, "key", "n").where(~F.col("id").eqNullSafe(F.col("last")))
    drops = settle(repeated.groupBy(F.col("id").alias("from_id")).agg(F.collect_set("key").alias("keys")), "dropped-lines")
    # both sides grow with the corpus, so texts are dealt out by id at every size
    cut = rows.join(drops.hint("merge"), F.col("id").eqNullSafe(F.col("from_id")), "left").withColumn(
        "cut", F.pandas_udf(_cut, "kept string, dropped long")(F.when(F.col("keys").isNotNull(), F.col("text")), "keys"))
    return cut.select("id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"), F.col("cut.dropped").alias("n_dropped"),
                      F.coalesce("cut.kept", "text").alias("kept_text"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the long lines that other documents repeat, as a digest."""
    return drop_repeated_lines(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
