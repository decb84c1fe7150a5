"""Token ids of a corpus as compressed blocks, in ascending document order.

Documents are range-partitioned by id and tokenised in order.  The counts of
all ids give one frequency table (bounded by the vocabulary) that every block
shares.  The store is a Parquet folder with one row per block: its place, the
ids and lengths of its documents, and the block of ``range_codec``.  Spark's
writer makes the files appear only when a task has succeeded, on any file
system that the cluster uses.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.common import text_or_empty
from fieldwork.llm.range_codec import FrequencyTable, decode_block, encode_block
from fieldwork.llm.tokens import PieceTokenizer, slices, tokenizer_definition, tokenizer_path
from fieldwork.session import work_dir
from fieldwork.sources.tables import read_table

#: A block ends with the document that reaches this many ids.
BLOCK_IDS = 1 << 20
_BLOCK = "part int, block int, start bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"


def _token_blocks(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    definition = tokenizer_definition(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceTokenizer(definition), TaskContext.get().partitionId()
        block = start = held = 0
        names, sizes, ids = [], [], []

        def row() -> pa.RecordBatch:
            data = np.concatenate(ids).astype("<u4").tobytes()
            return pa.RecordBatch.from_pylist([{"part": part, "block": block, "start": start, "doc_ids": names, "lengths": sizes, "ids": data}], schema)

        for rows in slices(batches, "text"):
            flat, lengths = encoder.encode(rows.column("text"), end_id)
            ends = np.cumsum(lengths)
            done = 0
            while done < len(ends):
                before = int(ends[done - 1]) if done else 0
                upto = min(len(ends), int(np.searchsorted(ends, before + BLOCK_IDS - held)) + 1)
                names += rows.column("id")[done:upto].to_pylist()
                sizes += lengths[done:upto].tolist()
                ids.append(flat[before:int(ends[upto - 1])])
                held += len(ids[-1])
                done = upto
                if held >= BLOCK_IDS:
                    yield row()
                    block, start, held = block + 1, start + held, 0
                    names, sizes, ids = [], [], []
        if names:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text")).mapInArrow(run, _BLOCK)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for rows in batches:
        for data in rows.column("ids"):
            found = np.bincount(np.frombuffer(data.as_buffer(), "<u4"))
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, to ``path`` (``blocks`` and ``counts``).

    Documents are in ascending order of their ids, null first; rows that repeat
    an id are documents of their own.  A null text is an empty one.
    """
    spark = docs.sparkSession
    plain = work_dir(spark, "token-blocks")
    _token_blocks(docs, tokenizer, end_id, id_col, text_col).write.option("compression", "zstd").parquet(plain)
    blocks = spark.read.schema(_BLOCK).parquet(plain)
    # at most one row per id of the vocabulary
    blocks.select("ids").mapInArrow(_count_ids, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{path}/counts")
    counts = _stored_counts(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        for rows in batches:
            coded = [encode_block(np.frombuffer(data.as_buffer(), "<u4"), table) for data in rows.column("ids")]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(coded, pa.binary())], names=rows.schema.names)

    blocks.mapInArrow(run, _BLOCK).write.parquet(f"{path}/blocks")


def _stored_counts(spark: SparkSession, path: str) -> np.ndarray:
    found = np.array(spark.read.parquet(f"{path}/counts").select("token", "n").collect(), np.int64).reshape(-1, 2)
    counts = np.zeros(int(found[:, 0].max()) + 1 if len(found) else 1, np.int64)
    counts[found[:, 0]] = found[:, 1]
    return counts


def read_token_store(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids`` of each document, decoded from the blocks.

    ``start`` counts the ids of all documents before it.
    """
    counts = _stored_counts(spark, path)
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    names = ["part", "doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(counts)
        for rows in batches:
            for row in rows.to_pylist():
                ids = decode_block(row["ids"], table).astype("<u4", copy=False)
                sizes = np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                each = [ids[e - n:e] for e, n in zip(ends.tolist(), row["lengths"])]
                columns = [pa.array(np.full(len(sizes), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in each], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array([x.astype(np.int32) for x in each])] * with_ids], names=names)

    docs = blocks.mapInArrow(run, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
    # one row per writing task
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = sizes.select(F.col("part"), (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32",
                                                         *["ids"] * with_ids)


def document_token_store(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the byte-level ids of all documents to a new store and read each document back from it."""
    path = work_dir(spark, "token-store")
    write_token_store(read_table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json", tokenizer_folder))
    return read_token_store(spark, path)
