"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: a packer keeps a fixed number of sequences
open, found through a bitset of the free spaces among them.  A piece goes where
it leaves the least room; when a new sequence must open and no place is left,
the fullest one closes.  Only longer documents are cut.  Tokenising happens
where the texts are; afterwards only piece lengths travel, dealt over as many
packers as their number asks for.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import settle, text_or_empty
from fieldwork.llm.tokens import PieceTokenizer, slices, tokenizer_definition, tokenizer_path
from fieldwork.sources.tables import read_table

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 1024
#: Pieces for one packer. Each leaves up to OPEN_SEQUENCES sequences partly filled, so more pieces waste less.
PIECES_PER_PACKER = 250_000


class BestFit:
    """Places pieces one by one; ``place(length)`` returns the sequence number and the offset in it."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.open: dict[int, list[int]] = defaultdict(list)
        self.free_spaces = 0  # bit f is set while a sequence with f free places is open
        self.n_open = self.n_sequences = 0

    def _take(self, free: int) -> int:
        found = self.open[free].pop()
        if not self.open[free]:
            self.free_spaces ^= 1 << free
        self.n_open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.n_sequences
            self.n_sequences += 1
        if left := free - length:
            if self.n_open == self.most_open:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            self.open[left].append(sequence)
            self.free_spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` and, if asked for, ``ids`` of each piece of each document.

    ``tokenizer`` is the path of a tokenizer file.  Every document ends with
    ``end_id``; a null or empty text has only that.
    """
    definition = tokenizer_definition(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceTokenizer(definition)
        for rows in slices(batches, "text"):
            flat, sizes = encoder.encode(rows.column("text"), end_id)
            ends = np.cumsum(sizes)
            n = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * length
            size = np.minimum(length, sizes[row] - start)
            at = (ends - sizes)[row] + start
            ids = flat.astype("<u4", copy=False)
            crc = [zlib.crc32(ids[a:a + s]) for a, s in zip(at.tolist(), size.tolist())]
            columns = [rows.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (any rows with a ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``."""
    pieces = settle(pieces, "token-pieces")
    packers = max(1, -(-pieces.count() // PIECES_PER_PACKER))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity, most_open), TaskContext.get().partitionId() << 40
        for rows in batches:
            places = np.array([packer.place(x) for x in rows.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                                             names=[*rows.schema.names, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    # rows are dealt in turn, whatever their id; the order by hash mixes lengths and is the same in each run
    return pieces.repartition(packers).sortWithinPartitions(F.xxhash64("id", "piece", "ids_crc32")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """One row per piece of each document, with its place: ``sequence_id`` and ``offset``.

    Rows that repeat an id are documents of their own; a null id stays null.
    """
    return pack_pieces(token_pieces(docs, tokenizer, **options), options.get("length", SEQUENCE_LENGTH))


def document_sequences(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens of the lower-casing word tokenizer."""
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_folder)
    return pack_documents(read_table(spark, root, "documents"), tokenizer).withColumnRenamed("id", "doc_id")
