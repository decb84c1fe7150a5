"""Compress vectors to a few bytes each: product quantisation with codebooks trained on all of them.

Vectors are cut into parts, and each part position has a codebook of entries
that Lloyd's algorithm improves.  The parts live with their entry: they are
partitioned by (position, entry, salt), where the salt splits entries that hold
many.  An entry's new value is summed up where its parts are.  Then each part
looks for its nearest entry in place, and only those that change it move to
another owner in the next shuffle.  Codebooks have a fixed size and are the
only thing that passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm.common import join_uneven, settle
from fieldwork.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiples of 1 / SCALE, rounded down.
SCALE = 256
#: Larger components count as this one, so that squared distances fit into 64 bits.
LARGEST = 1 << 28
#: Parts of one entry that one salt takes, on average, if a single entry holds all.
OWNED_PARTS = 500_000


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equals, and the squared distance to it."""
    distance = np.zeros((len(parts), len(book)), np.int64)
    for i in range(book.shape[1]):
        distance += (parts[:, i, None] - book[None, :, i]) ** 2
    entry = distance.argmin(1)
    return entry, distance[np.arange(len(parts)), entry]


def _assign(parts: DataFrame, books: np.ndarray) -> DataFrame:
    """``row, position, part, home, entry, error``: where the part is, where it belongs, and how far off its new entry is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            position = rows.column("position").to_numpy()
            values = rows.column("part").flatten().to_numpy().reshape(len(position), books.shape[2])
            entry, error = np.zeros(len(position), np.int64), np.zeros(len(position), np.int64)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                entry[at], error[at] = nearest(values[at], books[p])
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("row", "position", "part", "home")), pa.array(entry), pa.array(error)],
                                             names=["row", "position", "part", "home", "entry", "error"])

    return parts.select("row", "position", "part", "home").mapInArrow(run, "row long, position int, part array<long>, home long, entry long, error long")


def _at_home(parts: DataFrame, salts: int) -> DataFrame:
    """Move parts to the owners of their entries."""
    return parts.withColumns({"home": F.col("entry"), "salt": F.pmod(F.xxhash64("row"), F.lit(salts))}).repartition("position", "home", "salt")


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its members, rounded down; entries without any stay."""
    width = books.shape[2]
    sums = members.groupBy("position", "home").agg(F.count("*").alias("n"), *[F.sum(F.col("part")[i]).alias(f"s{i}") for i in range(width)]).collect()
    books = books.copy()
    for r in sums:
        books[r["position"], r["home"]] = [r[f"s{i}"] // r["n"] for i in range(width)]
    return books


def product_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS,
                  entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``id, label, code, error`` for each vector, and the codebooks: an array by position, entry and component.

    ``code`` lists the entry of each part, ``error`` is the squared distance of
    the vector to what they stand for.  The codebooks begin as the vectors with
    the smallest ids (nulls last), as many as there are if fewer than
    ``entries``.  Vectors that are null, or hold null or non-finite components,
    are left out.  All others must have one length, a multiple of ``parts``.
    Rows that repeat an id are vectors of their own.
    """
    whole = F.transform(vector_col, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = settle(vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("vector")), "vectors")
    n, shortest, longest = kept.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if n and (shortest != longest or longest % parts or not longest):
        raise ValueError(f"vectors have {shortest} to {longest} components; all need the same multiple of {parts}")
    width = (longest or parts) // parts
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    cut = kept.select("row", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("vector", p * width + 1, width))).alias(
        "position", "part")).withColumn("home", F.lit(-1).cast("long"))
    salts = 1 + n // OWNED_PARTS
    members = settle(_at_home(_assign(cut, books), salts), "members")
    for turn in range(rounds):
        books = _updated(members, books)
        found = settle(_assign(members, books), "assigned")
        if turn == rounds - 1:
            break
        moved = settle(_at_home(found.where("home <> entry"), salts), "moved")
        members = found.where("home = entry").select("row", "position", "part", "home").unionByName(moved.select("row", "position", "part", "home"))
    codes = found.groupBy("row").agg(F.sum("error").alias("error"), F.array(*[F.max(F.when(F.col("position") == p, F.col("entry"))) for p in range(parts)]).alias("code"))
    return kept.select("row", "id", "label").join(codes, "row").select("id", "label", "code", "error"), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = product_codes(read_table(spark, root, "embeddings"))
    codes = settle(codes, "codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    text = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return join_uneven(codes, labels, "label", "n").select(
        F.col("id").alias("vec_id"), text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
