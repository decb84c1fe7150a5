"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts lineage in a way that survives lost executors, and gives the
    optimiser the table's true size, so that a later join broadcasts it only
    when it is small.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def split_words(texts):
    """The words of an Arrow string array as a list array; white space at either end leaves empty ones."""
    import pyarrow.compute as pc

    for space in "\t\n\v\f\r":
        texts = pc.replace_substring(texts, space, " ")
    return pc.split_pattern(texts, " ")


def coded_words(texts):
    """All words of an Arrow string array as one dictionary array, and how many each text has."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    words = split_words(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, ends = words.flatten(), np.cumsum(pc.list_value_length(words).to_numpy())
    real = pc.not_equal(flat, "")
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real).dictionary_encode(), np.diff(np.concatenate([[0], kept[ends]]))


#: Keys that hold more than this part of all rows are broadcast; there are fewer of them than its inverse.
HEAVY_SHARE = 1 / 10_000


def join_uneven(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` of one row for each ``key`` (null is a key), where a few keys may hold most rows.

    ``size`` says about how many rows a key has.  The few large keys are
    broadcast, so their rows stay where they are; the others are shuffled.
    """
    least = (table.agg(F.sum(size)).first()[0] or 0) * HEAVY_SHARE
    named = table.withColumnRenamed(key, "joined_key")
    same = F.col(key).eqNullSafe(F.col("joined_key"))
    large = F.broadcast(named.where(F.col(size) > least))
    others = rows.join(large.select("joined_key"), same, "left_anti")
    return rows.join(large, same).unionByName(others.join(named.where(F.col(size) <= least), same)).drop("joined_key")


#: At most 2 ** 27 bits (16 MB) tell which hashes may be among others; more hashes than they serve well only let more pass.
FILTER_BITS = 27


def may_be_among(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``may_be_among``: false only where the hash in ``column`` is not in the one column of ``hashes``.

    A bitmap is broadcast, so rows that need no join can stay where they are.
    """
    bits = min(FILTER_BITS, max(15, (16 * hashes.count()).bit_length()))
    slot = F.col(hashes.columns[0]).bitwiseAND((1 << bits) - 1)
    bitmaps = hashes.groupBy(F.shiftright(slot, 15).alias("filter_part")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << 15) - 1)).alias("filter_bits"))
    asked = F.col(column).bitwiseAND((1 << bits) - 1)
    place = asked.bitwiseAND((1 << 15) - 1).cast("int")
    byte = F.conv(F.hex(F.substr("filter_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), F.shiftright(asked, 15) == F.col("filter_part"), "left").withColumn(
        "may_be_among", F.coalesce(F.getbit(byte, place.bitwiseAND(7)) == 1, F.lit(False))).drop("filter_part", "filter_bits")
