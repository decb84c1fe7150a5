"""Find stretches of text that repeat the same few words over and over, and cut them down to one repeat.

A run of period ``p`` holds many positions whose word is the same ``p`` words
on.  One of them lies on a grid of multiples of ``p``, and over all periods
these grids have few points (a harmonic sum).  Where the words at a grid point
agree, a grammar of the words tells how far the agreement reaches both ways,
which is exactly the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.common import coded_words, text_or_empty
from fieldwork.llm.recompression import Grammar
from fieldwork.llm.tokens import slices

MIN_REPEATS, MIN_WORDS = 4, 6


def find_runs(words: np.ndarray, lengths: np.ndarray, repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """``start, end, period`` of all runs in texts of ``lengths`` words, put end to end in ``words``; sorted by start and period."""
    # a mark of its own before each text and at the end, so that nothing reaches across
    text = np.repeat(np.arange(len(lengths)), lengths)
    marked = np.empty(len(words) + len(lengths) + 1, np.int64)
    ends = np.cumsum(lengths) + np.arange(1, len(lengths) + 1)
    marks = np.concatenate([[0], ends])
    marked[marks] = -1 - np.arange(len(marks))
    marked[np.arange(len(words)) + text + 1] = words
    points, periods = [], []
    for p in range(1, int(lengths.max(initial=0)) // repeats + 1):
        grid = (repeats - 1) * p
        later = marked[p::grid]
        found = np.flatnonzero(marked[::grid][:len(later)] == later) * grid
        points.append(found)
        periods.append(np.full(len(found), p))
    if not sum(map(len, points)):
        return np.zeros((0, 3), np.int64)
    at, period = np.concatenate(points), np.concatenate(periods)
    grammar = Grammar(marked)
    start = at - grammar.extension(at, at + period, -1) + 1
    end = at + grammar.extension(at, at + period, 1) + period
    long = end - start >= np.maximum(min_words, repeats * period)
    start, end, period = start[long], end[long], period[long]
    # a multiple of the period gives the same stretch; periods are ascending, so the first is the smallest
    _, first = np.unique(start * len(marked) + end, return_index=True)
    start, end, period = start[first], end[first], period[first]
    shift = np.searchsorted(marks, start)
    runs = np.column_stack([start - shift, end - shift, period])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """``id, runs, collapsed`` for every row.

    ``runs`` lists ``start, length, period`` in words, by start, then period: the
    longest possible stretches of at least ``min_words`` words that repeat their
    first ``period`` words ``repeats`` times or more.  ``collapsed`` is the
    text, words joined by one space, without what lies in a run after its first
    ``period`` words.  Null texts and texts without words have no runs and
    collapse to an empty text.  Rows that repeat an id are treated one by one.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            coded, lengths = coded_words(part.column("text"))
            runs = find_runs(coded.indices.to_numpy(), lengths, repeats, min_words)
            start, end, period = runs.T
            cuts = np.concatenate([[0], np.cumsum(lengths)])
            depth = np.zeros(len(coded) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, end, -1)
            keep = np.cumsum(depth)[:-1] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[cuts]
            words = coded.dictionary.take(coded.indices.filter(pa.array(keep)))
            found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (
                start - cuts[np.searchsorted(cuts, start, "right") - 1], end - start, period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.ListArray.from_arrays(pa.array(np.searchsorted(start, cuts), pa.int32()), found),
                pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words), pa.scalar(" ", words.type)).cast(pa.string())], names=["id", "runs", "collapsed"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """``id``, the number of runs, the longest one (the first of equals), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
