"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is parsed into phrases as a dictionary compressor does it: each phrase
is the shortest string not seen as a phrase before.  Texts that compress well
together share phrases, so a minimum-hash signature of the phrase set estimates
compression-like similarity from two short strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.common import text_or_empty

SLOTS = 128
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def phrase_ends(text: str) -> list[int]:
    """Where each phrase ends. All phrases differ, but for the last one perhaps."""
    seen: set[str] = set()
    ends, start, n = [], 0, len(text)
    while start < n:
        # every beginning of a phrase is a phrase, so the search may start in the middle
        end = min(start + 3, n)
        if text[start:end] in seen:
            end += 1
            while end <= n and text[start:end] in seen:
                end += 1
            end = min(end, n)
        else:
            while end > start + 1 and text[start:end - 1] not in seen:
                end -= 1
        seen.add(text[start:end])
        ends.append(end)
        start = end
    return ends


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.array([1, *[base] * n], np.uint64))


class Fingerprinter:
    def __init__(self, slots: int = SLOTS):
        self.slots = slots
        self.up = self.down = np.ones(1, np.uint64)

    def _phrase_hashes(self, text: str) -> np.ndarray:
        """A 64-bit hash of each phrase: its code points as a polynomial, then mixed."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        if len(self.up) <= len(codes):
            self.up, self.down = _powers(_BASE, 2 * len(codes)), _powers(pow(_BASE, -1, 1 << 64), 2 * len(codes))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.up[:len(codes)], dtype=np.uint64)])
        ends = np.array(phrase_ends(text), np.int64)
        starts = np.concatenate([[0], ends[:-1]])
        x = (sums[ends] - sums[starts]) * self.down[starts]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))

    def __call__(self, text: str) -> str:
        """Four hexadecimal digits per slot: the least hash of the phrases that fall into it."""
        if not text:
            return "0000" * self.slots
        hashes = self._phrase_hashes(text)
        least = np.full(self.slots, _MASK, np.uint64)
        np.minimum.at(least, (hashes % np.uint64(self.slots)).astype(np.int64), hashes)
        filled = np.flatnonzero(least != _MASK)
        # an empty slot borrows from the next filled one, mixed with the distance
        owner = filled[np.searchsorted(filled, np.arange(self.slots)) % len(filled)]
        distance = ((owner - np.arange(self.slots)) % self.slots).astype(np.uint64)
        value = ((least[owner] >> np.uint64(16)) + distance * np.uint64(40503)) & np.uint64(0xFFFF)
        return value.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, columns: dict[str, str], slots: int = SLOTS) -> DataFrame:
    """``docs`` without the text columns, and the fingerprint of each: ``columns`` maps new names to text columns.

    Equal texts have equal fingerprints; a null text is an empty one, whose
    fingerprint is all zeros.  A text that a batch repeats is parsed once.
    """
    texts = list(dict.fromkeys(columns.values()))
    kept = [f for f in docs.schema if f.name not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Fingerprinter(slots)
        last: dict[str, str] = {}
        for rows in batches:
            for start in range(0, len(rows), 500):
                part = rows.slice(start, 500)
                known, made = last, {}
                out = []
                for column in columns.values():
                    values = part.column(column).to_pylist()
                    for text in values:
                        if text not in made:
                            made[text] = known.get(text) or make(text)
                    out.append(pa.array([made[text] for text in values], pa.string()))
                last = made
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in kept], *out], names=names)

    names = [*[f.name for f in kept], *columns]
    schema = docs.select(*[f"`{f.name}`" for f in kept]).schema
    for name in columns:
        schema = schema.add(name, "string")
    return docs.withColumns({t: text_or_empty(t) for t in texts}).mapInArrow(run, schema)


def likeness(one: str, other: str, slots: int = SLOTS) -> Column:
    """The share of slots that two fingerprints have in common, from 0 to 1."""
    def same(i: Column) -> Column:
        return F.substr(F.col(one), i * 4 + 1, F.lit(4)) == F.substr(F.col(other), i * 4 + 1, F.lit(4))

    return F.size(F.filter(F.sequence(F.lit(0), F.lit(slots - 1)), same)) / F.lit(float(slots))
