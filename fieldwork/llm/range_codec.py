"""A static range asymmetric numeral system over token ids.

A block of ids is coded by many interleaved lanes (id ``i`` belongs to lane
``i % lanes``), so NumPy handles one id of every lane per step.  Each lane has
a 64-bit state and moves 32-bit words to and from one shared stream.  Lane
states are stored every ``CHECKPOINT_STEPS`` steps with their place in the
stream: decoding can start at any checkpoint, so readers can share a block.

Block layout, little-endian: ``RANS``; ids, lanes, checkpoints, words, checksum
of the frequency table, checksum of all that follows (unsigned 32-bit each);
states (64-bit) by checkpoint and lane; stream place of each checkpoint; words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
MOST_LANES = 4096
STEPS_PER_LANE = 256
CHECKPOINT_STEPS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_HEADER = struct.Struct("<4s6I")


class FrequencyTable:
    """Frequencies of ids that sum to 2 ** SCALE_BITS; ids with a count of 0 can't be coded."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.float64)
        size = 1 << SCALE_BITS
        share = np.floor(counts * (size / max(1.0, counts.sum()))).astype(np.int64)
        share[(counts > 0) & (share == 0)] = 1
        if (counts > 0).sum() > size // 2:
            raise ValueError("too many distinct ids for the scale")
        while (over := int(share.sum()) - size) > 0:
            top = int(share.argmax())
            share[top] -= min(over, int(share[top]) // 2)
        share[int(share.argmax())] += max(0, -over)
        self.frequency = share.astype(np.uint64)
        self.before = np.cumsum(self.frequency) - self.frequency
        self.id_at = np.repeat(np.arange(len(share), dtype=np.uint32), share)
        self.checksum = zlib.crc32(self.frequency.astype("<u8"))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    n = len(ids)
    lanes = int(np.clip(n // STEPS_PER_LANE, 1, MOST_LANES))
    state = np.full(lanes, _LOW)
    words, states, left = [], [], []
    written = 0
    for step in range(-(-n // lanes) - 1, -1, -1):
        part = ids[step * lanes:(step + 1) * lanes]
        x, f = state[:len(part)], table.frequency[part]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[full]
        words.append(out.astype("<u4"))
        written += len(out)
        x[full] = out >> _WORD
        whole = x // f
        x[:] = (whole << _SCALE) + (x - whole * f) + table.before[part]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            left.append(written)
    body = b"".join([*(s.astype("<u8").tobytes() for s in reversed(states)),
                     (written - np.array(left[::-1], np.int64)).astype("<u4").tobytes(), *(w.tobytes() for w in reversed(words))])
    return _HEADER.pack(b"RANS", n, lanes, len(states), written, table.checksum, zlib.crc32(body)) + body


def decode_block(block: bytes, table: FrequencyTable, first_checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The ids of a block, or those from one checkpoint on for a number of checkpoints."""
    magic, n, lanes, n_points, n_words, table_checksum, checksum = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size:]
    if magic != b"RANS" or table_checksum != table.checksum or zlib.crc32(body) != checksum:
        raise ValueError("damaged block, or another frequency table")
    last = n_points if checkpoints is None else min(n_points, first_checkpoint + checkpoints)
    if first_checkpoint >= last:
        return np.zeros(0, np.uint32)
    states = np.frombuffer(body, "<u8", n_points * lanes).reshape(n_points, lanes)
    places = np.frombuffer(body, "<u4", n_points, n_points * lanes * 8)
    words = np.frombuffer(body, "<u4", n_words, n_points * (lanes * 8 + 4)).astype(np.uint64)
    state, at = states[first_checkpoint].astype(np.uint64), int(places[first_checkpoint])
    begin, end = first_checkpoint * CHECKPOINT_STEPS * lanes, min(n, last * CHECKPOINT_STEPS * lanes)
    ids = np.empty(end - begin, np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for i in range(0, len(ids), lanes):
        x = state[:min(lanes, len(ids) - i)]
        slot = x & mask
        found = table.id_at[slot]
        ids[i:i + lanes] = found
        x[:] = table.frequency[found] * (x >> _SCALE) + slot - table.before[found]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[at:at + len(low)]
        at += len(low)
    return ids
