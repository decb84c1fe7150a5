"""Token ids of whole texts from a tokenizer file, each distinct piece of text tokenised once.

The supported tokenizers never join a space or line break with what precedes
it, so a text falls into pieces whose ids don't depend on each other.  Natural
text repeats most of its pieces: a worker finds the distinct ones of a batch,
remembers the ids of those met first, and lets the tokenizer do the rest.  The
ids are those of tokenising the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = "\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Any white space: one space belongs to the word after it, longer white space leaves only its last character there.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: Marks for a piece after a line break and for the first piece of a text (private-use characters).
_BREAK, _FIRST = "", ""
#: Texts that the marks don't serve: other white space than single spaces and line breaks, or the marks themselves.
_UNEVEN = (r"[\t\x0b-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{e000}\x{e001}]"
           r"|[ \n][ \n]|^[ \n]|[ \n]$")
#: A word of Latin letters, perhaps with a full stop or comma after it: pre-tokenisation cuts exactly at these groups.
_WORD = re.compile("([\n ]?)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")
#: Distinct pieces that a worker remembers; others are tokenised again in each slice. Bounds its memory at about 100 MB.
REMEMBERED_PIECES = 500_000
#: Characters that are tokenised at a time.
SLICE_CHARS = 4_000_000


def tokenizer_definition(path: str) -> str:
    """The content of a tokenizer file, read once by the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceTokenizer:
    """Encodes string arrays to one flat array of ids and the number of ids of each text."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.drops_space = '"Removed"' in json.dumps(json.loads(definition)["pre_tokenizer"])
        # byte-level models name each byte by a printable character: its own where it has one, else one from 256 on
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = [b for b in range(256) if b not in printable]
        self.byte_names = {b: 256 + i for i, b in enumerate(rest)}
        self.space = chr(self.byte_names[32])
        self.lowers = json.loads(definition)["normalizer"] is not None
        self.marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ("", ".", ",", "\n")}
        self.added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.known: dict[str, int] = {}
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain(self, piece: str) -> str:
        if self.drops_space:
            return piece
        return "\n" + piece[1:] if piece[:1] == _BREAK else piece[1:] if piece[:1] == _FIRST else " " + piece

    def _word(self, before: str, word: str, mark: str) -> list[int]:
        """The model's ids of one word; a call of the whole tokenizer costs twice the time."""
        if self.lowers:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.byte_names)
        if before == " " and not self.drops_space:
            word = self.space + word
        ids = [t.id for t in self.model.tokenize(word)]
        return [*(self.marks["\n"] if before == "\n" else ()), *ids, *self.marks[mark]]

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._word(*m.groups()) if (m := _WORD.fullmatch(p)) else None for p in pieces]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(others, self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
            found[i] = e.ids
        return np.array(list(chain.from_iterable(found)), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids with the start and count of each distinct piece in it."""
        codes = np.fromiter((self.known.get(p, -1) for p in pieces), np.int64, len(pieces))
        new = np.flatnonzero(codes < 0)
        ids, counts = self._tokenize([self._plain(pieces[i]) for i in new])
        pool = np.concatenate([self.ids, ids])
        new_starts = len(self.ids) + np.cumsum(counts) - counts
        starts, sizes = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        old = codes >= 0
        starts[old], sizes[old] = self.starts[codes[old]], self.counts[codes[old]]
        starts[new], sizes[new] = new_starts, counts
        if room := max(0, min(len(new), REMEMBERED_PIECES - len(self.known))):
            self.known.update(zip((pieces[i] for i in new[:room]), range(len(self.known), len(self.known) + room)))
            self.starts, self.counts = np.concatenate([self.starts, new_starts[:room]]), np.concatenate([self.counts, counts[:room]])
            self.ids = pool[: self.starts[-1] + self.counts[-1]]
        return pool, starts, sizes

    def _even(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.drops_space:
            texts = pc.replace_substring(texts, "\n", " ")
        else:
            texts = pc.binary_join_element_wise(pa.scalar(_FIRST, texts.type), pc.replace_substring(texts, "\n", " " + _BREAK),
                                                pa.scalar("", texts.type))
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        pool, starts, sizes = self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum(sizes)
        distinct = pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        by_piece = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends])), pa.array(distinct))
        found = by_piece.take(coded.indices)
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
        return found.flatten().to_numpy(), np.diff(found.offsets.to_numpy()[cuts])

    def _uneven(self, text: str) -> np.ndarray:
        # white space before the string of an added token is cut otherwise
        pieces = [text] if any(a in text for a in self.added) else _PIECES.findall(text)
        distinct = list(dict.fromkeys(pieces))
        ids, counts = self._tokenize(distinct)
        by_piece = dict(zip(distinct, np.split(ids, np.cumsum(counts)[:-1])))
        return np.concatenate([by_piece[p] for p in pieces]) if pieces else np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order as ``uint32``, and how many each text has; ``end_id`` is appended to each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = np.zeros(len(texts), bool) if self.drops_space else pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        flat, lengths = self._even(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        if odd.any() or end_id is not None:
            each = np.split(flat, np.cumsum(lengths)[:-1])
            for i in np.flatnonzero(odd):
                each[i] = self._uneven(texts[int(i)].as_py())
            end = [] if end_id is None else [np.array([end_id], np.uint32)]
            flat = np.concatenate([part for ids in each for part in (ids, *end)]) if each else flat
            lengths = np.fromiter(map(len, each), np.int64, len(each)) + len(end)
        return flat, lengths


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``SLICE_CHARS`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(size):
            end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + SLICE_CHARS)))
            yield batch.slice(start, end - start)
            start = end


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
