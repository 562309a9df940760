"""Words, lines and word windows of many texts at once, as NumPy arrays over an Arrow text column.

A word is a run of characters other than the space and the control characters tab to carriage return; those
are single bytes in UTF-8, so the texts are scanned as bytes. Words and lines are compared by 64-bit hashes.
Texts are taken whole, in slices of about ``SLICE_BYTES`` and at most ``SLICE_TEXTS`` texts, which bounds the
memory (a longer text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SLICE_TEXTS = 256
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _TABLES or len(_TABLES["up"]) < n:
        _TABLES.update(up=_powers(_BASE, max(n, SLICE_BYTES)), down=_powers(_BASE_INVERSE, max(n, SLICE_BYTES)))
    return _TABLES["up"], _TABLES["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a multiply-xorshift hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Texts:
    """One slice of texts: ``data`` holds their bytes, ``bounds`` where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.count = data, bounds, len(bounds) - 1
        self.is_space = _IS_SPACE[data]
        begins = ~self.is_space
        begins[1:] &= self.is_space[:-1]
        firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[firsts] = ~self.is_space[firsts]
        ends = ~self.is_space
        ends[:-1] &= self.is_space[1:]
        lasts = bounds[1:][bounds[:-1] < bounds[1:]] - 1
        ends[lasts] = ~self.is_space[lasts]
        self.begins, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        #: The first word of each text, and the text of each word.
        self.first_word = np.searchsorted(self.begins, bounds)
        self.n_words = np.diff(self.first_word)
        self.text_of_word = np.repeat(np.arange(self.count), self.n_words)
        self._prefix: np.ndarray | None = None

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
        up, down = _power_tables(len(self.data) + 1)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[begins]) * down[begins] + (ends - begins).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.begins, self.ends)

    def window_hashes(self, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``size`` words that lies in one text."""
        last = len(words) - size + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text_of_word[:last] == self.text_of_word[size - 1 :])
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + words[at + k]
        return at, mix(total)


def slices(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, Texts]]:
    """(row of the first text, texts) for each slice of the column; null counts as empty.

    ``lower`` folds the case of the texts first.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = part.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            stop = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, row + 1), row + SLICE_TEXTS, len(part))
            yield row, Texts(data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
            row = stop
