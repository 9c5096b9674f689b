"""Words of Arrow text columns as hashes, for use inside Spark tasks.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Splitting and hashing work on the UTF-8
bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken in blocks of about this many bytes, which bounds the memory
# of a task to a few dozen times this size or the size of its longest text.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _punctuation(raw: np.ndarray) -> np.ndarray:
    """Which bytes belong to ASCII punctuation or to a character of U+0080-00BF,
    U+2000-207F or U+3000-303F, where Unicode has its common punctuation."""
    found = (raw > 32) & (raw < 128) & ~(((raw | 32) >= 97) & ((raw | 32) <= 122)) & ~((raw >= 48) & (raw <= 57))
    for lead in (b"\xc2", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80"):
        at = np.flatnonzero(raw[:max(0, len(raw) - len(lead))] == lead[0])
        if len(lead) > 1:
            at = at[raw[at + 1] == lead[1]]
        for i in range(len(lead) + 1):
            found[at + i] = True
    return found


class Words:
    """The words of a block of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are their places in ``data``.  A NULL text has no words.  Without
    ``punctuation``, punctuation separates words as white space does.
    """

    def __init__(self, texts: pa.Array, lower: bool = True, punctuation: bool = True):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
        self.at = at = at - at[0]
        self.data = raw
        if lower:
            self.data = raw + (((raw >= 65) & (raw <= 90)).view(np.uint8) << 5)
        inside = (raw != 32) & ((raw < 9) | (raw > 13))
        if not punctuation:
            inside &= ~_punctuation(raw)
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cut = at[:-1][at[:-1] < len(raw)]
        opens[cut] = inside[cut]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        cut = cut[cut > 0] - 1
        closes[cut] = inside[cut]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, at)
        up, self._down = _powers_upto(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self._sums[1:])

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hashes of whole words, or of the byte ranges given."""
        start, end = self.start if start is None else start, self.end if end is None else end
        size = (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + size)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts fill about one block."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    row = 0
    while row < len(sizes):
        limit = (ends[row - 1] if row else 0) + BLOCK_BYTES
        upto = max(row + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(row, upto - row)
        row = upto


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words of each text, as sorted hashes.

    Returns all hashes and where each text's begin.  A text with fewer words has
    its whole sequence as one shingle; a text without words has none.
    """
    h, first = words.hashes(), words.first
    sizes = np.diff(first)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(h), np.uint64)
    for i in range(min(width, len(h))):
        runs[:len(h) - i] += h[i:] * factors[i]
    runs = mix(runs)
    valid = np.arange(len(h)) <= np.repeat(first[1:] - width, sizes)
    for text in np.flatnonzero((sizes > 0) & (sizes < width)):
        a, b = first[text], first[text + 1]
        short = (h[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        runs[a], valid[a] = mix(np.array([short], np.uint64))[0], True
    runs, text = runs[valid], np.repeat(np.arange(len(sizes)), sizes)[valid]
    first = np.searchsorted(text, np.arange(len(sizes) + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.append(0, np.cumsum(new))[first]
