"""CRC-32 of many byte spans at once, from tables by position.

A CRC is linear: apart from a constant that depends on the length alone, it is
the XOR of what each byte contributes, and a byte's contribution depends only on
its value and on how many bytes follow it.  With these contributions in a table,
the checksums of all words of a block of texts are one XOR over runs.  Spans
longer than the table are folded block by block.
"""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0xEDB88320
BLOCK = 256


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """``effect[d, b]``: what byte ``b`` adds with ``d`` bytes after it, and
    ``initial[n]``: the start value after ``n`` bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ (one & np.uint32(1)) * np.uint32(POLYNOMIAL)

    def next_byte(x):
        return x >> np.uint32(8) ^ one[x & np.uint32(255)]

    effect, initial = [one], [np.array([0xFFFFFFFF], np.uint32)]
    for _ in range(BLOCK):
        effect.append(next_byte(effect[-1]))
        initial.append(next_byte(initial[-1]))
    return np.stack(effect[:BLOCK]), np.concatenate(initial)


EFFECT, INITIAL = _tables()


def _after_block(x: np.ndarray) -> np.ndarray:
    """Values of the register after one more block of zero bytes."""
    out = np.zeros_like(x)
    for i in range(4):
        out ^= EFFECT[BLOCK - 1 - i][x >> np.uint32(8 * i) & np.uint32(255)]
    return out


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of ``data[start:end]`` for every span.

    Spans may overlap but not be empty.
    """
    if not len(start):
        return np.zeros(0, np.uint32)
    sizes = end - start
    blocks = -(-sizes // BLOCK)
    first = np.append(0, np.cumsum(blocks))
    span = np.repeat(np.arange(len(start)), blocks)
    # Whole blocks end a span; a short one may open it.
    block_end = end[span] - BLOCK * (first[span + 1] - 1 - np.arange(first[-1]))
    block_start = np.maximum(block_end - BLOCK, start[span])
    lengths = block_end - block_start
    offsets = np.cumsum(lengths) - lengths
    after = np.repeat(offsets + lengths - 1, lengths) - np.arange(lengths.sum())
    byte = data[np.repeat(block_end - 1, lengths) - after]
    parts = np.bitwise_xor.reduceat(EFFECT[after, byte], offsets)
    register = INITIAL[lengths[first[:-1]]] ^ parts[first[:-1]]
    longer, place = np.flatnonzero(blocks > 1), 1
    while len(longer):
        register[longer] = _after_block(register[longer]) ^ parts[first[longer] + place]
        place += 1
        longer = longer[blocks[longer] > place]
    return ~register
