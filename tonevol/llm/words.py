"""Words and word shingles of whole Arrow text columns, hashed in NumPy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Every function takes a whole
Arrow string array and works on its UTF-8 buffer at once, so no Python object is
made per word. Null texts have no words.

Hashes are 64 bits wide and the same in every process and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _byte_values() -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    table[65:91] = table[97:123]
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


IGNORING_CASE = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS: dict[str, np.ndarray] = {}


def _powers(name: str, base: np.uint64, count: int) -> np.ndarray:
    table = _POWERS.get(name)
    if table is None or len(table) < count:
        table = np.full(max(count, WINDOW_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if count <= WINDOW_BYTES:
            _POWERS[name] = table
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of an Arrow string array and each text's start (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1]
    starts = starts.astype(np.int64) if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[starts[0]: starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def word_bounds(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of every word, and the number of each text's first word (one more at the end)."""
    begins = ~_IS_SPACE[raw]
    inner = begins.copy()
    inner[1:] &= ~begins[:-1]
    cuts = starts[:-1][starts[:-1] < len(raw)]
    inner[cuts] = begins[cuts]
    positions = np.flatnonzero(inner)
    return positions, np.searchsorted(positions, starts)


#: Byte values with which white space and the case of letters count in a hash.
EXACT_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def run_hashes(raw: np.ndarray, positions: np.ndarray, values: np.ndarray = IGNORING_CASE) -> np.ndarray:
    """A hash of the bytes from every position to the next; by default, white space and the case of A-Z don't count."""
    hashes = np.empty(len(positions), dtype=np.uint64)
    at = 0
    while at < len(positions):
        to = max(at + 1, int(np.searchsorted(positions, positions[at] + WINDOW_BYTES)))
        end = int(positions[to]) if to < len(positions) else len(raw)
        piece = values[raw[positions[at]: end]]
        piece *= _powers("up", _MULTIPLIER, len(piece))[: len(piece)]
        local = positions[at: to] - positions[at]
        hashes[at: to] = np.add.reduceat(piece, local) * _powers("down", _INVERSE, len(piece))[local]
        at = to
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text, in order, and the number of each text's first word."""
    raw, starts = text_bytes(texts)
    positions, firsts = word_bounds(raw, starts)
    return run_hashes(raw, positions), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, in order, and each text's first one.

    A text with fewer words, but at least one, has one shingle: its whole sequence.
    """
    weights = _powers("up", _MULTIPLIER, size + 1)
    counts = np.diff(firsts)
    whole = np.maximum(counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(whole)])
    n = len(words)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        runs[: n - k] += words[k:] * weights[k + 1]
    out = np.empty(int(offsets[-1]), dtype=np.uint64)
    full = counts >= size
    take = np.ones(n, dtype=bool)
    tails = firsts[1:][full]
    for k in range(1, size):
        take[tails - k] = False
    for i in np.flatnonzero(~full & (counts > 0)):
        a, b = int(firsts[i]), int(firsts[i + 1])
        runs[a] = np.sum(words[a:b] * weights[1: b - a + 1], dtype=np.uint64) + np.uint64(b - a)
        take[a + 1: b] = False
    out[:] = runs[take]
    return mix(out), offsets


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; empty for a text without words."""
    values, offsets = shingle_hashes(*word_hashes(texts), size)
    sets = []
    for i in range(len(offsets) - 1):
        part = np.sort(values[offsets[i]: offsets[i + 1]])
        if len(part) > 1:
            keep = np.empty(len(part), dtype=bool)
            keep[0] = True
            np.not_equal(part[1:], part[:-1], out=keep[1:])
            part = part[keep]
        sets.append(part)
    return sets
