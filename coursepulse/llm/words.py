"""Hashing the words and word shingles of whole text columns with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts arrive as Arrow columns and are hashed a
few megabytes at a time, so memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SEGMENT_BYTES = 256 << 10
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]


_powers: dict[str, np.ndarray] = {}


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            out = np.full(n, base, np.uint64)
            out[0] = 1
            _powers[name] = np.multiply.accumulate(out)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes and each text's range.

    Text ``d`` owns the words ``first[d]`` up to ``first[d + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def hash_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """Words of ``texts``; NULL counts as empty. ``fold_case`` lower-cases A-Z."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    # A word also starts after, and ends before, a text boundary.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    code = np.empty(len(start), np.uint64)
    table = _FOLDED_CODE if fold_case else _BYTE_CODE
    at = 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + _SEGMENT_BYTES)))
        low, high = int(start[at]), int(end[upto - 1])
        up, down = _powers_of_base(max(high - low, _SEGMENT_BYTES))
        # A word's polynomial hash is a difference of running sums, moved to power 0.
        running = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * up[:high - low], out=running[1:])
        s = start[at:upto] - low
        code[at:upto] = (running[end[at:upto] - low] - running[s]) * down[s]
        at = upto
    return Words(start, end, mix(code), np.searchsorted(start, offsets))


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's range of them.

    A text with fewer words gives one shingle, its whole sequence; a text
    without words gives none.
    """
    first, total = words.first, len(words.code)
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    position = np.arange(total)
    short = np.flatnonzero((counts > 0) & (counts < size))
    keep = position + size <= last
    keep[first[:-1][short]] = True
    kept = np.flatnonzero(keep)
    padded = np.concatenate((words.code, np.zeros(size, np.uint64)))
    weights = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    all_runs = sum(padded[j:total + j] * weights[j] for j in range(size))
    for d in short:
        own = words.code[first[d]:first[d + 1]]
        all_runs[first[d]] = (own * weights[:len(own)]).sum(dtype=np.uint64)
    return mix(all_runs[kept]), np.searchsorted(kept, first)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``most_bytes`` of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
