"""CRC-32 of many words and word pairs at once.

Within a checksum, bytes only meet by exclusive or. Appending ``n`` bytes to a
text thus changes its checksum by a linear map that depends on ``n`` alone, and
the checksum of a pair follows from those of its words.
"""

from __future__ import annotations

import zlib

import numpy as np

# Longer words are checksummed one by one.
_SHORT = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> np.uint32(1)), table >> np.uint32(1))
    return table.astype(np.uint32)


_TABLE = _byte_table()
_SPACE = np.uint32(zlib.crc32(b" "))


def _maps() -> np.ndarray:
    """``[n, i, b]``: a checksum whose byte ``i`` is ``b`` and whose other bytes are 0, after ``n`` zero bytes."""
    state = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    out = [state]
    for _ in range(_SHORT + 1):
        state = _TABLE[state & np.uint32(255)] ^ (state >> np.uint32(8))
        out.append(state)
    return np.array(out, np.uint32)


_AFTER = _maps()


def _moved(checksums: np.ndarray, by: np.ndarray) -> np.ndarray:
    out = np.zeros(len(checksums), np.uint32)
    for i in range(4):
        out ^= _AFTER[by, i, (checksums >> np.uint32(8 * i)) & np.uint32(255)]
    return out


def word_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start[i]:end[i]]``; ``data`` holds bytes."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    at, sizes = start[order], length[order]
    short = int(np.searchsorted(-sizes, -_SHORT))
    at, sizes = at[short:], sizes[short:]
    state = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for i in range(int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -i))
        state[:n] = _TABLE[(state[:n] ^ data[at[:n] + i]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out = np.empty(len(start), np.uint32)
    out[order[short:]] = ~state
    for i in order[:short]:
        out[i] = zlib.crc32(data[start[i]:end[i]])
    return out


def pair_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, single: np.ndarray, first: np.ndarray) -> np.ndarray:
    """CRC-32 of word ``first[i]``, a space and the word after it.

    ``single`` holds the words' own checksums.
    """
    second = first + 1
    size = (end - start)[second]
    by = np.minimum(size, _SHORT)
    out = _moved(single[first], by + 1) ^ _moved(np.full(len(first), _SPACE), by) ^ single[second]
    for i in np.flatnonzero(size > _SHORT):
        out[i] = zlib.crc32(data[start[second[i]]:end[second[i]]], zlib.crc32(b" ", int(single[first[i]])))
    return out
