"""Words of texts as bytes, and vectorised hashes of words and word windows.

A word is a run of bytes that are not separators. UTF-8 bytes above 0x7F never
separate, so words keep whole characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_LETTERS_AND_DIGITS = _UPPER + _LOWER + b"0123456789"
# Maps ASCII letters to lower case and every other ASCII character but digits to a space.
_PLAIN = bytes(
    c if c > 127 or c in b"0123456789" else ord(chr(c).lower()) if c in _UPPER + _LOWER else 32
    for c in range(256)
)
_SPACES = b" \t\n\r\x0b\f"

CHUNK_BYTES = 1 << 20


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters and digits; all non-ASCII characters count as letters."""
    return text.translate(_PLAIN).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_IS_WORD = np.array([c not in _SPACES for c in range(256)])
_FOLD = np.array([c + 32 if c in _UPPER else c for c in range(256)], dtype=np.uint8)
_BYTE_KEYS = numbers(256, 1)
_PLACE_KEYS = numbers(256, 2)


def _hash_runs(data: np.ndarray, inside: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each run of word bytes."""
    places = _PLACE_KEYS if lengths.max() <= len(_PLACE_KEYS) else numbers(int(lengths.max()), 2)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(_BYTE_KEYS[data[inside]] * places[place], firsts))


def hashed_texts(column: pa.Array, fold_case: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a column of texts, some texts at a time.

    Yields (first, hashes, bounds): the words of text ``first + i`` are
    ``hashes[bounds[i]:bounds[i + 1]]``. Null texts have no words. A text is
    never divided; a text above CHUNK_BYTES is taken alone.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    values = np.frombuffer(values or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, n)
        data = values[offsets[first] : offsets[last]]
        cuts = offsets[first : last + 1] - offsets[first]
        inside = _IS_WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = cuts[:-1][cuts[:-1] < len(data)]
        begins[at] = inside[at]
        starts = np.flatnonzero(begins)
        if len(starts):
            run = np.add.reduceat(inside, starts, dtype=np.int64)
            hashes = _hash_runs(_FOLD[data] if fold_case else data, inside, run)
        else:
            hashes = np.empty(0, dtype=np.uint64)
        yield first, hashes, np.searchsorted(starts, cuts)
        first = last


def window_hashes(hashes: np.ndarray, size: int, seed: int = 3) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; item i starts at word i."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.uint64)
    keys = numbers(size, seed)
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for j in range(size):
        total += hashes[j : j + len(total)] * keys[j]
    return mix(total)
