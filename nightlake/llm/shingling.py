"""Word shingles of whole texts as 64-bit hashes, for many texts at a time with numpy.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and return, with
A-Z in lower case.  All sums wrap at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 5
#: Texts are hashed together up to this many bytes and texts; a longer text is hashed alone.
BYTES_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def scramble(values: np.ndarray) -> np.ndarray:
    """One-to-one mixing of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = scramble(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, up to ``size``."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every run, alike wherever the run lies."""
    up, down = _powers(1 << max(20, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # A blank after each text keeps words from running into the next one.
    closed = pc.binary_join_element_wise(texts, pa.scalar(" ", texts.type), pa.scalar("", texts.type))
    ends = np.frombuffer(closed.buffers()[1], np.int64)[: len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], np.uint8)[: ends[-1]]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~_BLANK[data]
    turns = np.diff(inside)
    starts, stops = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    return _run_hashes(_CODES[_LOWER[data]], starts, stops), np.searchsorted(starts, ends)


def _hashed(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    words, bounds = _words(texts)
    whole = _run_hashes(words, bounds[:-1], bounds[1:])
    padded = np.concatenate([words, np.zeros(WINDOW, np.uint64)])
    grams = scramble(sum(padded[i : i + len(words)] * _PLACES[i] for i in range(WINDOW)))
    for text_id, low, high in zip(whole.view(np.int64).tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= WINDOW:
            yield text_id, np.unique(grams[low : high - WINDOW + 1])
        elif high > low:
            short = words[low:high]
            yield text_id, scramble((short * _PLACES[: len(short)]).sum(keepdims=True))
        else:
            yield text_id, grams[:0]


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each text a hash of its word sequence and its distinct shingles in rising order.

    A shingle is five words in a row; a text of fewer words is one shingle, and a text that is null
    or without words has none.
    """
    for part in _parts(texts):
        yield from _hashed(part)


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time the hashes of all their words, and where each text's words start and end."""
    return map(_words, _parts(texts))


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    low = 0
    while low < len(texts):
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, "right")))
        high = min(high, low + TEXTS_AT_ONCE)
        yield texts.slice(low, high - low)
        low = high
