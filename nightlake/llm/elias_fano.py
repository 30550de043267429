"""Ascending numbers in few bits, and an n-gram trie made of them.

Elias-Fano coding keeps the low bits of each number as they are and the high bits in unary, about
two bits more than the low ones.  The levels of the trie lie in one memory-mapped file: contexts,
pointers to their successors, the successors themselves and a byte for each probability.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np


class EliasFano:
    """An ascending sequence of non-negative numbers with random access."""

    def __init__(self, values: np.ndarray, file) -> None:
        self.n = len(values)
        values = values.astype(np.uint64)
        top = int(values[-1]) + 1 if self.n else 1
        self.width = max(0, (top // max(1, self.n)).bit_length() - 1)
        high = (values >> np.uint64(self.width)).astype(np.int64) + np.arange(self.n)
        ones = np.zeros((int(high[-1]) // 64 + 1 if self.n else 1) * 64, dtype=np.uint8)
        ones[high] = 1
        words = np.packbits(ones, bitorder="little").view(np.uint64)
        bits = np.empty((self.n, self.width), np.uint8)
        for k in range(self.width):
            bits[:, k] = (values >> np.uint64(k)) & np.uint64(1)
        low = np.concatenate([np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        self.before = mapped(file, np.concatenate([[0], np.cumsum(np.bitwise_count(words))]).astype(np.int64))
        self.words, self.low = mapped(file, words), mapped(file, low)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, index, side="right") - 1
        left, bits = index - self.before[word], self.words[word]
        at = np.zeros(len(index), dtype=np.int64)
        for half in (32, 16, 8, 4, 2, 1):  # halve the word that holds the bit looked for
            mask = np.uint64((1 << half) - 1)
            count = np.bitwise_count((bits >> at.astype(np.uint64)) & mask).astype(np.int64)
            up = left >= count
            left, at = np.where(up, left - count, left), np.where(up, at + half, at)
        high = word * 64 + at - index
        start = index * self.width
        low = np.zeros(len(index), dtype=np.uint64)
        for byte in range((self.width + 14) // 8 if self.width else 0):
            low |= self.low[np.minimum(start // 8 + byte, len(self.low) - 1)].astype(np.uint64) << np.uint64(8 * byte)
        low = (low >> (start % 8).astype(np.uint64)) & np.uint64((1 << self.width) - 1)
        return (high << self.width) | low.astype(np.int64)

    def search(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """First index in ``[start, end)`` whose number is at least the value, else ``end``."""
        start, end = start.copy(), end.copy()
        while (open_ := np.flatnonzero(start < end)).size:
            middle = (start[open_] + end[open_]) // 2
            less = self[middle] < values[open_]
            start[open_] = np.where(less, middle + 1, start[open_])
            end[open_] = np.where(less, end[open_], middle)
        return start


def mapped(file, values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped part of an open file."""
    start = file.seek(0, os.SEEK_END)
    start += file.write(b"\0" * (-start % 64))
    file.write(values.tobytes() or b"\0" * 8)
    file.flush()
    return np.memmap(file, dtype=values.dtype, mode="r", offset=start, shape=values.shape) if len(values) else values


class PairTrie:
    """Words by context, with the logarithm of a ratio for each pair in one byte.

    Successors are stored as ``context number * limit + word``, so all of a level ascends and a
    word is found among its context's successors alone.
    """

    STEP = 8 / 255

    def __init__(self, contexts: np.ndarray, words: np.ndarray, values: np.ndarray, limit: int) -> None:
        """Pairs in ascending order of context and word; ``values`` lie between 0 and 8."""
        self.file, self.limit = tempfile.TemporaryFile(), limit
        names, starts = np.unique(contexts, return_index=True)
        self.contexts = EliasFano(names, self.file)
        self.pointers = EliasFano(np.append(starts, len(words)), self.file)
        number = np.repeat(np.arange(len(names)), np.diff(np.append(starts, len(words))))
        self.successors = EliasFano(number * limit + words, self.file)
        self.codes = mapped(self.file, np.clip(np.rint(values / self.STEP), 0, 255).astype(np.uint8))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Stored value of each pair, 0 for pairs that the trie lacks."""
        out = np.zeros(len(words))
        if not self.successors.n:
            return out
        n = self.contexts.n
        names, number = np.unique(contexts, return_inverse=True)
        at = self.contexts.search(names, np.zeros(len(names), np.int64), np.full(len(names), n))[number]
        hit = np.flatnonzero(at < n)
        hit = hit[self.contexts[at[hit]] == contexts[hit]]
        start, end = self.pointers[at[hit]], self.pointers[at[hit] + 1]
        wanted = at[hit] * self.limit + words[hit]
        place = self.successors.search(wanted, start, end)
        inside = place < end
        hit, place, wanted = hit[inside], place[inside], wanted[inside]
        same = self.successors[place] == wanted
        out[hit[same]] = self.codes[place[same]] * self.STEP
        return out
