"""Texts to token ids and back with a public byte-level BPE vocabulary.

A text is cut into pieces (words with their leading blank, numbers, signs, white space), and each
piece starts as a doubly linked list of single bytes.  A priority queue holds the merges that are
possible between neighbours, lowest rank first and then leftmost.  Entries whose neighbours have
changed since are skipped.  Ids decode by joining the bytes of their vocabulary entries.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces of up to this many characters are remembered, up to so many at a time.
SHORT_PIECE, REMEMBERED = 32, 1 << 19


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files, as letter -> byte.

    Visible Latin-1 characters stand for themselves, all other bytes for the letters from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairVocabulary:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        #: Left id, right id and joined id of each merge, in order of rank.
        self.rules = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(self.rules)}
        self.single = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda item: item[1])]
        self.entries = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.entries |= {i: token.encode() for token, i in added.items()}
        self.added = added
        self._between = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of added tokens count as those tokens."""
        ids: list[int] = []
        for part in self._between.split(text) if self._between else [text]:
            if part in self.added:
                ids.append(self.added[part])
                continue
            for piece in PIECE.findall(part):
                found = self._known.get(piece)
                ids += self._merged(piece) if found is None else found
        return ids

    def _merged(self, piece: str) -> tuple[int, ...]:
        ids = tuple(self.merge(piece.encode()))
        if len(piece) <= SHORT_PIECE:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece after all merges."""
        rank_of, rules, end = self.ranks.get, self.rules, len(piece)
        symbols = [self.single[b] for b in piece]
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # An entry is rank and place in one number, so the lowest rank leads and then the leftmost place.
        queue = [(rank << 32) + at for at, pair in enumerate(pairwise(symbols)) if (rank := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left, right, both = rules[entry >> 32]
            at = entry & 0xFFFFFFFF
            gone = after[at]
            if symbols[at] != left or gone == end or symbols[gone] != right:
                continue
            symbols[at], symbols[gone] = both, -1
            follower, leader = after[gone], before[at]
            after[at] = follower
            if follower < end:
                before[follower] = at
                if (rank := rank_of((both, symbols[follower]))) is not None:
                    heappush(queue, (rank << 32) + at)
            if leader >= 0 and (rank := rank_of((symbols[leader], both))) is not None:
                heappush(queue, (rank << 32) + leader)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.entries.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def vocabulary(path: str) -> BytePairVocabulary:
    """The vocabulary of a file, read once per Python process."""
    return BytePairVocabulary(path)


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``.

    A null text counts as empty and has no ids.  An earlier column of that name is replaced;
    all other columns stay as they are.
    """

    def encode(words: BytePairVocabulary, texts: pa.Array) -> pa.Array:
        found, ends = array("i"), [0]
        for text in texts:
            found.extend(words.encode(text.as_py() or ""))
            ends.append(len(found))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32)))

    return _with_column(docs, text, ids, T.ArrayType(T.IntegerType()), vocabulary_file, encode)


def decode_ids(docs: DataFrame, vocabulary_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of token ids in column ``text``; a null list gives ''."""

    def decode(words: BytePairVocabulary, lists: pa.Array) -> pa.Array:
        return pa.array([words.decode(i.values.to_numpy(zero_copy_only=False).tolist() if i.is_valid else ()) for i in lists], pa.string())

    return _with_column(docs, ids, text, T.StringType(), vocabulary_file, decode)


def _with_column(docs: DataFrame, source: str, target: str, kind: T.DataType, vocabulary_file: str, convert) -> DataFrame:
    kept = docs.drop(target)
    place = kept.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(vocabulary_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, convert(words, batch.column(place))], [*batch.schema.names, target])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(target, kind)]))


def coding_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` with the number and digest of its token ids and the digest of their decoded text."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), vocabulary_file).drop("text"), vocabulary_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
