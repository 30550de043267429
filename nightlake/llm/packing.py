"""Pack tokenised documents into sequences of equal length with little padding.

Whole sequences are cut off a long document first; what is left of it is cut into pieces of at
most a quarter of a sequence.  Those pieces meet in small groups, and Karmarkar-Karp multiway differencing deals each group out to windows: every piece starts as a
partition with one loaded window, and the two most unbalanced partitions are merged with opposing
imbalances until one is left.  The windows end up nearly equal.  When one of them exceeds the
capacity, the group is dealt out again to one window more.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlake.llm.tables import stored

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(folder: str):
    """The public byte-level BPE of 50,257 ids; its end-of-text marker counts as one id in texts."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": 50256}
    )


def tokenised_pieces(docs: DataFrame, tokenizer_folder: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of every document's token ids: whole sequences, then at most a quarter of one each.

    A document's ids are those of its whole text and then ``end_id``; a null text gives ``end_id``
    alone.  The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """
    quarter = max(1, capacity // 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = array("I", tokenizer.encode(text.as_py() or "", allowed_special="all"))
                ids.append(end_id)
                data, n = memoryview(np.asarray(ids, dtype="<u4")).cast("B"), len(ids)
                full = n - n % capacity
                for start in (*range(0, full, capacity), *range(full, n, quarter)):
                    end = min(n, start + (capacity if start < full else quarter))
                    rows.append((doc_id, start, end - start, zlib.crc32(data[4 * start : 4 * end]), n))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    ids_and_texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return ids_and_texts.mapInArrow(cut, PIECES)


def differencing(lengths: list[int], windows: int) -> np.ndarray:
    """Window of each length, by Karmarkar-Karp differencing into ``windows`` near-equal sums."""
    parts = []
    for i, length in enumerate(lengths):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = length
        parts.append((-length, i, sums, [[i], *([] for _ in range(windows - 1))]))
    heapq.heapify(parts)
    serial = len(parts)
    while len(parts) > 1:
        _, _, sums_a, members_a = heapq.heappop(parts)
        _, _, sums_b, members_b = heapq.heappop(parts)
        # The fullest windows of one meet the emptiest of the other.
        sums = sums_a + sums_b[::-1]
        members = [a + b if a and b else a or b for a, b in zip(members_a, reversed(members_b))]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        heapq.heappush(parts, (-int(sums[0]), serial, sums, [members[j] for j in order]))
        serial += 1
    window = np.empty(len(lengths), dtype=np.int64)
    for number, members in enumerate(parts[0][3]):
        window[members] = number
    return window


def deal(lengths: list[int], capacity: int) -> np.ndarray:
    """Window of each length so that no window exceeds ``capacity``; adds windows until that holds."""
    if not lengths:
        return np.empty(0, dtype=np.int64)
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        window = differencing(lengths, windows)
        if np.bincount(window, weights=lengths).max() <= capacity:
            return window
        windows += 1


def _windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Windows of a group: the differenced ones, then one for each piece that fills a sequence."""
    full = lengths == capacity
    window = np.empty(len(lengths), dtype=np.int64)
    window[~full] = deal(lengths[~full].tolist(), capacity)
    window[full] = window[~full].max(initial=-1) + 1 + np.arange(full.sum())
    return window


def pack(docs: DataFrame, tokenizer_folder: str, capacity: int = 1024, group_pieces: int = 256) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there.

    Every token id of every document lies in exactly one piece; repeated rows are packed like
    others.  Groups hold about ``group_pieces`` pieces, whatever the corpus, so a task packs many
    small groups on its own.  Pieces of a sequence follow each other without gaps from offset 0;
    what a sequence lacks to ``capacity`` is padding.  Only ``doc_id`` and ``text`` are read.
    """
    # Row numbers are only stable once written: a task that runs again must name its sequences alike.
    pieces = tokenised_pieces(docs, tokenizer_folder, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), group_pieces):
                group = batch.slice(lo, group_pieces)
                lengths = group["length"].to_numpy()
                window = _windows(lengths, capacity)
                offset = pd.Series(lengths).groupby(window).cumsum().to_numpy() - lengths
                # The group's first row numbers its sequences: no other group holds that row, and
                # there are no more windows than rows.
                sequence = group["row"][0].as_py() + window
                kept = [group[name] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(sequence), pa.array(offset)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )

    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pack-pieces")
    return numbered.mapInArrow(place, PIECES + ", sequence_id long, offset long")
