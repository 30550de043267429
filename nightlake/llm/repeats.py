"""Remove passages that an earlier document already holds.

Any 50 bytes in a row are filed under the smallest hash of the short strings in them, so equal
passages of different documents meet under the same hash, whatever surrounds them.  Neighbouring
windows with the same hash travel as one piece of text.  Only hashes of more than one text are
looked at; equal pieces count once, and a suffix array over the others finds equal windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlake.llm.suffixes import suffix_array
from nightlake.llm.tables import stored

SHORT = 16
BUCKET_BYTES = 1 << 18


def window_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """For each start of ``window`` bytes, the smallest hash of the 16-byte strings in them."""
    if len(data) < window:
        return np.zeros(0, dtype=np.int64)
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | (x[width:] << np.uint64(8 * width))
    x = x[:-8] * np.uint64(0x9E3779B97F4A7C15) + (x[8:] ^ (x[8:] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    span, covered = window - SHORT + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        x, covered = np.minimum(x[:-step], x[step:]), covered + step
    return x.view(np.int64)


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of equal hashes."""
    cuts = np.flatnonzero(hashes[1:] != hashes[:-1]) + 1
    return np.concatenate([[0], cuts]).astype(int), np.concatenate([cuts, [len(hashes)]]).astype(int)


def first_holders(pieces: list[bytes], owners: list[int], window: int) -> list[np.ndarray]:
    """For each window of each piece, the smallest owner of a piece that holds the same bytes."""
    text = b"".join(pieces)
    starts = np.cumsum([0, *map(len, pieces)])
    piece_of = np.repeat(np.arange(len(pieces)), np.diff(starts))
    owner = np.array(owners, dtype=np.int64)[piece_of]
    whole = np.arange(len(text)) + window <= starts[1:][piece_of]
    low = owner.copy()
    run: list[int] = []
    last = b""
    for i in (int(i) for i in suffix_array(text) if whole[i]):
        here = text[i : i + window]
        if here != last:
            low[run] = owner[run].min() if run else 0
            run, last = [], here
        run.append(i)
    if run:
        low[run] = owner[run].min()
    return [low[a : max(a, b - window + 1)] for a, b in zip(starts[:-1], starts[1:])]


def holders_by_hash(hashes: np.ndarray, pieces: list[bytes], owners: list[int], window: int) -> list[np.ndarray]:
    """:func:`first_holders` of different pieces, given the hash that each is filed under.

    Equal windows have equal hashes, so the windows of a piece that is alone under its hash are
    its owner's and need no search.
    """
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    low = [np.full(max(0, len(p) - window + 1), o, dtype=np.int64) for p, o in zip(pieces, owners)]
    met = np.flatnonzero(counts[place] > 1).tolist()
    if met:
        for i, found in zip(met, first_holders([pieces[i] for i in met], [owners[i] for i in met], window)):
            low[i] = found
    return low


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each text.

    A byte goes when it lies in ``window`` bytes that also start in a document with a smaller id.
    A null text is empty.  A document without an id keeps all its bytes and takes none from others;
    documents with the same id take nothing from each other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"), F.sha2(text, 256).alias("same"))
    names = stored(rows.select("doc_id", "row", "same"), "repeat-names")
    first = names.groupBy("same").agg(F.min("doc_id").alias("first"))
    known = stored(names.join(first, "same").select("row", "first").distinct(), "repeat-first")
    wanted = _shared_hashes(rows, window).join(known, "row")
    searched = rows.join(wanted, "row").where("doc_id = first").dropDuplicates(["row"]).select("doc_id", "row", "text", "hashes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text, wanted in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "text", "hashes"))):
                data = text.encode()
                hashes = window_hashes(np.frombuffer(data, np.uint8), window)
                starts, ends = _runs(hashes)
                hit = np.isin(hashes[starts], np.array(wanted, dtype=np.int64))
                starts, ends = starts[hit], ends[hit]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[starts]),
                        pa.array([doc_id] * len(starts), pa.int64()),
                        pa.array([row] * len(starts), pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array([data[a : b + window - 1] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["hash", "doc_id", "row", "start", "piece"],
                )

    pieces = stored(searched.mapInArrow(cut, "hash long, doc_id long, row long, start long, piece binary"), "repeat-pieces")
    unique = stored(pieces.groupBy("hash", "piece").agg(F.min("doc_id").alias("owner")), "repeat-unique")
    total = unique.agg(F.sum(F.octet_length("piece"))).first()[0] or 0

    def compare(table: pa.Table) -> pa.Table:
        low = holders_by_hash(table["hash"].to_numpy(), table["piece"].to_pylist(), table["owner"].to_pylist(), window)
        return pa.table({"hash": table["hash"], "piece": table["piece"], "low": pa.array(low, pa.list_(pa.int64()))})

    bucket = F.pmod("hash", F.lit(total // BUCKET_BYTES + 1))
    holders = unique.groupBy(bucket).applyInArrow(compare, "hash long, piece binary, low array<long>")
    gone = F.filter(F.transform("low", lambda o, i: F.when(o < F.col("doc_id"), F.col("start") + i)), lambda i: i.isNotNull())
    removed = pieces.join(holders, ["hash", "piece"]).select("row", gone.alias("gone")).where(F.size("gone") > 0)
    removed = removed.groupBy("row").agg(F.flatten(F.collect_list("gone")).alias("gone"))
    marked = (
        rows.join(known, "row").join(removed, "row", "left")
        .select("doc_id", "text", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("copy"), "gone")
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_stripped(*r, window) for r in zip(*(batch[c].to_pylist() for c in ("text", "copy", "gone")))]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _shared_hashes(rows: DataFrame, window: int) -> DataFrame:
    """Per row: its window hashes that a different text has too."""

    def list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, same, text in zip(batch["row"].to_pylist(), batch["same"].to_pylist(), batch["text"]):
                found = np.unique(window_hashes(np.frombuffer(text.as_py().encode(), np.uint8), window))
                mark = pa.array([int(same[:15], 16)] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([row] * len(found), pa.int64()), mark], ["hash", "row", "same"])

    entries = rows.select("row", "same", "text").mapInArrow(list_hashes, "hash long, row long, same long")
    # One shuffle by hash shows both which rows have it and whether their texts differ.
    holders = Window.partitionBy("hash")
    held = entries.withColumn("a", F.min("same").over(holders)).withColumn("b", F.max("same").over(holders))
    return held.where("a != b").groupBy("row").agg(F.collect_set("hash").alias("hashes"))


def _stripped(text: str, copy: bool, gone: list[int] | None, window: int) -> tuple[int, int, int, bytes]:
    data = np.frombuffer(text.encode(), np.uint8)
    n = len(data)
    if copy and n >= window:
        return n, n, 1, b""
    step = np.zeros(n + 1, dtype=np.int64)
    if gone:
        starts = np.unique(np.array(gone))
        np.add.at(step, starts, 1)
        np.add.at(step, starts + window, -1)
    hit = np.cumsum(step)[:n] > 0
    spans = int(hit[:1].sum() + (hit[1:] & ~hit[:-1]).sum())
    return n, int(hit.sum()), spans, data[~hit].tobytes()
