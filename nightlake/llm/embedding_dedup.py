"""Near-duplicate vectors by cosine, in tiles and in the order of their principal components.

Vectors are rotated so that the leading dimensions carry most of the variance.  Tiles are slabs of
the first dimension; slabs too far apart hold no similar vectors and never meet.  Within a pair of
tiles, products add up dimension group by dimension group.  What the rest can still add is at most
the product of the two remaining norms, so most pairs are given up early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightlake.llm.components import components
from nightlake.llm.tables import stored

SLACK = 1e-9


def link_vectors(vectors: DataFrame, cosine: float = 0.9, tile_rows: int = 16_384) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors link at a cosine of at least ``cosine`` in double precision.  A vector that is null,
    zero or has a null or non-finite component links with nothing; neither do vectors of different
    lengths.  Equal vectors are compared with the others once, and their links count for each.
    """
    whole = F.col("embedding").cast("array<double>")
    sound = F.coalesce(
        F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(whole, lambda x: x != 0.0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", F.when(sound, whole).alias("v")).withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    distinct = rows.where("v IS NOT NULL").groupBy("node", "v").agg(F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("dim", F.size("v")), "vectors")
    found = None
    for row in distinct.groupBy("dim").count().collect():
        part = _compared(distinct.where(F.col("dim") == row["dim"]), row["dim"], row["count"], cosine, tile_rows)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (
        rows.select("vec_id", "node")
        .join(distinct.select("node", "copies"), "node", "left")
        .join(counts, "node", "left")
        .join(roots, "node", "left")
        .select("vec_id", "node", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    )
    placed = stored(placed, "vector-roots")
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("low"))
    return placed.join(smallest, "root", "left").select(
        "vec_id", "n_links", F.coalesce("low", "vec_id").alias("component_id"), F.coalesce(F.col("low") == F.col("vec_id"), F.lit(True)).alias("kept")
    )


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """Vectors of a list column as rows of unit length."""
    v = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = v.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Rotation onto the principal components of all unit vectors; ``dim`` squared sums are collected."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            if len(batch):
                x = _matrix(batch["v"], dim)
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim * dim)), pa.array(total.ravel())], ["cell", "total"])

    sums = vectors.select("v").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("t"))
    total = np.zeros(dim * dim)
    for row in sums.collect():
        total[row.cell] = row.t
    _, axes = np.linalg.eigh(total.reshape(dim, dim))
    return np.ascontiguousarray(axes[:, ::-1])


def _compared(vectors: DataFrame, dim: int, n: int, cosine: float, tile_rows: int) -> DataFrame:
    """Per tile pair and vector: its number of links there and a vector that it hangs together with."""
    axes = principal_axes(vectors, dim)
    tiles = max(math.ceil(n / tile_rows), min(8, math.ceil(n / 512)))
    first = F.aggregate(
        F.zip_with("v", F.array(*map(F.lit, axes[:, 0].tolist())), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x
    ) / F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    placed = stored(vectors.select("node", "v", "copies", first.alias("first")), "vector-places")
    edges = placed.approxQuantile("first", [i / tiles for i in range(1, tiles)], 0.001) if tiles > 1 else []
    low, high = [-math.inf, *edges], [*edges, math.inf]
    # Unit vectors with this cosine are at most this far apart, along any axis.
    reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK
    meetings = [(i, j) for i in range(tiles) for j in range(i, tiles) if low[j] - high[i] <= reach]
    sides = [(i, k, 0) for k, (i, j) in enumerate(meetings)] + [(j, k, 1) for k, (i, j) in enumerate(meetings) if i != j]
    plan = vectors.sparkSession.createDataFrame(sides, "tile int, meeting int, side int")
    tile = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("first"))) if edges else F.lit(0)

    def compare(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        rotated = _matrix(table["v"], dim)
        ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        links, root = _tile_links(rotated, rotated @ axes, copies, left, right, cosine)
        hit = np.flatnonzero(links)
        return pa.table({"node": ids[hit], "links": links[hit], "root": ids[root[hit]]})

    dealt = placed.withColumn("tile", tile).join(F.broadcast(plan), "tile").select("meeting", "side", "node", "v", "copies")
    return dealt.groupBy("meeting").applyInArrow(compare, "node long, links long, root long")


def _tile_links(
    unit: np.ndarray, rotated: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float, block: int = 512
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row with rows of the other tile, or of its own tile when there is no other."""
    alone, n, dim = len(right) == 0, len(unit), unit.shape[1]
    right = left if alone else right
    stops = sorted({max(1, dim // 4), max(1, dim // 2), dim})
    rest = [np.sqrt(np.maximum(0, (rotated[:, s:] ** 2).sum(axis=1))) for s in stops]
    links, root = np.zeros(n, dtype=np.int64), np.arange(n)
    for at in range(0, len(left), block):
        rows = left[at : at + block]
        total, start = np.zeros((len(rows), len(right))), 0
        for stop, norm in zip(stops, rest):
            total += rotated[rows, start:stop] @ rotated[right, start:stop].T
            start = stop
            a, b = np.nonzero(total >= cosine - SLACK - norm[rows][:, None] * norm[right][None, :])
            if len(a) * 20 < total.size:
                break
        a, b = rows[a], right[b]
        near = np.concatenate(
            [np.einsum("ij,ij->i", unit[a[k : k + 100_000]], unit[b[k : k + 100_000]]) >= cosine for k in range(0, len(a), 100_000)]
            or [np.zeros(0, dtype=bool)]
        ) & (a != b)
        a, b = a[near], b[near]
        links += np.bincount(a, copies[b], n).astype(np.int64)
        if not alone:
            links += np.bincount(b, copies[a], n).astype(np.int64)
        # Each row's old root stays linked with it, so no connection of earlier blocks is lost.
        a, b = np.concatenate([a, np.arange(n)]), np.concatenate([b, root])
        while True:
            least = np.minimum(root[a], root[b])
            if (root[a] == least).all() and (root[b] == least).all():
                break
            for end in (a, b):
                np.minimum.at(root, root[end], least)
                np.minimum.at(root, end, least)
            root = root[root]
    while (root != root[root]).any():
        root = root[root]
    return links, root
