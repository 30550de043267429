"""Fixity audit of web archives by Merkle trees.

Every record of an archive is hashed, then every range of offsets over the hashes in it, then
every range of ranges up to one root.  Replicas with equal roots are equal.  Where roots differ,
the audit goes down only into the ranges that differ, until it stands before the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlake.llm.tables import stored


def response_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """``archive``, ``offset`` and ``record`` of each page as a WARC response record.

    Null addresses and pages are written as empty.  Pages without an id share one more archive per
    leading hash digits of their content.
    """
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    spare = -1 - F.pmod(F.xxhash64(url, html), F.lit(4096))
    records = pages.select(
        "page_id",
        F.coalesce(F.floor(F.col("page_id") / pages_per_archive), spare).alias("archive"),
        F.encode(F.concat(head, html, F.lit("\r\n\r\n")), "UTF-8").alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record"), "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive``, ``node`` (the offset) and ``digest`` of each record; a null record has the digest of nothing."""
    content = F.coalesce("record", F.lit(b""))
    return records.select("archive", F.col("offset").alias("node"), F.sha2(content, 256).alias("digest"))


def parent_level(level: DataFrame, span: int) -> DataFrame:
    """Hashes of ranges: ``span`` neighbouring numbers of a level share a node above it."""
    children = F.sort_array(F.collect_list(F.concat_ws(":", F.lpad(F.col("node").cast("string"), 20, "0"), "digest")))
    return level.groupBy("archive", F.floor(F.col("node") / span).alias("node")).agg(F.sha2(F.array_join(children, ","), 256).alias("digest"))


def damaged_records(original: DataFrame, replica: DataFrame, first_span: int = 65_536, span: int = 16) -> DataFrame:
    """``archive``, ``offset`` and ``problem`` of every record that two replicas do not share.

    A problem is ``changed``, ``missing`` from the replica or ``extra`` in it.  Equal replicas give
    no rows.  Other columns of the record tables are ignored.
    """
    trees = [[stored(record_hashes(side), "warc-records")] for side in (original, replica)]
    ends = [tree[0].agg(F.max("node")).first()[0] or 0 for tree in trees]
    size, reach = first_span, max(ends)
    while True:
        for tree in trees:
            tree.append(stored(parent_level(tree[-1], size if len(tree) == 1 else span), "warc-ranges"))
        reach //= first_span if len(trees[0]) == 2 else span
        if reach == 0:
            break
    suspect = None
    for depth in range(len(trees[0]) - 1, -1, -1):
        ours, theirs = (tree[depth] for tree in trees)
        if suspect is not None:
            below = first_span if depth == 0 else span
            ours, theirs = (
                side.withColumn("above", F.floor(F.col("node") / below)).join(suspect, ["archive", "above"], "left_semi") for side in (ours, theirs)
            )
        pairs = ours.select("archive", "node", F.col("digest").alias("ours")).join(
            theirs.select("archive", "node", F.col("digest").alias("theirs")), ["archive", "node"], "full"
        )
        differing = pairs.where(~F.col("ours").eqNullSafe(F.col("theirs")))
        suspect = differing.select("archive", F.col("node").alias("above"))
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return differing.select("archive", F.col("node").alias("offset"), problem.alias("problem"))
