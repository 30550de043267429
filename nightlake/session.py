"""Session settings the loads rely on, and the shared work folder.

The lake is defined in UTC: naive change times are read as UTC wall clock and the load date
is the UTC date of the load stamp, so every job pins the session time zone to UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

LAKE_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results or plans of the loads.

    * UTC session time zone (casts of naive timestamps, load dates, key stamps).
    * ANSI mode, so that a value that does not cast fails the batch.
    * Adaptive execution with skew-join splitting: one user may own a large share of a
      load's rows, and the key join must split that partition instead of stalling on it.
    * Joins may use a layout by some of their keys: a load's rows are laid out by day once, for
      both the key join and the write.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", LAKE_TIME_ZONE)
    conf.set("spark.sql.ansi.enabled", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs: the session's checkpoint directory.

    Jobs that need somewhere to write intermediate tables use this folder, never a
    machine-local temporary directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = current if current else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/nightlake/{label}-{uuid.uuid4().hex[:12]}"
