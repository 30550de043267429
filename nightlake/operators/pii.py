"""Column-level encryption of personal data under per-load keys kept in a key table.

Every entity (the value of a table's key column) gets a fresh random 256-bit key in every
load; its key id is the key value's text followed by the load stamp.  Keys are written to
the key table before any ciphertext, then read back and joined to the batch once, and all
personal-data columns are encrypted in one projection.

Scale notes: the batch side of the key join may hold one entity with a third of all rows.
The key side has one row per entity and load and its size is known from the key write, so
it is broadcast only below a checked row bound; above it the join is a sort-merge join
whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlake.functions import crypto
from nightlake.operators.conform import LOAD_STAMP, LakeColumn

KEY_ID = "key_id"
KEYSET = "keyset"
FORMER = "former"
#: The key value of a key id: all of it but the load stamp, which has a fixed width.
KEY_VALUE = f"left({KEY_ID}, length({KEY_ID}) - {len('yyyy-MM-dd HH:mm:ss.SSSSSS')})"
# Rows of keys we are willing to broadcast: 500k keys of ~100 bytes is ~50 MB per executor.
BROADCAST_KEY_ROWS = 500_000


@dataclass(frozen=True)
class PiiPlan:
    """Which columns a table encrypts, under which key column and associated data."""

    key_column: str
    columns: tuple[tuple[str, str], ...]  # (personal-data column, associated-data column)
    plain_types: dict

    @property
    def helper_columns(self) -> list[str]:
        names = [self.key_column] + [aad for _, aad in self.columns]
        return list(dict.fromkeys(names))


def pii_plan(columns: Sequence[LakeColumn]) -> PiiPlan | None:
    """The encryption plan of a table from its resolved lake columns (None without personal data).

    The key column is the key cell of the first personal-data row; the key cells of later
    rows are ignored.  Each personal-data column names its own associated-data column.
    """
    pii = [c for c in columns if c.pii]
    if not pii:
        return None
    key_column = pii[0].encrypted_key
    if not key_column:
        raise ValueError(f"{pii[0].table_name}: the first personal-data column names no key column")
    pairs = []
    for c in pii:
        if not c.supported_key:
            raise ValueError(f"{c.table_name}.{c.column_name}: no associated-data column")
        pairs.append((c.column_name, c.supported_key))
    return PiiPlan(key_column, tuple(pairs), {c.column_name: c.plain_type for c in pii})


def with_key_id(batch: DataFrame, key_column: str, stamp_col: str = LOAD_STAMP) -> DataFrame:
    return batch.withColumn(KEY_ID, crypto.key_id(F.col(key_column), F.col(stamp_col)))


def new_keys(
    batch: DataFrame,
    key_column: str,
    existing: DataFrame | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """One fresh key per distinct non-NULL key id of the batch that the key table lacks.

    ``extra`` names batch columns that are constant per key id (e.g. the batch id) and are
    kept.  The distinct is a hash aggregate with a map-side partial step, so a hot entity
    collapses to one row per task before the shuffle.
    """
    ids = (
        with_key_id(batch.select(key_column, LOAD_STAMP, *extra), key_column)
        .where(F.col(KEY_ID).isNotNull())
        .groupBy(KEY_ID, *extra)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    if existing is not None:
        ids = ids.join(existing.select(KEY_ID), KEY_ID, "left_anti")
    return ids.select(KEY_ID, crypto.random_keyset().alias(KEYSET), "rows", *extra)


def key_lookup(
    batch: DataFrame,
    keys: DataFrame,
    key_column: str,
    known_key_rows: int | None = None,
    hot: DataFrame | None = None,
    near: Sequence[str] = (),
) -> DataFrame:
    """Attach to every batch row the stored key of its key value and load time.

    A left join on the key id: one output row per batch row, never more (key ids are unique
    in the key table); NULL key value or a missing key row gives a NULL keyset.

    The keys are broadcast when their count is known and under the bound.  Otherwise the ``hot``
    ones (used by a large share of the batch, a bounded table) are, and only rows that still lack a
    key take part in the shuffled join by their key id.  All other rows, those without a key value
    included, are dealt out by their content, so no task receives them all.  When batch and keys are
    already partitioned alike by some columns, name them in ``near``: rows then stay where they are.
    """
    stored = keys.select(KEY_ID, *near, *[c for c in (KEYSET, FORMER) if c in keys.columns])
    keyed = with_key_id(batch, key_column)
    if known_key_rows is not None and known_key_rows <= BROADCAST_KEY_ROWS:
        return keyed.join(F.broadcast(stored), KEY_ID, "left")
    held = [c for c in stored.columns if c != KEY_ID and c not in near]
    open_id = F.col(KEY_ID)
    if hot is not None:
        early = hot.select(KEY_ID, F.struct(*held).alias("_hot"))
        keyed = keyed.join(F.broadcast(early), KEY_ID, "left")
        open_id = F.when(F.col("_hot").isNull(), open_id)
    nobody = F.concat(F.lit("?"), F.xxhash64(*batch.columns).cast("string"))
    found = keyed.withColumn("_wanted", open_id if near else F.coalesce(open_id, nobody)).join(
        stored.withColumnRenamed(KEY_ID, "_wanted"), [*near, "_wanted"], "left"
    )
    pick = lambda c: F.coalesce(F.col(f"_hot.{c}"), F.col(c)).alias(c) if hot is not None else F.col(c)
    return found.select(KEY_ID, *batch.columns, *map(pick, held))


# A key counts as hot when it holds at least this many batch rows, or at least the share of
# rows that keeps the number of hot keys within the broadcast bound.
HOT_KEY_MIN_ROWS = 100_000


def hot_keys(keys: DataFrame) -> DataFrame:
    """Keys that hold a large share of their batches' rows (fewer than the broadcast bound)."""
    total = keys.agg(F.sum("rows").alias("t")).first()["t"] or 0
    threshold = max(HOT_KEY_MIN_ROWS, total // BROADCAST_KEY_ROWS + 1)
    return keys.where(F.col("rows") >= threshold)


def lost_value_flag(plan: PiiPlan) -> Column:
    """True for a row where some non-NULL personal value is lost to a NULL key or associated data."""
    lost = F.lit(False)
    key_null = F.col(plan.key_column).isNull()
    for col, aad in plan.columns:
        lost = lost | (F.col(col).isNotNull() & (key_null | F.col(aad).isNull()))
    return lost


def encrypt_pii(keyed_batch: DataFrame, plan: PiiPlan) -> DataFrame:
    """Replace each personal-data column by its ciphertext, all in one projection.

    Input is the output of :func:`key_lookup`; key id and keyset are dropped.  Value and
    associated data are both read from the plaintext row.
    """
    enc = {
        col: crypto.encrypt(F.col(col), F.col(KEYSET), F.col(aad)).alias(col)
        for col, aad in plan.columns
    }
    out = [enc.get(c, F.col(c)) for c in keyed_batch.columns if c not in (KEY_ID, KEYSET, FORMER)]
    return keyed_batch.select(*out)


def decrypt_pii(
    lake: DataFrame,
    keys: DataFrame,
    plan: PiiPlan,
    strict: bool = False,
    known_key_rows: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inverse of :func:`encrypt_pii` on lake rows: decrypt and cast back to the plain types.

    The key of a row is found from its key value and its own ``row_loaded_ts``, so a lake of
    many loads decrypts in one join.  A missing key row, NULL key or NULL associated data
    gives NULL.  Strict mode raises when a ciphertext fails to authenticate (wrong key or
    changed associated data); lenient mode gives NULL.
    """
    keyed = key_lookup(lake, keys, plan.key_column, known_key_rows, hot)
    former = F.col(FORMER) if FORMER in keyed.columns else None
    dec = {
        col: crypto.decrypt(F.col(col), F.col(KEYSET), F.col(aad), strict, former)
        .cast(plan.plain_types[col])
        .alias(col)
        for col, aad in plan.columns
    }
    out = [dec.get(c, F.col(c)) for c in keyed.columns if c not in (KEY_ID, KEYSET, FORMER)]
    return keyed.select(*out)
