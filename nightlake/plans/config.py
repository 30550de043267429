"""Ingest configuration: which tables a database loads, how, and on which change column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nightlake.sinks.lake import lake_table_name


@dataclass(frozen=True)
class TableSpec:
    """One configured source table."""

    db_name: str
    source_schema: str
    dataset: str
    table_name: str
    encryption: bool
    date_col: str
    enabled: bool = True
    exclude: tuple[str, tuple] | None = None  # (key column, known-bad values)

    @property
    def lake_name(self) -> str:
        return lake_table_name(self.db_name, self.source_schema, self.table_name)


def flag_is_true(value) -> bool:
    """Encryption flags arrive as text ('true', 'True') or booleans."""
    if isinstance(value, bool):
        return value
    return value is not None and str(value).strip().lower() == "true"


def is_enabled(status) -> bool:
    """'off' (or boolean False) disables a table; 'on', True or NULL enable it."""
    if isinstance(status, bool):
        return status
    return status is None or str(status).strip().lower() != "off"


def _exclusion(entry: Mapping, table: str, defaults: Mapping[str, tuple[str, Sequence]] | None) -> tuple[str, tuple] | None:
    """Key column and known-bad values of a table: its own configuration first, then the defaults."""
    if entry.get("exclude_column"):
        return entry["exclude_column"], tuple(entry.get("exclude_values") or ())
    column, values = (defaults or {}).get(table, (None, ()))
    return (column, tuple(values)) if column else None


def table_specs(
    config: DataFrame,
    db_name: str | None = None,
    exclusions: Mapping[str, tuple[str, Sequence]] | None = None,
    include_disabled: bool = False,
) -> list[TableSpec]:
    """Table specs from the ingest config table (one small row per configured table).

    A row may name a table's known-bad ids in ``exclude_column`` and ``exclude_values`` (a list).
    ``exclusions`` hold those of tables whose row names none.
    """
    rows = config.distinct().collect()
    specs = []
    for r in sorted(rows, key=lambda r: (r["db_name"], r["table_name"])):
        if db_name is not None and r["db_name"] != db_name:
            continue
        spec = TableSpec(
            db_name=r["db_name"],
            source_schema=r["source_schema"],
            dataset=r["dataset"],
            table_name=r["table_name"],
            encryption=flag_is_true(r["encryption"]),
            date_col=r["date_col"],
            enabled=is_enabled(r["status"]),
            exclude=_exclusion(r.asDict(), r["table_name"], exclusions),
        )
        if spec.enabled or include_disabled:
            specs.append(spec)
    return specs


def specs_from_yaml(text: str, exclusions: Mapping[str, tuple[str, Sequence]] | None = None) -> list[TableSpec]:
    """Table specs from a YAML ingest config of one database.

    Database level: ``database``, ``schema``, ``dataset`` (other keys such as ``type`` or
    ``schedule`` are accepted and unused).  Each entry of ``tables``: ``name``,
    ``encryption`` (boolean or text), ``date_col``, and optionally ``status`` ('on'/'off' or
    a YAML boolean), ``schema`` overriding the database's source schema, and known-bad ids in
    ``exclude_column`` and ``exclude_values``.  Disabled tables are left out.
    """
    import yaml

    doc = yaml.safe_load(text) or {}
    specs = []
    for entry in doc.get("tables") or []:
        name = entry["name"]
        spec = TableSpec(
            db_name=doc["database"],
            source_schema=entry.get("schema") or doc["schema"],
            dataset=doc.get("dataset", ""),
            table_name=name,
            encryption=flag_is_true(entry.get("encryption", False)),
            date_col=entry.get("date_col") or doc.get("date_col"),
            enabled=is_enabled(entry.get("status")),
            exclude=_exclusion(entry, name, exclusions),
        )
        if spec.enabled:
            specs.append(spec)
    return specs
