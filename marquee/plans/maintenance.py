"""Store maintenance: compaction into keyed layouts, integrity audits, and JSON exports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from marquee import tables
from marquee.operators import audit
from marquee.operators.joins import spread, semi_join
from marquee.session import run_concurrently
from marquee.sources.store import Store

BASE_TABLES = (tables.MOVIES, tables.RATINGS, tables.MOVIE_TAGS, tables.ACCOUNTS)


class ExportMismatchError(RuntimeError):
    """Raised when an export does not match its source on read-back."""


def compact(store: Store, table: tables.Table) -> None:
    """Compact a table and its incremental writes into one sorted copy per layout."""
    with store.update() as update:
        update.rewrite(table, lambda df: df)


def read_rows_by_key(
    store: Store, table: tables.Table, keys: DataFrame, key: str
) -> DataFrame:
    """Read the rows whose ``key`` occurs in ``keys``, using the layout sorted by that key."""
    return semi_join(store.read(table, by=key), keys, key)


def audit_store(store: Store) -> DataFrame:
    """Persist the rows that fail an integrity check and return the failure count per check."""
    dfs_by_name = {table.name: store.read(table) for table in BASE_TABLES}
    inputs = [
        dfs_by_name[name] for name in ("ratings", "movie_tags", "movies", "accounts")
    ]
    with store.update() as update:
        update.replace(
            tables.AUDIT_FAILURES,
            audit.find_integrity_failures(*inputs, store.read(tables.MOVIE_NEIGHBORS)),
        )
    return audit.summarize_integrity_checks(
        store.read(tables.AUDIT_FAILURES), dfs_by_name
    )


def as_json_table(table: tables.Table) -> tables.Table:
    """Return the definition of the table's JSON Lines export, with the same declared schema."""
    return replace(table, name=f"{table.name}_json", key=(), layouts=(), format="json")


def export_documents(source: Store, target: Store) -> None:
    """Export the base tables as JSON, replacing the previous export only if the rows read back match the source."""
    source_dfs = {as_json_table(table): source.read(table) for table in BASE_TABLES}
    with target.update() as update:

        def export_table(table: tables.Table, df: DataFrame) -> None:
            update.replace(table, spread(df, *df.columns[:2]))
            if not audit.diff_tables(df, update.read(table)).isEmpty():
                raise ExportMismatchError(f"'{table.name}' differs from its source.")

        run_concurrently(
            source.spark,
            *(partial(export_table, table, df) for table, df in source_dfs.items()),
        )


def restore_documents(source: Store, target: Store) -> None:
    """Replace the base tables of ``target`` with the JSON export in ``source``."""
    with target.update() as update:
        for table in BASE_TABLES:
            update.replace(table, source.read(as_json_table(table)))
