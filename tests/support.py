"""Helpers for building small test tables and comparing results."""

import math
import os
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from marquee.tables import Table

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def create_arrow_table(schema: Table | str, rows: list[tuple]) -> pa.Table:
    columns = [
        column.split() for column in getattr(schema, "schema", schema).split(", ")
    ]
    arrays = [
        pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (_, dtype) in enumerate(columns)
    ]
    return pa.table(arrays, names=[name for name, _ in columns])


def create_df(spark: SparkSession, schema: Table | str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, tables: dict[Table, list[tuple]]) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), folder / f"{table.name}.parquet"
        )
    return str(folder)


def make_request(
    request_id,
    ts_ms,
    route,
    username=None,
    uid=None,
    mid=None,
    score=None,
    num=None,
    arg=None,
) -> tuple:
    return request_id, ts_ms, route, username, uid, mid, score, num, arg


def write_stream_file(source_dir: Path, table: Table, rows: list[tuple]) -> None:
    """Add a file to a streaming source directory. Set its mtime, since streams read files in mtime order."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    path = source_dir / f"{file_index}.parquet"
    pq.write_table(create_arrow_table(table, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, independent of Spark's output order."""
    return _to_sorted_rows(df.toArrow())


def query_arrow_table(folder: str, sql: str) -> pa.Table:
    return _connect_duckdb(folder).sql(sql).to_arrow_table()


def query_sorted_rows(folder: str, sql: str) -> list[tuple]:
    return _to_sorted_rows(query_arrow_table(folder, sql))


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles to about nine digits."""
    _assert_close_rows(collect_sorted_rows(df), sorted(expected, key=_row_sort_key))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = query_arrow_table(folder, sql)
    assert actual.column_names == expected.column_names
    assert duckdb.from_arrow(actual).types == duckdb.from_arrow(expected).types
    _assert_close_rows(_to_sorted_rows(actual), _to_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], repr(row)


def _assert_close_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=2e-9, abs_tol=2e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
