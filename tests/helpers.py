"""Test helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyfleet.queries.snapshot import SNAPSHOT_TIME
from tallyfleet.queries.statements import load_statement
from tallyfleet.schemas import Table
from tallyfleet.sources.warehouse import Warehouse

NOW = SNAPSHOT_TIME

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the snapshot time offset by `seconds`."""
    return NOW + timedelta(seconds=seconds)


def create_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the schema of `table`. Missing fields default to null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def overwrite_table(
    warehouse: Warehouse, table: Table, rows: Iterable[dict]
) -> DataFrame:
    """Overwrite a warehouse table with `rows` and return it as a DataFrame."""
    with warehouse.transaction() as transaction:
        transaction.replace(table, create_dataframe(warehouse.spark, table, rows))
    return warehouse.read(table)


def read_report_rows(folder: Path, name: str) -> list[dict]:
    """Read the rows of all JSON reports called `name`, searching `folder` recursively."""
    files = folder.glob(f"**/{name}/*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def write_table(folder: Path, table: Table, rows: Iterable[dict]) -> None:
    pq.write_table(create_arrow_table(table, rows), folder / f"{table.name}.parquet")


def read_stored_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each row's unique key to its column value, or to a tuple for multiple columns."""
    rows = rows_of(df)
    values_by_key = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_named_query(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return run_sql(data_dir, load_statement(name))


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order, with a 1e-9 tolerance for floats."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        approx_matches = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if isinstance(value, float)
            and expected_row.get(name) is not None
            and math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9)
        }
        assert actual_row | approx_matches == expected_row
    assert len(actual) == len(expected)


def _sort_key(value) -> str:
    if isinstance(value, dict):
        non_float_fields = sorted(
            name for name in value if not isinstance(value[name], float)
        )
        return repr([_sort_key(value[name]) for name in non_float_fields])
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
