"""Helpers for reading test data folders and comparing result rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicspark.schemas import TABLE_SCHEMAS
from civicspark.sources.tables import load, table_path


class DataFolder:
    """Exposes a folder's tables as Spark DataFrames, DuckDB views and Python objects."""

    def __init__(self, spark: SparkSession, path: Path | str):
        self.spark, self.path = spark, str(path)

    def location(self, table: str) -> str:
        return table_path(self.path, table)

    def frame(self, table: str) -> DataFrame:
        return load(self.spark, self.path, table)

    @cache
    def rows(self, table: str) -> list[SimpleNamespace]:
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(self.location(table)).to_pylist()
        ]
        for row in rows:
            if getattr(row, "geom", None):
                row.geom = [
                    [[(v["x"], v["y"]) for v in ring] for ring in polygon]
                    for polygon in row.geom
                ]
        return rows

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> list[tuple]:
        return to_tuples(query(self.spark, self.path))

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in TABLE_SCHEMAS:
                connection.read_parquet(self.location(table)).create_view(table)
            return pa.table(connection.sql(statement))

    def assert_matches_sql(
        self, query: Callable[[SparkSession, str], DataFrame], statement: str
    ) -> None:
        actual = query(self.spark, self.path)
        expected = self.sql(statement)
        assert actual.columns == expected.column_names
        assert_same_rows(actual, expected)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a table name in ``TABLE_SCHEMAS``."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _rows_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-6)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _rows_match(
            actual_row, expected_row
        ), f"first difference of {len(actual)} and {len(expected)} rows:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus: {actual[len(expected):][:3]}, missing: {expected[len(actual):][:3]}"
