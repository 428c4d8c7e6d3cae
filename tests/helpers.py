"""Helpers for building test inputs and comparing results."""

import math
import os
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.sources.stored import StoredTable
from gridloom.sources.tables import SCHEMAS, table_path

# Daylight saving time starts in the session time zone two hours after this timestamp.
START = datetime(2025, 3, 9)


def at(seconds):
    return None if seconds is None else START + timedelta(seconds=seconds)


def arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def create_mask_df(spark, grids):
    """Create a mask DataFrame with a ``grid`` column from a mapping of grid names to sets of positions."""
    return create_df(
        spark,
        "grid string, i long, j long",
        [(name, *cell) for name in grids for cell in grids[name]],
    )


def append_parquet_file(data_dir, table, rows):
    """Append one Parquet file to a table in ``data_dir`` and return the table's path."""
    path = Path(table_path(str(data_dir), table))
    path.mkdir(parents=True, exist_ok=True)
    # Readers skip hidden files, so write to one and rename it to keep running streams from reading a partial file.
    name = f"{uuid4().hex}.parquet"
    pq.write_table(arrow_table(table, rows), path / f".{name}")
    (path / f".{name}").rename(path / name)
    return str(path)


@cache
def _get_connection(data_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(data_dir, sql):
    return _get_connection(str(data_dir)).cursor().execute(sql).fetchall()


def sorted_rows(result):
    """Return the rows of a DataFrame or any iterable of rows as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))

    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    for row, expected_row in zip(actual, expected):
        assert row == expected_row or (
            len(row) == len(expected_row) and all(map(values_match, row, expected_row))
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    cursor = _get_connection(str(data_dir)).cursor().execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    assert_rows(result, cursor.fetchall())


def stored(spark, path):
    return StoredTable(spark, str(path)).read()


@contextmanager
def stop_before_writing(table):
    """Inject a failure when the enclosed job writes the named versioned table, and assert that it is raised."""
    original_publish = StoredTable._publish

    def publish_or_fail(self, *args):
        if self.path.endswith(f"/{table}"):
            raise RuntimeError("stopped for the test")
        return original_publish(self, *args)

    with patch.object(StoredTable, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def opened_partitions():
    """Record the names of the versioned table partitions that the enclosed code scans."""
    partitions = set()
    original_scan = StoredTable._scan

    def record_scan(self, manifest, folders):
        partitions.update(
            folder.partition("/")[2] for folder in folders if "/" in folder
        )
        return original_scan(self, manifest, folders)

    with patch.object(StoredTable, "_scan", record_scan):
        yield partitions


def group_by_first_column(rows):
    """Group rows by their first column, mapping each key to a list of tuples of the remaining columns."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def get_executed_plan(result):
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
