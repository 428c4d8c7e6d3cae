"""Schemas and readers for the input tables. Timestamps are timezone-naive and represent UTC."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.folders import Folder

SCHEMAS = {
    "boards": "board_id long, side long, kind string, created_at timestamp_ntz",
    "board_cells": "board_id long, i long, j long, w long",
    "expected_cells": "board_id long, i long, j long",
    "board_rows": "board_id long, i long, vals array<long>",
    "board_windows": "window_id long, board_id long, i_min long, i_max long, j_min long, j_max long, caption string",
    "cell_edits": "edit_id long, board_id long, i long, j long, op string, w long, edited_at timestamp_ntz",
    "shape_cells": "shape string, di long, dj long",
    "grid_points": (
        "point_id long, grid string, x double, y double, w long, observed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "requests": (
        "record_id long, gateway string, client string, received_at timestamp_ntz, closed_at timestamp_ntz, "
        "payload string"
    ),
    "replies": "reply_id long, record_id long, sent_at timestamp_ntz, body string",
    "runs": (
        "run_id long, engine string, node string, build string, side long, generations long, workers long, "
        "submitted_at timestamp_ntz"
    ),
    "run_marks": "run_id long, seq long, mark string, ts timestamp_ntz",
    "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string",
    "lineitem": "l_extendedprice double, l_returnflag string, l_shipdate timestamp_ntz",
}

FILES_PER_BATCH = 1000


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the declared schema of ``table``."""
    return _select_schema_columns(
        spark.read.schema(SCHEMAS[table]).parquet(path), table
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_files(spark, table_path(data_dir, table), table)


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    parent_dir, name = posixpath.split(path)
    if name and Folder(spark, parent_dir or ".").has_file(name):
        # The file source accepts only a directory or a glob, so convert a single file's path to a glob.
        path = posixpath.join(parent_dir, f"{name[:-1]}[{name[-1]}]")
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _select_schema_columns(reader.parquet(path), table)


def _select_schema_columns(df: DataFrame, table: str) -> DataFrame:
    """Drop columns added by partition discovery, since they could differ between otherwise duplicate rows."""
    return df.select(*(column.split()[0] for column in SCHEMAS[table].split(",")))
