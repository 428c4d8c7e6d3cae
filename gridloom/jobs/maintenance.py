"""Inspection and maintenance jobs for versioned tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.stored import StoredTable


def show_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current snapshot of a versioned table."""
    return StoredTable(spark, table).read()


def compact_table(spark: SparkSession, table: str) -> list[str]:
    """Compact a versioned table's upserts into one directory and list the stale directories."""
    versioned_table = StoredTable(spark, table)
    versioned_table.compact()
    return versioned_table.stale_folders()
