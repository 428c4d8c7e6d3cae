"""Batch ingestion of gateway requests."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.records import Routes, route_records, validate_records
from gridloom.operators.requests import ENGINE_KEY, ENGINE_ROUTES
from gridloom.sources.tables import read_files


def route_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    routes: Routes = ENGINE_ROUTES,
    route_key: str = ENGINE_KEY,
) -> DataFrame:
    """Validate raw requests, apply defaults, and write them to ``routed`` by route, with rejects stored separately."""
    validated_df = validate_records(
        read_files(spark, requests, "requests"), "payload", route_key, routes
    )
    return route_records(validated_df, f"{output}/routed")
