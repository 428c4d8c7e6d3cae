"""Queries that train models on the first three weeks of March 2025 and score later data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridloom.models import failures, run_time, textures
from gridloom.plans.inputs import paths
from gridloom.sources.scratch import create_scratch_dir

CUTOFF = datetime(2025, 3, 22)


def run_time_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the compute time of each run after the training cutoff."""
    output_dir = create_scratch_dir(spark, "run-time-model")
    return run_time.train_run_time_model(
        spark, *paths(sf_dir, "runs", "run_marks"), output_dir, CUTOFF
    ).drop("comp_us")


def request_failure_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability of engine failure for each request after the training cutoff."""
    output_dir = create_scratch_dir(spark, "failure-model")
    return failures.train_failure_model(
        spark, *paths(sf_dir, "requests", "replies"), output_dir, CUTOFF
    ).drop("failed")


def board_kind_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the texture label of each board after the training cutoff."""
    output_dir = create_scratch_dir(spark, "kind-model")
    return textures.train_kind_model(
        spark, *paths(sf_dir, "boards", "board_cells"), output_dir, CUTOFF
    ).drop("kind")


def board_texture_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all boards into five clusters by neighbourhood density."""
    return textures.cluster_textures(
        spark,
        *paths(sf_dir, "board_cells"),
        create_scratch_dir(spark, "texture-clusters")
    )
