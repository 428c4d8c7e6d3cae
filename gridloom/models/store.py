"""Versioned model store. Each training run writes to a new directory, so earlier models are never overwritten."""

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.folders import Folder


def train_and_save(stages: list, train_df: DataFrame, output: str) -> None:
    """Fit a Spark ML pipeline and publish it as the current model version under ``output``."""
    pointer_dir = Folder(train_df.sparkSession, f"{output}/models/_current")
    version = f"{len(_list_published_versions(pointer_dir)) + 1:06d}"
    model_dir = f"v{version}-{uuid4().hex[:8]}"
    Pipeline(stages=stages).fit(train_df).save(f"{output}/models/{model_dir}")
    pointer_dir.publish_text(version, model_dir)


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest fully saved model version under ``output``."""
    pointer_dir = Folder(spark, f"{output}/models/_current")
    versions = _list_published_versions(pointer_dir)
    if not versions:
        raise FileNotFoundError(f"no model has been saved under {output}")
    return PipelineModel.load(f"{output}/models/{pointer_dir.read_text(versions[-1])}")


def _list_published_versions(pointer_dir: Folder) -> list[str]:
    return [name for name in pointer_dir.names() if name.isdigit()]
