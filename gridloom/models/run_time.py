"""Prediction of a run's compute time before it starts.

For each engine, log time per generation is regressed on a linear spline of log side length and on the worker count.
This models engines whose run time is dominated by fixed overhead on small boards and by board area on large ones.
"""

from datetime import datetime

from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import timestamp_ntz_literal
from gridloom.models.store import load_model, train_and_save
from gridloom.operators.runs import with_compute_time
from gridloom.sources.scratch import materialize
from gridloom.sources.stored import overwrite_table
from gridloom.sources.tables import read_files

SIDE_KNOTS = (1, 16, 32, 64, 128, 256)
L2_REG_PARAM = 1e-4
# Clamp the log prediction so that the predicted time stays positive and finite for extreme inputs.
MAX_LOG_US = 600


def train_run_time_model(
    spark: SparkSession, runs: str, marks: str, output: str, cutoff: datetime
) -> DataFrame:
    """Train on the runs submitted before ``cutoff`` and return ``(run_id, predicted_us, comp_us)`` for the later ones.

    Writes the model, the ``predictions`` table, and an ``evaluation`` table with the mean absolute log error.
    """
    dataset = with_compute_time(
        read_files(spark, runs, "runs"), read_files(spark, marks, "run_marks")
    )
    dataset = materialize(dataset.drop("node", "build"), "timed-runs")
    before_cutoff = F.col("submitted_at") < timestamp_ntz_literal(cutoff)
    train_df = dataset.filter(before_cutoff & (F.col("comp_us") > 0))
    test_df = dataset.filter(~before_cutoff)
    if train_df.isEmpty():
        scored = test_df.withColumn("predicted_us", F.lit(None).cast("double"))
    else:
        stages = [
            StringIndexer(
                inputCol="engine_label", outputCol="engine_index", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="engine_index", outputCol="engines"),
            Interaction(inputCols=["engines", "workload"], outputCol="features"),
            LinearRegression(regParam=L2_REG_PARAM),
        ]
        examples = _with_workload_features(train_df).withColumn(
            "label", F.expr("ln(comp_us / generations)")
        )
        train_and_save(stages, examples, output)
        scored = predict_run_times(test_df, output)

    predictions = overwrite_table(
        scored.select("run_id", "predicted_us", "comp_us"), f"{output}/predictions"
    )
    error = F.expr("avg(abs(ln(predicted_us / comp_us))) AS mean_abs_log_error")
    overwrite_table(
        predictions.filter("comp_us > 0").agg(F.count("*").alias("n_runs"), error),
        f"{output}/evaluation",
    )
    return predictions


def predict_run_times(runs: DataFrame, output: str) -> DataFrame:
    """Add ``predicted_us`` using the model saved under ``output``. Side, generations and workers must be positive."""
    scored = load_model(runs.sparkSession, output).transform(
        _with_workload_features(runs)
    )
    log_us = F.least(F.greatest("prediction", F.lit(-MAX_LOG_US)), F.lit(MAX_LOG_US))
    return scored.select(
        *runs.columns, (F.exp(log_us) * F.col("generations")).alias("predicted_us")
    )


def _with_workload_features(runs: DataFrame) -> DataFrame:
    spline = [
        F.lit(1.0),
        *(F.greatest(F.log2(F.col("side") / knot), F.lit(0.0)) for knot in SIDE_KNOTS),
    ]
    terms = [*spline, *(term * F.log2("workers") for term in spline)]
    columns = {f"term_{k}": term for k, term in enumerate(terms)}
    # Prefix the label because Spark ML derives feature names from labels and rejects empty names.
    runs = runs.withColumns(
        {**columns, "engine_label": F.concat(F.lit("engine "), "engine")}
    )
    return VectorAssembler(inputCols=list(columns), outputCol="workload").transform(
        runs
    )
