"""Engine failure prediction for requests, using logistic regression on payload features only."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.times import timestamp_ntz_literal
from gridloom.models.store import load_model, train_and_save
from gridloom.operators.records import validate_records
from gridloom.operators.replies import reply_outcome, with_parsed_body
from gridloom.operators.requests import ENGINE_KEY, ENGINE_ROUTES
from gridloom.sources.scratch import materialize
from gridloom.sources.stored import overwrite_table
from gridloom.sources.tables import read_files

# Spline knots for the board's side length. Each yields a ramp feature that rises from the knot to twice its value.
SIDE_KNOTS = (16, 32, 64, 128, 256, 512, 1024)
L2_REG_PARAM = 1e-3
N_SCORE_BINS = 100_000


def train_failure_model(
    spark: SparkSession, requests: str, replies: str, output: str, cutoff: datetime
) -> DataFrame:
    """Train on the answered requests before ``cutoff`` and return ``(record_id, p_fail, failed)`` for all later ones.

    Writes the model, the ``predictions`` table, and an ``evaluation`` table with the ROC AUC.
    """
    labels = (
        with_parsed_body(read_files(spark, replies, "replies"))
        .groupBy("record_id")
        .agg(F.bool_or(reply_outcome() == "error").alias("failed"))
    )
    dataset = request_features(read_files(spark, requests, "requests")).join(
        labels, "record_id", "left"
    )
    dataset = materialize(dataset, "request-features")
    before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
    train_df = dataset.filter(before_cutoff & F.col("failed").isNotNull())
    test_df = dataset.filter(~before_cutoff)
    if train_df.isEmpty():
        scored = test_df.withColumn("p_fail", F.lit(None).cast("double"))
    else:
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        label = F.col("failed").cast("double").alias("label", metadata=label_metadata)
        examples = train_df.select(array_to_vector("traits").alias("features"), label)
        train_and_save(
            [LogisticRegression(regParam=L2_REG_PARAM, family="binomial", tol=1e-4)],
            examples,
            output,
        )
        scored = score_requests(test_df, output)

    predictions = overwrite_table(
        scored.select("record_id", "p_fail", "failed"), f"{output}/predictions"
    )
    overwrite_table(compute_auc(predictions), f"{output}/evaluation")
    return predictions


def request_features(requests: DataFrame) -> DataFrame:
    """Build feature rows ``(record_id, received_at, traits)`` for the distinct requests that specify an engine."""
    validated = validate_records(requests, "payload", ENGINE_KEY, ENGINE_ROUTES).filter(
        "route IS NOT NULL"
    )
    side, generations = (F.greatest(name, F.lit(1)) for name in ("tamanho", "geracoes"))
    ramps = [
        F.least(F.greatest(F.log2(side / knot), F.lit(0.0)), F.lit(1.0))
        for knot in SIDE_KNOTS
    ]
    engine_flags = [
        (F.col("route") == engine).cast("double") for engine in ENGINE_ROUTES
    ]
    has_bad_field = (F.col("status") == "bad_field").cast("double")
    features = F.array(
        has_bad_field,
        F.log2(generations),
        *engine_flags,
        *ramps,
        *(flag * sum(ramps) for flag in engine_flags),
    )
    deduplicated = validated.select(
        "record_id", "received_at", "route", "status", "tamanho", "geracoes"
    ).distinct()
    return deduplicated.select("record_id", "received_at", features.alias("traits"))


def score_requests(features: DataFrame, output: str) -> DataFrame:
    """Add ``p_fail`` to the result of :func:`request_features`, using the model saved under ``output``."""
    model = load_model(features.sparkSession, output)
    scored = model.transform(features.withColumn("features", array_to_vector("traits")))
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("p_fail")
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute ``(n_failed, n_others, auc)`` over the labelled requests from a fine-grained score histogram."""
    histogram = (
        predictions.filter("failed IS NOT NULL AND p_fail IS NOT NULL")
        .groupBy(F.floor(F.col("p_fail") * N_SCORE_BINS).alias("step"))
        .agg(
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed")).alias("others"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy(F.lit(0)).orderBy("step"))
        - F.col("others") / 2
    )
    return histogram.withColumn("beaten", negatives_below).agg(
        F.sum("failures").alias("n_failed"),
        F.sum("others").alias("n_others"),
        F.expr(
            "try_divide(try_divide(sum(failures * beaten), sum(failures)), sum(others)) AS auc"
        ),
    )
