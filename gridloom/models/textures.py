"""Board classification and clustering based on cell neighbourhood features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.coordinates import BLOCK_OFFSETS
from gridloom.functions.times import timestamp_ntz_literal
from gridloom.jobs.steps import run_concurrently
from gridloom.models.store import load_model, train_and_save
from gridloom.operators.boards import BOARD_KEYS
from gridloom.operators.patterns import neighbor_count_profiles, position_codes
from gridloom.sources.scratch import materialize
from gridloom.sources.stored import overwrite_table
from gridloom.sources.tables import read_files

DIRECTIONS = ((0, 1), (1, 0), (1, 1), (1, -1))
L2_REG_PARAM = 1e-3
MAX_ITERATIONS = 40
CLUSTERING_SEEDS = (1, 2, 3)


def train_kind_model(
    spark: SparkSession, boards: str, cells: str, output: str, cutoff: datetime
) -> DataFrame:
    """Train on the boards created before ``cutoff`` and return ``(board_id, kind, predicted_kind)`` for the later ones.

    Writes the model, the ``predictions`` table, and an ``evaluation`` table with the confusion matrix counts.
    """
    labels = read_files(spark, boards, "boards").select(
        "board_id", "kind", "created_at"
    )
    dataset = materialize(
        labels.join(
            texture_features(read_files(spark, cells, "board_cells")), "board_id"
        ),
        "textures",
    )
    before_cutoff = F.col("created_at") < timestamp_ntz_literal(cutoff)
    train_df = dataset.filter(before_cutoff & F.col("kind").isNotNull())
    test_df = dataset.filter(~before_cutoff)
    if train_df.isEmpty():
        scored = test_df.withColumn("predicted_kind", F.lit(None).cast("string"))
    else:
        stages = [
            StringIndexer(inputCol="given", outputCol="label"),
            LogisticRegression(
                family="multinomial", regParam=L2_REG_PARAM, maxIter=MAX_ITERATIONS
            ),
        ]
        examples = train_df.select(
            F.col("kind").alias("given"), array_to_vector("traits").alias("features")
        )
        train_and_save(stages, examples, output)
        scored = predict_board_kinds(test_df, output)

    predictions = overwrite_table(
        scored.select("board_id", "kind", "predicted_kind"), f"{output}/predictions"
    )
    overwrite_table(
        predictions.groupBy("kind", "predicted_kind").agg(
            F.count("*").alias("n_boards")
        ),
        f"{output}/evaluation",
    )
    return predictions


def texture_features(mask: DataFrame) -> DataFrame:
    """Build ``(board_id, traits)``: neighbour count distribution, directional adjacency rates and log cell count."""

    def has_cell(di: int, dj: int) -> Column:
        return F.getbit("code", F.lit(BLOCK_OFFSETS.index((di, dj))))

    neighbor_profile = F.array(
        *(F.avg((F.bit_count("code") == n + 1).cast("int")) for n in range(9))
    )
    pair_rates = F.sort_array(
        F.array(*(F.avg(has_cell(di, dj)) for di, dj in DIRECTIONS))
    )
    triple_rates = F.sort_array(
        F.array(
            *(F.avg(has_cell(di, dj) * has_cell(-di, -dj)) for di, dj in DIRECTIONS)
        )
    )
    features = F.concat(
        neighbor_profile, pair_rates, triple_rates, F.array(F.log(F.count("*")))
    )
    return (
        position_codes(mask, BOARD_KEYS, cells_only=True)
        .groupBy("board_id")
        .agg(features.alias("traits"))
    )


def predict_board_kinds(features: DataFrame, output: str) -> DataFrame:
    """Add ``predicted_kind`` to the result of :func:`texture_features`, using the model saved under ``output``."""
    indexer, classifier = load_model(features.sparkSession, output).stages
    scored = classifier.transform(
        features.withColumn("features", array_to_vector("traits"))
    )
    decoded = IndexToString(
        inputCol="prediction", outputCol="predicted_kind", labels=indexer.labels
    ).transform(scored)
    return decoded.select(*features.columns, "predicted_kind")


def cluster_textures(
    spark: SparkSession, cells: str, output: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster boards by neighbour count profile with k-means and return ``(board_id, n_cells, cluster_id)``.

    Keeps the lowest-cost model across several seeds. Writes each cluster's size and mean profile to ``clusters``.
    """
    profiles = materialize(
        neighbor_count_profiles(read_files(spark, cells, "board_cells"), BOARD_KEYS),
        "profiles",
    )
    examples = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        clustered = profiles.withColumn("prediction", F.lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        estimators = [
            KMeans(k=n_clusters, seed=seed, solver="row") for seed in CLUSTERING_SEEDS
        ]
        models = run_concurrently(
            spark,
            *(lambda kmeans=kmeans: kmeans.fit(examples) for kmeans in estimators),
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            examples
        )
    clustered = clustered.withColumn("cluster_id", F.col("prediction").cast("long"))
    mean_profile = F.array(*(F.avg(F.col("profile")[n]) for n in range(9))).alias(
        "mean_profile"
    )
    overwrite_table(
        clustered.groupBy("cluster_id").agg(
            F.count("*").alias("n_boards"), mean_profile
        ),
        f"{output}/clusters",
    )
    return clustered.select("board_id", "n_cells", "cluster_id")
