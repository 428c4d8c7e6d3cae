"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the other tables. The
four filter stages preserve all input columns, regardless of their names. In every stage, null text is treated as empty,
text is never truncated, and empty input produces empty output. The two deduplication stages keep one copy of a
duplicate row; the other stages treat all copies identically.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridloom.llm.decontamination import drop_contaminated
from gridloom.llm.exact_dedup import drop_exact_duplicates
from gridloom.llm.queries import train_corpus_toxicity_model, encode_documents
from gridloom.llm.simhash import SimHashSettings, drop_near_duplicates
from gridloom.llm.tables import read_corpus_table
from gridloom.llm.toxicity import drop_toxic
from gridloom.session import build_session
from gridloom.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labeled corpus and drop documents scoring 0.5 or higher. Empty texts are kept."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID (nulls last)."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash near-duplicate cluster. Rows with null IDs are all kept."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, radius=3))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its SentencePiece IDs and runners-up, verified by decoding. Empty text has no IDs."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("sentencepiece_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
