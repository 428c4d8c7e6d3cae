"""Predefined corpus queries. Each takes a SparkSession and a data directory and applies one operator to a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.decontamination import find_contamination
from gridloom.llm.exact_dedup import group_exact_duplicates
from gridloom.llm.language_id import identify_languages, train_language_model
from gridloom.llm.license_rules import RULES as LICENSE_RULES
from gridloom.llm.licenses import scan_licenses
from gridloom.llm.piece_vocabulary import PieceVocabulary
from gridloom.llm.secret_rules import RULES as SECRET_RULES
from gridloom.llm.secret_scans import scan_secrets
from gridloom.llm.sentence_pieces import encode_pieces
from gridloom.llm.simhash import group_near_duplicates
from gridloom.llm.substring_dedup import remove_repeated_passages
from gridloom.llm.tables import read_corpus_table
from gridloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

# Reported separately by the scans: the plain names of the most common licenses, and the generic secret kinds.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
BASE_SECRET_KINDS = ("assign", "access", "hex")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group, marking the largest id as the one to keep."""
    return group_exact_duplicates(_read_texts(spark, data_dir), keep="largest")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = _in_fold(1, n_folds=3)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of the most common ones, regardless of context."""
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(LICENSE_RULES)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_detections).alias("n_base"),
        F.array_min(base_detections["start"]).cast("long").alias("first_word"),
        F.array_max(base_detections["start"]).cast("long").alias("last_word"),
        _join_sorted_distinct(base_detections["label"]).alias("base_labels"),
        _join_sorted_distinct(F.concat(base_detections["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the secrets in each document, with counts and a digest of the full matches for the generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    rules = [
        rule._replace(whole_match=rule.kind in BASE_SECRET_KINDS)
        for rule in SECRET_RULES
    ]
    return scan_secrets(_read_texts(spark, data_dir), rules).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        _array_sha256(format_spans(filter_by_kind(*BASE_SECRET_KINDS))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best SentencePiece encoding, the three next best, and whether the ids round-trip."""
    return encode_documents(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages each document shares with an earlier one, and its text with those passages removed."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        _array_size("passages").alias("n_passages"),
        "n_removed_words",
        "passages",
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are held out from training."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping word count, spans and matched items."""
    hits = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _array_sha256(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_label_held_out())
    return train_toxicity_model(_read_texts(spark, data_dir), labels)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Tokenize with the default vocabulary, returning ``(doc_id, n_pieces, ids, score, round_trips, alternatives)``."""
    encoded = encode_pieces(docs.select("doc_id", "text"), PieceVocabulary.load())
    return encoded.select(
        "doc_id",
        _array_size("ids").alias("n_pieces"),
        "ids",
        "score",
        "round_trips",
        "alternatives",
    )


def _is_label_held_out() -> Column:
    return _in_fold(0, n_folds=5)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` cast to string. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def _array_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
