"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridloom.sources.tables import table_path
from tests.helpers import arrow_table, assert_rows, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "\x00", "İẞ É ſ K Σ 😀", "a b c ▁d", "?!..."]

# Column names that the operators use internally.
CLASHING_NAMES = """
id row content range run place kept keep_id count node root fingerprint component_id score predicted n_words n_hit spans
item_ids ids start end source_id passages secrets detections lang_pred pattern day salt fetch action blocked _salt a.b
""".split()


def create_docs_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_unchanged(result, original):
    assert result.columns == original.columns
    assert {tuple(row)[-len(CLASHING_NAMES) :] for row in result.collect()} == {
        tuple(CLASHING_NAMES)
    }


def collect_sorted_by_id(result):
    """Collect the rows as dictionaries, sorted by ``doc_id``."""
    return sorted(result.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def random_words(seed, n):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(n)
    ]


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def write_tables(data_dir, **tables):
    """Write the given rows to corpus tables in ``data_dir`` and return its path. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(table, [])), table_path(str(data_dir), table)
        )
    return str(data_dir)


def assert_leading_columns_match_sql(result, data_dir, sql):
    """Assert that the result's leading columns match the SQL query's column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    expected = connection.sql(sql)
    assert result.columns[: len(expected.columns)] == expected.columns
    assert_rows(result.select(*expected.columns), expected.fetchall())
