"""Reader for the corpus tables in a data directory.

* ``documents (doc_id, text, lang)``: the corpus; ``lang`` is populated for some or all rows.
* ``labels (doc_id, toxic)``: binary toxicity labels (0 or 1) for a subset of the documents.
* ``benchmark (item_id, text)``: test items that must be excluded from training data.
* ``pages (page_id, url)``: web captures.
"""

from pyspark.sql import DataFrame, SparkSession

from gridloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its stored schema, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))
