"""Export text renderings of grids ("pictures") in a format that can be parsed back.

Each picture consists of a header, a separator line of ``=`` signs, its rows in order, another separator and a blank
line. A picture too large for one task is split into parts in the same format, with headers ending in a suffix such as
``part 2 of 5 from row 4096``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.coordinates import explode_range
from gridloom.operators.extent import BOUND_COLS
from gridloom.operators.joins import join_on
from gridloom.sources.exported import export_idempotent

MAX_PART_BYTES = 16 << 20
NUM_HEADER_LINES = 2
# Captures the picture's key, its first row and, for multipart pictures, the part's first row.
HEADER_SUFFIX_PATTERN = (
    r"(?:^|; )[a-z]+ (-?\d+)[^;]* \[(-?\d+):[^;]*?(?: from row (-?\d+))?\z"
)


def export_pictures(
    metadata_df: DataFrame,
    rows_df: DataFrame,
    key_col: str,
    path: str,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Write pictures to ``path`` in parts of up to roughly ``max_part_bytes`` and read them back.

    ``rows_df`` and the result have columns ``(key_col, i, picture)``. ``metadata_df`` has one
    ``(key_col, title, bounds...)`` row per picture. A title must be a single line ending in a noun, the key and
    optional trailing words, such as ``north gate; window 7 of board 1``.
    """
    lines = _build_lines(
        *(df.withColumnRenamed(key_col, "key") for df in (metadata_df, rows_df)),
        max_part_bytes
    )
    exported_df = export_idempotent(
        lines, path, _write_lines, partial(_read_lines, rows_df.sparkSession)
    )
    i = F.col("first_row") + F.col("place") - NUM_HEADER_LINES
    is_data_row = (F.col("place") >= NUM_HEADER_LINES) & ~F.col("line").rlike("^=*$")
    return (
        exported_df.filter(is_data_row)
        .select("key", i, "line")
        .toDF(key_col, "i", "picture")
    )


def _build_lines(
    metadata_df: DataFrame, rows_df: DataFrame, max_part_bytes: int
) -> DataFrame:
    """Return ``(key, first_row, place, line)`` for each output line, where ``place`` is its index within its part."""
    height = F.expr("i_max - i_min + 1")
    width = F.expr("j_max - j_min + 1")
    metadata_df = metadata_df.withColumn(
        "part_rows", F.greatest(F.floor(max_part_bytes / (width + 1)), F.lit(1))
    )
    part = F.col("part")
    n_parts = F.ceil(height / F.col("part_rows"))
    header = F.concat_ws(
        ", ",
        F.format_string(
            "%s [%d:%d, %d:%d], %d by %d", "title", *BOUND_COLS, height, width
        ),
        F.when(
            n_parts > 1,
            F.format_string(
                "part %d of %d from row %d", part + 1, n_parts, "first_row"
            ),
        ),
    )
    separator = F.repeat(F.lit("="), (width + 1).cast("int"))
    footer_index = NUM_HEADER_LINES + F.expr("least(part_rows, i_max - first_row + 1)")
    header_footer_lines = [
        _line_struct(F.lit(0), header),
        _line_struct(F.lit(1), separator),
        _line_struct(footer_index, separator),
        _line_struct(footer_index + 1, F.lit("")),
    ]
    header_footer_df = (
        metadata_df.withColumn("part", explode_range(F.lit(0), n_parts - 1))
        .withColumn("first_row", F.col("i_min") + part * F.col("part_rows"))
        .select("key", "first_row", F.inline(F.array(*header_footer_lines)))
    )
    row_offset = F.expr("(i - i_min) % part_rows")
    body_df = join_on(rows_df, metadata_df.select("key", "i_min", "part_rows"), ["key"])
    return header_footer_df.union(
        body_df.select(
            "key", F.col("i") - row_offset, row_offset + NUM_HEADER_LINES, "picture"
        )
    )


def _line_struct(line_index: Column, text: Column) -> Column:
    return F.struct(line_index.cast("long").alias("place"), text.alias("line"))


def _write_lines(lines: DataFrame, path: str) -> None:
    sorted_df = lines.repartitionByRange("key", "first_row").sortWithinPartitions(
        "key", "first_row", "place"
    )
    sorted_df.select("line").write.text(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse the output of :func:`_write_lines`. Each part is one record, so large files remain splittable."""
    key, first_row, part_first_row = (
        F.regexp_extract("heading", HEADER_SUFFIX_PATTERN, k).try_cast("long")
        for k in (1, 2, 3)
    )
    return (
        spark.read.text(path, lineSep="\n\n")
        .withColumn("heading", F.substring_index("value", "\n", 1))
        .select(
            key.alias("key"),
            F.coalesce(part_first_row, first_row).alias("first_row"),
            "value",
        )
        .select(
            "key",
            "first_row",
            F.posexplode(F.array_append(F.split("value", "\n"), "")).alias(
                "place", "line"
            ),
        )
        .withColumn("place", F.col("place").cast("long"))
    )
