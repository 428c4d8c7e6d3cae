"""Export boards as dense arrays, run-length encoded rows, tiles and text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.jobs.passes import load_dense_boards
from gridloom.jobs.steps import run_concurrently
from gridloom.operators.boards import (
    BOARD_KEYS,
    board_extents,
    clean_cell_rows,
    referenced_board_extents,
    sum_cell_rows,
)
from gridloom.operators.cells import tile_pyramid
from gridloom.operators.dense import cells_to_rows
from gridloom.operators.dense_boards import BOARD_SIDE_KEYS, unpack_dense_rows
from gridloom.operators.extent import has_valid_bounds
from gridloom.operators.rectangles import EMPTY, OCCUPIED, render_rectangles
from gridloom.operators.stretches import run_lengths
from gridloom.sources.pictures import MAX_PART_BYTES, export_pictures
from gridloom.sources.stored import overwrite_table
from gridloom.sources.tables import read_files

TILE_SIDES = (8, 16, 32, 64, 128, 256, 512, 1024)


def export_dense_rows(
    spark: SparkSession, cells: str, boards: str, output: str
) -> DataFrame:
    """Export each bounded board referenced by the raw cells as one array of weights per board row."""
    cells_df = read_files(spark, cells, "board_cells")
    extents_df = referenced_board_extents(read_files(spark, boards, "boards"), cells_df)
    return overwrite_table(
        cells_to_rows(clean_cell_rows(cells_df), extents_df, BOARD_KEYS), output
    )


def export_stretches(spark: SparkSession, cells: str, output: str) -> DataFrame:
    """Export boards in run-length encoded form, as horizontal runs of occupied cells."""
    return overwrite_table(
        run_lengths(read_files(spark, cells, "board_cells"), BOARD_KEYS), output
    )


def export_tiles(
    spark: SparkSession, cells: str, output: str, tile_sides: Sequence[int] = TILE_SIDES
) -> DataFrame:
    """Export a pyramid of square tile totals, partitioned by ``tile_side``, for viewing boards at any zoom level."""
    tiles_df = tile_pyramid(
        sum_cell_rows(read_files(spark, cells, "board_cells")), tile_sides, BOARD_KEYS
    )
    return overwrite_table(tiles_df, output, partition_by=["tile_side"])


def export_window_text(
    spark: SparkSession,
    windows: str,
    cells: str,
    output: str,
    part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Render the requested windows to files under ``text``. Also writes ``rows`` and ``rejected_windows``.

    Windows larger than ``part_bytes`` are split into numbered parts. Reruns add only windows not yet exported.
    """
    windows_df = read_files(spark, windows, "board_windows")
    rendered_df = render_rectangles(
        windows_df, read_files(spark, cells, "board_cells"), "window_id", BOARD_KEYS
    )
    saved_rows_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(rendered_df, f"{output}/rows"),
        lambda: overwrite_table(
            windows_df.filter(~has_valid_bounds()), f"{output}/rejected_windows"
        ),
    )
    window_label = F.format_string("window %d of board %d", "window_id", "board_id")
    title = F.concat_ws("; ", F.regexp_replace("caption", r"\R", " "), window_label)
    frames_df = windows_df.filter(has_valid_bounds()).withColumn("title", title)
    export_pictures(frames_df, saved_rows_df, "window_id", f"{output}/text", part_bytes)
    return saved_rows_df


def export_dense_text(
    spark: SparkSession,
    rows: str,
    boards: str,
    output: str,
    part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Render full dense boards to files under ``text`` and read the rows back. Also writes ``rejected_rows``.

    Boards larger than ``part_bytes`` are split into numbered parts. Reruns add only boards not yet exported.
    """
    blocks_df = load_dense_boards(spark, rows, boards, output)
    boards_df = blocks_df.select(*BOARD_SIDE_KEYS).distinct()
    rendered_df = unpack_dense_rows(blocks_df, boards_df).withColumn(
        "picture", F.translate("digits", "10", OCCUPIED + EMPTY)
    )
    frames_df = board_extents(boards_df).withColumn(
        "title", F.format_string("board %d", "board_id")
    )
    return export_pictures(
        frames_df, rendered_df, "board_id", f"{output}/text", part_bytes
    )
