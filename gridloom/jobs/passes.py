"""Apply a neighbour rule to stored sparse or dense boards."""

import json
import time
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.words import UInt64Column
from gridloom.jobs.steps import run_concurrently
from gridloom.kernels.bitboard import BLOCK_SIDE
from gridloom.operators import blocks
from gridloom.operators.boards import BOARD_KEYS, board_extents
from gridloom.operators.cells import has_position
from gridloom.operators.dense_boards import (
    validate_dense_rows,
    pack_dense_rows,
    pass_changes,
    apply_rule_to_dense_blocks,
    unpack_dense_rows,
)
from gridloom.operators.extent import with_bounds
from gridloom.operators.joins import union_all
from gridloom.operators.masks import apply_rule_to_blocks
from gridloom.operators.morphology import NeighborRule, apply_rules
from gridloom.operators.neighbors import validate_neighbor_counts
from gridloom.sources.folders import Folder
from gridloom.sources.scratch import materialize
from gridloom.sources.stored import StoredTable, overwrite_table
from gridloom.sources.tables import read_files


def run_sparse_pass(
    spark: SparkSession,
    cells: str,
    boards: str,
    expected: str,
    output: str,
    keep: Sequence[int],
    fill: Sequence[int],
) -> DataFrame:
    """Apply a rule once to sparse boards, validate the result against the expected cells, and return the report.

    Writes ``rejected_rows``, ``cells`` and ``report``, plus ``timings`` with each step's duration in seconds.
    """
    timestamps = [time.monotonic()]
    cells_df = read_files(spark, cells, "board_cells")
    boards_df = read_files(spark, boards, "boards")
    extents_df = board_extents(boards_df)
    blocks_df = materialize(
        with_bounds(blocks.pack(cells_df, BOARD_KEYS), extents_df, BOARD_KEYS),
        "loaded-blocks",
    )
    rejected_df = overwrite_table(
        _find_rejected_rows(cells_df, blocks_df), f"{output}/rejected_rows"
    )
    timestamps.append(time.monotonic())

    result_df = materialize(
        apply_rule_to_blocks(blocks_df, keep, fill, BOARD_KEYS), "passed-blocks"
    )
    overwrite_table(blocks.unpack(result_df, BOARD_KEYS), f"{output}/cells")
    timestamps.append(time.monotonic())

    expected_df = read_files(spark, expected, "expected_cells")
    report_df = overwrite_table(
        _build_pass_report(result_df, rejected_df, expected_df, boards_df),
        f"{output}/report",
    )
    _write_timings(spark, [*timestamps, time.monotonic()], output)
    return report_df


def _find_rejected_rows(cells_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return rows with null or out-of-bounds coordinates. Only the few blocks with out-of-bounds cells are joined."""
    masks_df = blocks_df.select(
        *BOARD_KEYS,
        *blocks.BLOCK_KEYS,
        (blocks.BITS & ~blocks.in_bounds_bits()).column.alias("outside"),
    )
    out_of_bounds_df = (
        cells_df.select("*", *blocks.block_key_columns())
        .join(masks_df.filter("outside != 0"), [*BOARD_KEYS, *blocks.BLOCK_KEYS])
        .filter((UInt64Column("outside") & blocks.POSITION_BIT).column != 0)
    )
    rejects = {
        "null_coordinate": cells_df.filter(~has_position()),
        "outside": out_of_bounds_df,
    }
    return union_all(
        df.select(*cells_df.columns, F.lit(reason).alias("reason"))
        for reason, df in rejects.items()
    )


def _write_timings(
    spark: SparkSession, timestamps: Sequence[float], output: str
) -> None:
    """Write step and total durations to ``timings``, computed from a job's four monotonic timestamps."""
    durations = [
        *(end - start for start, end in pairwise(timestamps)),
        timestamps[-1] - timestamps[0],
    ]
    timings_df = spark.range(1, numPartitions=1).select(*map(F.lit, durations))
    overwrite_table(
        timings_df.toDF("init_s", "comp_s", "finish_s", "total_s"), f"{output}/timings"
    )


def _build_pass_report(
    result_df: DataFrame,
    rejected_df: DataFrame,
    expected_df: DataFrame,
    boards_df: DataFrame,
) -> DataFrame:
    """Count cells before and after the pass, and mismatches, for each board with any input or expected rows."""
    bitmap_cols = ("before", "bits", "expected")
    before_bits, after_bits, expected_bits = map(UInt64Column, bitmap_cols)
    metric_masks = {
        "n_before": before_bits,
        "n_after": after_bits,
        "n_born": after_bits & ~before_bits,
        "n_missing": expected_bits & ~after_bits,
        "n_unexpected": after_bits & ~expected_bits,
    }
    expected_blocks_df = blocks.pack(expected_df, BOARD_KEYS).withColumnRenamed(
        "bits", "expected"
    )
    boards_with_rejects_df = rejected_df.select("board_id").union(
        expected_df.filter(~has_position()).select("board_id")
    )
    return (
        union_all([result_df, expected_blocks_df, boards_with_rejects_df])
        .fillna(dict.fromkeys(bitmap_cols, 0))
        .groupBy("board_id", *blocks.BLOCK_KEYS)
        .agg(*(F.bit_or(col_name).alias(col_name) for col_name in bitmap_cols))
        .groupBy("board_id")
        .agg(
            *(
                blocks.count_bits(mask).alias(name)
                for name, mask in metric_masks.items()
            )
        )
        .join(boards_df, "board_id", "left")
        .select(
            "board_id",
            "side",
            *metric_masks,
            F.expr("n_missing = 0 AND n_unexpected = 0 AS correct"),
        )
    )


def run_dense_pass(
    spark: SparkSession,
    rows: str,
    boards: str,
    output: str,
    keep: Sequence[int],
    fill: Sequence[int],
) -> DataFrame:
    """Apply a rule once to dense boards. Writes ``rows`` (one 0/1 array per board row) and ``rejected_rows``."""
    blocks_df = load_dense_boards(spark, rows, boards, output)
    result_df = unpack_dense_rows(
        apply_rule_to_dense_blocks(blocks_df, keep, fill), blocks_df
    )
    vals = F.split("digits", "").cast("array<long>").alias("vals")
    return overwrite_table(result_df.select(*BOARD_KEYS, "i", vals), f"{output}/rows")


def report_dense_pass(
    spark: SparkSession,
    rows: str,
    boards: str,
    output: str,
    low: int = 2,
    high: int = 3,
    fill: Sequence[int] = (3,),
) -> DataFrame:
    """Report each dense board's cell counts before and after one pass, with changes broken down by cause.

    Cells with ``low`` to ``high`` neighbours survive. Writes ``rejected_rows`` and ``report``, plus ``timings`` with
    the load, count and write durations in seconds.
    """
    timestamps = [time.monotonic()]
    blocks_df = load_dense_boards(spark, rows, boards, output)
    timestamps.append(time.monotonic())
    changes_df = materialize(pass_changes(blocks_df, low, high, fill), "pass-changes")
    timestamps.append(time.monotonic())
    report_df = overwrite_table(changes_df, f"{output}/report")
    _write_timings(spark, [*timestamps, time.monotonic()], output)
    return report_df


def load_dense_boards(
    spark: SparkSession, rows: str, boards: str, output: str
) -> DataFrame:
    """Pack valid dense rows into materialized blocks. Write invalid rows to ``rejected_rows`` with the reason."""
    validated_df = validate_dense_rows(
        read_files(spark, rows, "board_rows"), read_files(spark, boards, "boards")
    )
    blocks_df, _ = run_concurrently(
        spark,
        lambda: materialize(pack_dense_rows(validated_df), "dense-blocks"),
        lambda: overwrite_table(
            validated_df.filter("reason IS NOT NULL"), f"{output}/rejected_rows"
        ),
    )
    return blocks_df


def repeat_rule(
    spark: SparkSession,
    cells: str,
    boards: str,
    output: str,
    keep: Sequence[int],
    fill: Sequence[int],
    n_passes: int,
    save_every: int = BLOCK_SIDE,
) -> DataFrame:
    """Apply a rule ``n_passes`` times, writing per-pass ``cell_counts`` incrementally and the final ``cells``.

    Boards are checkpointed every ``save_every`` passes (at most 8), and the passes between checkpoints share one
    shuffle. Rerunning with the same output path resumes from the last checkpoint.
    """
    if not 1 <= save_every <= BLOCK_SIDE:
        raise ValueError(f"save_every must lie in 1..{BLOCK_SIDE}, not {save_every}")
    rule = NeighborRule(
        validate_neighbor_counts(keep, 0), validate_neighbor_counts(fill, 1)
    )
    _claim_output_dir(
        Folder(spark, output), {"cells": cells, "boards": boards, **rule._asdict()}
    )
    counts_table = StoredTable(spark, f"{output}/cell_counts")
    completed_passes = (
        counts_table.read().agg(F.max("pass")).first()[0]
        if counts_table.exists()
        else 0
    )
    if n_passes < completed_passes:
        raise ValueError(
            f"{output} is at pass {completed_passes} and can't go back to pass {n_passes}"
        )

    if completed_passes:
        state_df = StoredTable(spark, f"{output}/saved/pass_{completed_passes}").read()
    else:
        extents_df = board_extents(read_files(spark, boards, "boards"))
        state_df = blocks.clip_blocks(
            blocks.pack(read_files(spark, cells, "board_cells"), BOARD_KEYS),
            extents_df,
            BOARD_KEYS,
        )
    for start in range(completed_passes, n_passes, save_every):
        batch_size = min(save_every, n_passes - start)
        # For intermediate passes, save only the cell count of each block.
        count_cols = {f"pass_{k}": F.bit_count(f"pass_{k}") for k in range(batch_size)}
        result_df = apply_rules(state_df, [rule] * batch_size, BOARD_KEYS).withColumns(
            count_cols
        )
        state_df = overwrite_table(
            result_df, f"{output}/saved/pass_{start + batch_size}"
        )
        totals = [
            F.expr(f"struct({start + k + 1} AS pass, nvl(sum(pass_{k}), 0) AS n_cells)")
            for k in range(batch_size)
        ]
        counts_table.upsert(
            state_df.agg(F.array(*totals).alias("totals")).select(F.inline("totals")),
            keys=["pass"],
        )
    return overwrite_table(blocks.unpack(state_df, BOARD_KEYS), f"{output}/cells")


def _claim_output_dir(output_dir: Folder, settings: dict) -> None:
    """Record or verify the output directory's inputs and rule, so a job cannot resume from another's checkpoints."""
    filename = "settings.json"
    if not output_dir.has(filename):
        output_dir.publish_text(filename, json.dumps(settings))
    elif (saved_settings := json.loads(output_dir.read_text(filename))) != settings:
        raise ValueError(
            f"the output folder belongs to a job with the settings {saved_settings}"
        )
