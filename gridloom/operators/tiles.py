"""Spatial partitioning of grids into square tiles, the shuffle unit for all neighbourhood operations.

Each tile receives its own rows plus copies of the rows in a thin halo around it. Tile size is bounded by geometry, so
work spreads across the cluster even when the data is skewed towards one grid. Only halo rows are replicated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.kernels.batches import run_kernel
from gridloom.operators.sizing import repartition_by_size

TILE_KEYS = ("ti", "tj")

Kernel = Callable[..., Mapping[str, np.ndarray]]


@dataclass(frozen=True)
class Tiling:
    """Square tiles of width ``2 ** bits`` over two axes, which are given as SQL expressions."""

    bits: int
    axes: tuple[str, str] = ("i", "j")

    @property
    def origin(self) -> int:
        """Offset of coordinate 0 within its tile. Most data lies near 0, so tile boundaries should avoid it."""
        return (1 << self.bits) // 3

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the keys ``(ti, tj)`` of the tile that contains each row."""
        return rows.withColumns(
            {
                tile_key: F.expr(self.index(axis))
                for tile_key, axis in zip(TILE_KEYS, self.axes)
            }
        )

    def with_halo(self, rows: DataFrame, halo: int) -> DataFrame:
        """Replicate each row to every tile ``(ti, tj)`` within ``halo`` positions of it."""
        explode_exprs = [
            f"explode(sequence({self.index(axis, -halo)}, {self.index(axis, halo)})) AS {tile_key}"
            for tile_key, axis in zip(TILE_KEYS, self.axes)
        ]
        return rows.selectExpr("*", *explode_exprs)

    def is_own(self, margin: int = 0) -> Column:
        """Return whether a replicated row is inside its assigned tile or at most ``margin`` positions into the halo."""
        conditions = [
            f"{self.index(axis, -margin)} <= {tile_key} AND {tile_key} <= {self.index(axis, margin)}"
            for tile_key, axis in zip(TILE_KEYS, self.axes)
        ]
        return F.expr(" AND ".join(conditions))

    def at_seam(self) -> Column:
        """Return whether a position is on a tile boundary, i.e. adjacent to another tile."""
        return F.expr(
            " OR ".join(
                f"{self.index(axis, -1)} != {self.index(axis, 1)}" for axis in self.axes
            )
        )

    def index(self, axis: str, offset: int = 0) -> str:
        """Return the SQL expression for the index of the tile that contains ``axis + offset``."""
        return f"shiftright({axis} + {self.origin + offset}L, {self.bits})"


CELL_TILING = Tiling(bits=7)


def map_tiles(
    rows: DataFrame,
    kernel: Kernel,
    inputs: Sequence[str],
    outputs: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a NumPy kernel over batches of whole tiles and return ``(by..., outputs...)``.

    The kernel takes the array ``tile``, which holds each row's tile index in ascending order, and the ``inputs`` as
    keyword arrays. It returns ``tile`` and the columns in the DDL schema ``outputs``, with any number of rows.
    """
    output_schema = StructType.fromDDL(outputs)
    required_cols = dict.fromkeys([*by, *TILE_KEYS, *inputs])
    tiles = repartition_by_size(
        rows.select(*required_cols), *by, *TILE_KEYS
    ).sortWithinPartitions(F.hash(*by, *TILE_KEYS), *by, *TILE_KEYS)
    process_batches = partial(
        run_kernel, kernel, list(by), TILE_KEYS, list(inputs), output_schema.names
    )
    return tiles.mapInArrow(
        process_batches, StructType([*(rows.schema[key] for key in by), *output_schema])
    )
