"""Format arrays as delimited strings for consumers that do not support nested types."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_comma_separated(array_col: str) -> Column:
    """Format an array of numbers as ``1,2,3``."""
    return F.array_join(F.col(array_col).cast("array<string>"), ",")


def format_polygon(vertices_col: str) -> Column:
    """Format an array of vertices as ``i j,i j,i j``."""
    return F.array_join(
        F.transform(
            vertices_col, lambda vertex: F.concat_ws(" ", vertex["i"], vertex["j"])
        ),
        ",",
    )
