"""Python bitwise operators for 64-bit SQL expressions, so the same code works on Spark columns and NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UInt64Column:
    """A ``bigint`` expression interpreted as an unsigned 64-bit integer."""

    sql: str

    @property
    def column(self) -> Column:
        return F.expr(self.sql)

    def _combine(self, operator: str, other: UInt64Column | int) -> UInt64Column:
        if isinstance(other, int):
            other = UInt64Column(f"{other - (other >> 63 << 64)}L")
        return UInt64Column(f"({self.sql} {operator} {other.sql})")

    def __and__(self, other: UInt64Column | int) -> UInt64Column:
        return self._combine("&", other)

    def __or__(self, other: UInt64Column | int) -> UInt64Column:
        return self._combine("|", other)

    def __xor__(self, other: UInt64Column | int) -> UInt64Column:
        return self._combine("^", other)

    def __invert__(self) -> UInt64Column:
        return UInt64Column(f"(~{self.sql})")

    def __lshift__(self, n_bits: int | str) -> UInt64Column:
        return UInt64Column(f"shiftleft({self.sql}, {n_bits})")

    def __rshift__(self, n_bits: int | str) -> UInt64Column:
        return UInt64Column(f"shiftrightunsigned({self.sql}, {n_bits})")
