"""Exact arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.coordinates import floor_div

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. ``F.lit`` would interpret a naive datetime in the system time zone."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return microseconds from ``start`` to ``end``. ``timestampdiff`` would apply the session time zone's DST."""
    return ((end - start).cast("decimal(18,6)") * SECOND_US).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(EPOCH), ts)


def time_bucket(ts: Column, width_us: int, origin: datetime = EPOCH) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from ``origin`` and negative before it."""
    return floor_div(micros_between(timestamp_ntz_literal(origin), ts), width_us)
