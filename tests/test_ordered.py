import random

import pytest
from pyspark.sql import functions as F

from gridloom.operators.ordered import with_preceding_aggregates
from tests.helpers import assert_rows, create_df


@pytest.mark.parametrize("n_levels", [1, 2, 3])
def test_preceding_aggregates_are_independent_of_level_count(spark, n_levels):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["busy", "busy", "quiet", None]),
            position,
            rng.choice([None, -3, 1, 8]),
        )
        for position in rng.sample(range(-3000, 3000), 400)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding) if preceding else None,
                max(preceding, default=None),
            )
        )

    df = create_df(spark, "key string, place long, value long", rows)
    aggregates = {"total": (F.sum, F.col("value")), "highest": (F.max, F.col("value"))}
    assert_rows(
        with_preceding_aggregates(
            df, ["key"], ["place"], F.shiftright("place", 2), aggregates, n_levels
        ),
        expected,
    )
