"""Edge case tests for column functions."""

import hashlib
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from farehouse.functions import metrics
from farehouse.functions.casts import loses_fraction, safe_cast
from farehouse.functions.digests import fingerprint, digest_to_unit_interval, row_key
from farehouse.functions.numbers import money_sum
from farehouse.functions.times import elapsed_seconds, month_range
from farehouse.functions.trips import airport_flag, speed_mph, tip_percentage
from farehouse.operators.frames import alias_columns
from tests.compare import assert_same_rows
from tests.rows import make_dataframe

A, B = "a", "b"


def values(spark, schema, rows, column):
    return [
        value
        for (value,) in make_dataframe(spark, schema, rows).select(column).collect()
    ]


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            DoubleType(),
            IntegerType(),
            {
                1.7: 1,
                -1.7: -1,
                math.nan: None,
                1e20: None,
                2147483647.9: 2147483647,
                None: None,
            },
        ),
        (
            StringType(),
            IntegerType(),
            {
                " 2 ": 2,
                "1.7": 1,
                "-0.5": 0,
                "2147483648": None,
                "+1": None,
                "２": None,
                "3\n": None,
            },
        ),
        (
            StringType(),
            DoubleType(),
            {
                "-12.50": -12.5,
                "NaN": None,
                "1e3": None,
                ".5": None,
                "4,00": None,
                "": None,
            },
        ),
        (
            StringType(),
            TimestampNTZType(),
            {
                "2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
                "2024-02-30 10:00:00": None,
                "2024-03-05 24:00:00": None,
                "2024-03-05 23:59:60": None,
                "2024-03-05T10:00:00": None,
                "2024-03-05": None,
            },
        ),
    ],
)
def test_safe_cast_returns_null_for_invalid_values(spark, source, target, cases):
    rows = [(value,) for value in cases]
    cast_expr = safe_cast(col(A), source, target)
    assert values(spark, f"a {source.simpleString()}", rows, cast_expr) == list(
        cases.values()
    )


def test_loses_fraction_flags_only_truncated_nonzero_fractions(spark):
    is_truncated = loses_fraction(col(A), StringType(), IntegerType())
    rows = [("1.7",), ("1.00",), ("x.7",), ("99999999999.5",)]
    assert values(spark, "a string", rows, is_truncated) == [True, False, False, False]


def test_tip_percentage_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    ties = [(tip, 20_000) for tip in range(-999, 1000, 2)]
    cents = ties + [
        (rng.randint(0, 10**9 - 1), rng.randint(1, 10**6)) for _ in range(3000)
    ]
    expected = [
        float((Decimal(100 * tip) / fare).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for tip, fare in cents
    ]
    rows = [(tip / 100, fare / 100) for tip, fare in cents]
    assert (
        values(spark, "a double, b double", rows, tip_percentage(col(A), col(B)))
        == expected
    )


def test_tip_percentage_handles_nulls_and_nonpositive_fares(spark):
    rows = [(1.0, 0.0), (1.0, -5.0), (1.0, None), (None, 5.0)]
    actual = values(spark, "a double, b double", rows, tip_percentage(col(A), col(B)))
    assert actual == [0.0, 0.0, 0.0, None]


def test_speed_is_null_unless_duration_exceeds_30_seconds(spark):
    rows = [(1.0, 0.5), (1.0, 0.0), (1.0, None), (1.0, 6.0)]
    actual = values(spark, "a double, b double", rows, speed_mph(col(A), col(B)))
    assert actual == [None, None, None, 10.0]


def test_airport_flag_is_null_for_null_rate_code(spark):
    rows = [(1,), (2,), (3,), (99,), (None,)]
    assert values(spark, "a int", rows, airport_flag(col(A))) == [0, 1, 1, 0, None]


def test_elapsed_seconds_uses_wall_clock_time_across_dst_transition(spark):
    rows = [(datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 3, 30))]
    assert values(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, elapsed_seconds(A, B)
    ) == [7200]


def test_hash_keys_distinguish_null_positions(spark):
    rows = [(None, 7), (7, None)]
    keys = values(spark, "a int, b int", rows, row_key(col(A), col(B)))
    assert keys == [hashlib.md5(text).hexdigest() for text in (b"|7", b"7|")]
    assert len(set(values(spark, "a int, b int", rows, fingerprint(A, B)))) == 2


def test_digests_map_to_unit_interval(spark):
    rows = [("00000000ff",), ("80000000",), ("ffffffffff",)]
    assert values(spark, "a string", rows, digest_to_unit_interval(col(A))) == [
        0,
        0.5,
        1 - 2**-32,
    ]


def test_money_sum_avoids_floating_point_error(spark):
    assert values(spark, "a double", [(0.1,)] * 1000 + [(None,)], money_sum(A)) == [
        100.0
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1.0, 2.0), (3.0, 3.0), (5.0, 3.0)], (math.sqrt(5 / 3), 1.0, 1 - 5 / 8)),
        ([(0.1, 1.1), (0.1, 1.1), (0.1, 1.1)], (1.0, 1.0, None)),
        ([], (None, None, None)),
    ],
)
def test_error_metrics(spark, rows, expected):
    metric_cols = alias_columns(metrics.error_metrics(col(A), col(B)))
    assert_same_rows(
        make_dataframe(spark, "a double, b double", rows).agg(*metric_cols), [expected]
    )


def test_month_range_crosses_year_boundary():
    months = month_range(date(2022, 11, 20), date(2023, 1, 1))
    assert months == [date(2022, 11, 1), date(2022, 12, 1), date(2023, 1, 1)]
