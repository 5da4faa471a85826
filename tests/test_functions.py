"""Tests for column expressions: local timestamps and array statistics."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from kilohour.functions import clock, statistics
from kilohour.session import create_local_dataframe
from tests.comparing import collect_column


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return collect_column(
        df.withColumn("result", function(col("value"))), "result", "place"
    )


def test_parse_local_timestamp_drops_offset_and_returns_null_for_invalid_input(spark):
    # The malformed timestamps are synthetic test data.
    cases = {
        "2023-10-29 02:00:00+01:00": datetime(2023, 10, 29, 2),
        "  2024-03-31 02:30:00-03:30 ": datetime(2024, 3, 31, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
        "2023-02-29 10:00:00": None,
        "2023-01-01 24:00:00": None,
        "2023-01-01 23:59:60": None,
        "0000-01-01 00:00:00": None,
        "2023-1-01 10:00:00": None,
        "2023-01-01T10:00:00": None,
        "2023-01-01 10:00:00+0100": None,
        "2023-01-01 10:00:00\n": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, clock.parse_local_timestamp, cases) == list(
        cases.values()
    )


def test_parse_offset_minutes_returns_signed_minutes(spark):
    cases = {"+05:30": 330, "-00:30": -30, "-03:00 ": -180, "+00:00": 0, "": None}
    timestamps = [f"2023-01-01 10:00:00{offset}" for offset in cases]
    assert evaluate_column_function(
        spark, clock.parse_offset_minutes, timestamps
    ) == list(cases.values())


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 0, 7)

    def evaluate_in_dst_gap(function):
        return evaluate_column_function(
            spark, function, [dst_gap_time], "timestamp_ntz"
        )[0]

    assert evaluate_in_dst_gap(clock.floor_to_hour) == datetime(2024, 3, 31, 2)
    assert (
        evaluate_in_dst_gap(clock.epoch_micros)
        == (dst_gap_time - datetime(1970, 1, 1)) // clock.MICROSECOND
    )
    assert evaluate_in_dst_gap(clock.week_of) == date(2024, 3, 25)
    assert evaluate_in_dst_gap(clock.month_of) == date(2024, 3, 1)


@pytest.mark.parametrize("percent", [0, 5, 50, 99, 100])
def test_sorted_percentile_interpolates_linearly(spark, percent):
    arrays = [
        sorted(np.random.default_rng(size).normal(size=size))
        for size in (1, 2, 21, 24, 145)
    ]
    actual = evaluate_column_function(
        spark,
        lambda values: statistics.sorted_percentile(values, percent),
        [*arrays, []],
        "array<double>",
    )
    assert actual == pytest.approx(
        [*(np.percentile(values, percent) for values in arrays), None]
    )
