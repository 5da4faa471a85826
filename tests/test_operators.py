"""Tests that the generic operators match brute-force results regardless of input partitioning."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import accumulate, combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, collect_list, floor, lit, when

from kilohour.functions.clock import HOUR
from kilohour.operators import series as series_module
from kilohour.operators.correlation import column_correlations
from kilohour.operators.percentiles import exact_percentiles
from kilohour.operators.segments import split_into_segments
from kilohour.operators.series import SeriesSpec, series_by_arrival, series_by_delivery
from kilohour.operators.trailing import TrailingAggregate, with_trailing_aggregates
from kilohour.session import create_local_dataframe
from tests.comparing import collect_records, collect_column

SCHEMA = "market_id long, seq long, value long"
FEEDS = st.dictionaries(
    st.integers(-40, 80),
    st.tuples(st.integers(1, 2), st.none() | st.integers(-9, 9)),
    max_size=60,
)


def compute_expected_windows(values):
    """Return the expected output of each window function for one series' ordered values."""
    non_null = [value for value in values if value is not None]
    prefixes = [
        [v for v in values[: index + 1] if v is not None]
        for index in range(len(values))
    ]
    return {
        "last": [prefix[-1] if prefix else None for prefix in prefixes],
        "max": [max(prefix, default=None) for prefix in prefixes],
        "sum": list(accumulate(value or 0 for value in values)),
        "index": list(range(len(values))),
        "lag_1": ([None] + values)[: len(values)],
        "lag_7": ([None] * 7 + values)[: len(values)],
        "first": [non_null[0] if non_null else None] * len(values),
        "total": [sum(non_null) if non_null else None] * len(values),
    }


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(feed=FEEDS, width=st.integers(1, 30), long_ids=st.sampled_from([None, (1,), ()]))
@example(
    feed={seq: (1, 5 if seq == 2 else None) for seq in range(40)},
    width=3,
    long_ids=None,
)
@example(
    feed={seq * 2: (1 + seq % 2, seq) for seq in range(40)}, width=5, long_ids=(1,)
)
def test_series_functions_are_independent_of_block_boundaries(
    spark, feed, width, long_ids
):
    df = create_local_dataframe(
        spark, [(market_id, seq, v) for seq, (market_id, v) in feed.items()], SCHEMA
    )
    series = SeriesSpec(("market_id",), col("seq"), floor(col("seq") / width), long_ids)
    value = col("value")
    functions = {
        "last": series.last_value(value),
        "max": series.running_max(value),
        "sum": series.running_sum(coalesce(value, lit(0))),
        "index": series.row_index(),
        "lag_1": series.lag(value),
        "lag_7": series.lag(value, 7),
        "first": series.first_value(value),
        "total": series.total(value),
    }
    records = collect_records(series.with_columns(df, functions), "seq")
    assert len(records) == len(feed)
    for market_id in (1, 2):
        market_records = [
            record for record in records if record["market_id"] == market_id
        ]
        actual = {
            name: [record[name] for record in market_records] for name in functions
        }
        assert actual == compute_expected_windows(
            [record["value"] for record in market_records]
        )


def test_only_long_series_are_split_unless_count_exceeds_max_listed(
    small_blocks, monkeypatch
):
    sizes = {1: 200, 2: 90, 3: 91}
    rows = [
        (market_id, 1000 * market_id + seq, 0)
        for market_id, size in sizes.items()
        for seq in range(size)
    ]
    feed_df = create_local_dataframe(small_blocks, rows, SCHEMA)
    assert series_by_arrival(feed_df).long_ids == (1, 3)
    monkeypatch.setattr(series_module, "MAX_LISTED", 1)
    assert series_by_arrival(feed_df).long_ids is None


def test_only_skewed_markets_are_split_among_many_markets(small_blocks):
    seq = col("id")
    market_id = when(seq < 1_200 * 100, seq % 1_200).otherwise(7)
    feed_df = small_blocks.range(1_200 * 100 + 2_000).select(
        seq.alias("seq"), market_id.alias("market_id")
    )
    with patch.object(series_module, "task_slots", return_value=10_000):
        assert series_by_arrival(feed_df).long_ids == (7,)


def test_large_delivery_is_split_by_line_and_small_deliveries_share_blocks(spark):
    spark = spark.newSession()
    spark.conf.set(series_module.BLOCK_ROWS_SETTING, "1024")
    lines = [
        (1, file_id, line_no)
        for file_id in range(12)
        for line_no in range(1, 3_000 if file_id == 5 else 10)
    ]
    df = create_local_dataframe(
        spark, lines, "market_id long, file_id long, line_no long"
    )
    series = series_by_delivery(df)
    assert collect_column(df.groupBy(series.block).count(), "count") == [
        9,
        9,
        9,
        36,
        36,
        952,
        1023,
        1024,
    ]
    indexed_df = series.with_columns(df, {"index": series.row_index()})
    assert collect_column(indexed_df, "index", "file_id", "line_no") == list(
        range(len(lines))
    )


@pytest.mark.parametrize("long_ids", [None, (1,), ()])
def test_attach_joins_series_values_without_duplicating_rows(spark, long_ids):
    df = create_local_dataframe(spark, [(seq % 3, seq, 0) for seq in range(30)], SCHEMA)
    names_df = create_local_dataframe(
        spark, [(1, "one"), (2, "two"), (9, "nine")], "market_id long, name string"
    )
    series = SeriesSpec(("market_id",), col("seq"), floor(col("seq") / 4), long_ids)
    assert (
        collect_column(series.attach(df, names_df, "left"), "name", "seq")
        == [None, "one", "two"] * 10
    )


def test_trailing_windows_span_block_boundaries_and_unix_epoch(spark):
    rng = random.Random(0)
    times = [datetime(1970, 1, 1) + timedelta(minutes=30 * n) for n in range(-700, 700)]
    times = sorted(rng.sample(times, 500))
    df = create_local_dataframe(
        spark, [*enumerate(times), (-1, None)], "id int, time timestamp_ntz"
    )
    aggregates = {"ids": TrailingAggregate(collect_list("id"), 3 * HOUR, HOUR)}
    assert collect_column(
        with_trailing_aggregates(df, [], col("time"), aggregates), "ids", "id"
    ) == [
        [index for index, other in enumerate(times) if HOUR <= time - other <= 3 * HOUR]
        for time in times
    ]


@pytest.mark.parametrize(("length", "overlap"), [(4, 2), (3, 7), (5, 0)])
def test_segments_overlap_and_cover_all_rows(spark, length, overlap):
    sizes = (1, 6, 7, 10, 23)
    df = create_local_dataframe(
        spark, [(size, seq, seq) for size in sizes for seq in range(size)][::-1], SCHEMA
    )
    segments_df = split_into_segments(
        df, ["market_id"], col("seq"), ["value"], length, overlap
    )
    assert collect_column(segments_df, "value", "market_id", "segment") == [
        list(range(start, min(start + length + overlap, size)))
        for size in sizes
        for start in range(0, max(size - overlap, 1), length)
    ]


def test_exact_percentiles_handle_ties_signs_and_single_values(spark):
    rng = np.random.default_rng(0)
    groups = {
        1: [4.5],
        2: [-0.0, 0.0, 3.0],
        3: [*[7.0] * 300, *rng.normal(0, 50, 700).round(1)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {"p0": 0, "p5": 5, "p50": 50, "p100": 100}
    actual_df = exact_percentiles(
        create_local_dataframe(spark, rows, "key int, x double"),
        ("key",),
        "x",
        percentiles,
        "n",
    )
    assert collect_records(actual_df, "key") == [
        pytest.approx(
            {"key": key, "n": len(values)}
            | {name: np.percentile(values, p) for name, p in percentiles.items()}
        )
        for key, values in groups.items()
    ]


def test_correlations_use_pairwise_complete_rows_across_arrow_batches(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(0)
    base = rng.normal(size=200)
    columns = {
        "a": 1e6 + base,
        "b": np.where(rng.random(200) < 0.3, np.nan, base + rng.normal(size=200)),
        "c": np.where(np.arange(200) < 150, np.nan, -base),
        "constant_with_c": np.where(np.arange(200) < 150, base, 0.1),
        "empty": np.full(200, np.nan),
    }
    rows = [
        (1, *(None if np.isnan(x) else x for x in row))
        for row in zip(*columns.values())
    ]
    df = create_local_dataframe(
        spark, rows, "key long, " + ", ".join(f"{name} double" for name in columns)
    )
    records = collect_records(
        column_correlations(df, "key", lit(0), columns), "measure_a", "measure_b"
    )
    for record, (a, b) in zip(records, combinations(columns, 2), strict=True):
        complete_mask = ~np.isnan(columns[a] + columns[b])
        x, y = columns[a][complete_mask], columns[b][complete_mask]
        is_defined = complete_mask.any() and np.ptp(x) > 0 and np.ptp(y) > 0
        assert (record["measure_a"], record["measure_b"], record["n_rows"]) == (
            a,
            b,
            complete_mask.sum(),
        )
        assert record["correlation"] == pytest.approx(
            np.corrcoef(x, y)[0, 1] if is_defined else None
        )
