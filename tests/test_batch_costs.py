"""Tests that shuffle volume scales with the micro-batch, not with the tables it joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from kilohour.forecast.samples import ForecastData, fit_bounds_before_test
from kilohour.operators.days import MarketDayBitmap
from kilohour.schema import (
    MODEL_MEASURES,
)
from kilohour.sources.folders import Folder
from kilohour.sources.tables import Table
from tests.comparing import assert_same_rows

MARKETS, HOURS = 20, 600


@pytest.fixture
def root(spark, tmp_path):
    """An output folder whose session disables auto-broadcast joins to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Folder(session, str(tmp_path / "output"))


def count_shuffled_rows(spark, action):
    """Run `action` and return the number of shuffle records its jobs write."""
    context = spark.sparkContext
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()

    def get_stage_ids():
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("measured"))
        return {stage_id for job in jobs for stage_id in job.stageIds}

    previous_stage_ids = get_stage_ids()
    context.setJobGroup("measured", "")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    attempts = map(
        jvm_context.statusStore().lastStageAttempt, get_stage_ids() - previous_stage_ids
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


def make_hourly_df(spark, measures, num_markets=MARKETS, hours=range(HOURS)):
    start = "TIMESTAMP_NTZ '2024-01-01 00:00:00'"
    return spark.range(
        hours.start * num_markets, hours.stop * num_markets, 1, 1
    ).selectExpr(
        f"id % {num_markets} AS market_id",
        f"{start} + (id div {num_markets}) * INTERVAL 1 HOUR AS date_time",
        *(f"double(id div {num_markets}) AS {name}" for name in measures),
    )


def with_city_name(df, name):
    return df.withColumn("city_name", lit(name))


@pytest.mark.parametrize("slots", [1, 1 << 19])
def test_market_day_bitmap_splits_rows_without_false_negatives(
    spark, monkeypatch, slots
):
    monkeypatch.setattr("kilohour.operators.days.SLOTS", slots)
    df = make_hourly_df(spark, [])
    bitmap = MarketDayBitmap.of(make_hourly_df(spark, [], 1, range(47, 49)))
    assert_same_rows(
        bitmap.inside(df),
        make_hourly_df(spark, [], MARKETS if slots == 1 else 1, range(24, 72)),
    )
    assert_same_rows(bitmap.inside(df).unionByName(bitmap.outside(df)), df)


def test_fitting_bounds_does_not_shuffle_measures(spark):
    features = make_hourly_df(spark, MODEL_MEASURES).where(
        "price_actual <= market_id * 31"
    )
    bounds = fit_bounds_before_test(features)
    assert count_shuffled_rows(spark, bounds.collect) <= MARKETS
    assert_same_rows(bounds, ForecastData.from_features(features).bounds)
