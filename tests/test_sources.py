"""Tests for data sources: loading and reading database tables over JDBC."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from kilohour.schema import WEATHER_SCHEMA
from kilohour.session import create_local_dataframe
from kilohour.sources.database import URL_ENV_VAR, Database, LoadMismatchError
from kilohour.sources.tables import Table
from tests.comparing import assert_same_rows


def make_delivery(csv_text, feed="energy"):
    return {"file_id": 1, "market_id": 7, "feed": feed, "csv_text": csv_text}


def make_edge_case_weather(spark):
    """Create weather rows around both DST transitions, with nulls and full-precision doubles."""
    times = [
        datetime(2024, month, day, h)
        for month, day in ((3, 31), (10, 27))
        for h in range(4)
    ]
    names = [None, "Ñ" * 150]
    rows = [
        (1, time, names[i % 2], 0.1 + 0.2 * i, None, 1e-300)
        for i, time in enumerate(times)
    ]
    return create_local_dataframe(spark, rows, WEATHER_SCHEMA)


@pytest.fixture(params=["UTC", "Europe/Madrid"])
def jvm_zone(request, spark):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone(request.param))
    yield
    time_zone_cls.setDefault(original_zone)


def test_database_round_trip_is_exact_and_replaces_the_table(spark, jvm_zone):
    database = Database.embedded(spark)
    weather_df = make_edge_case_weather(spark)
    assert (
        database.replace(
            "weather", weather_df.withColumn("market_id", lit(2).cast("long"))
        )
        == 8
    )
    assert database.replace("weather", weather_df) == 8
    assert_same_rows(
        database.read(spark, "weather", WEATHER_SCHEMA), weather_df, tolerance=0
    )
    assert (
        dict(spark.read.jdbc(database.url, "weather").dtypes)["date_time"]
        == "timestamp"
    )


def test_duplicate_rows_from_task_retry_are_detected(spark, monkeypatch):
    database = Database.embedded(spark)
    weather_df = make_edge_case_weather(spark)
    original_write = Database._write
    fault_schedule = [True, False, True]

    def write_with_duplicate(self, table, df):
        write_result = original_write(self, table, df)
        if fault_schedule.pop(0):
            weather_df.limit(1).write.jdbc(self.url, table, mode="append")
        return write_result

    monkeypatch.setattr(Database, "_write", write_with_duplicate)
    assert database.replace("weather", weather_df) == 8
    with pytest.raises(LoadMismatchError):
        database.replace("weather", weather_df.limit(3), attempts=1)
    assert_same_rows(database.read(spark, "weather", WEATHER_SCHEMA), weather_df)


def test_load_failure_is_logged_and_raised(spark, monkeypatch, caplog):
    # The JDBC URL deliberately points to a nonexistent database.
    monkeypatch.setenv(URL_ENV_VAR, "jdbc:derby:memory:absent")
    with pytest.raises((Py4JJavaError, PySparkException)):
        Database.from_environment(spark).replace(
            "weather", make_edge_case_weather(spark)
        )
    assert "Loading the database table weather failed" in caplog.text
