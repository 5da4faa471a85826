"""Validation of the raw feeds against their declared schema and physical limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    length,
    lit,
    when,
)

from kilohour.functions.clock import parse_offset_minutes, parse_local_timestamp
from kilohour.functions.values import (
    any_of,
    normalize_city_name,
    nan_to_null,
    blank_to_null,
)
from kilohour.schema import (
    CITY,
    ENERGY,
    HOUR_KEY,
    INPUT_SCHEMAS,
    MAX_CITY_LENGTH,
    PRICES,
    TIME,
    Feed,
)


class SchemaMismatchError(ValueError):
    """Raised when a feed does not match its declared schema."""


def check_schema(df: DataFrame, feed: Feed) -> None:
    """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    schema = INPUT_SCHEMAS[feed.input_name]
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{feed.input_name}: {'; '.join(mismatches)}")


def build_validation_rules(feed: Feed) -> dict[str, Column]:
    """Map each rule name to a condition that is true when a raw row violates the rule."""
    time_text = col(feed.time_column)
    has_time = blank_to_null(time_text).isNotNull()
    readings = {name: nan_to_null(col(name)) for name in feed.readings}
    rules = {
        "missing_time": ~has_time,
        "bad_time": has_time & parse_local_timestamp(time_text).isNull(),
        "missing_measure": any_of(reading.isNull() for reading in readings.values()),
    }
    if feed == ENERGY:
        return rules | {
            "out_of_range": any_of(
                readings[name] < 0 for name in readings if name not in PRICES
            )
        }
    city = normalize_city_name(col(CITY))
    return rules | {
        "missing_city": city.isNull(),
        "long_city": length(city) > MAX_CITY_LENGTH,
        "out_of_range": (readings["wind_speed"] < 0)
        | ~readings["humidity"].between(0, 100)
        | (readings["temp_min"] > readings["temp_max"]),
    }


def find_invalid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid raw rows with all their columns, plus a `rules` array of violated rules."""
    violations = array(
        *(
            when(is_violated, lit(rule))
            for rule, is_violated in build_validation_rules(feed).items()
        )
    )
    return df.where(any_of(build_validation_rules(feed).values())).withColumn(
        "rules", array_compact(violations)
    )


def find_duplicate_readings(df: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate readings per market and hour (and city, for weather) and classify the cause.

    Different UTC offsets indicate a clock change and different values a conflict; anything else
    is a harmless repeat. Comparing min and max avoids collecting a group's rows in one task.
    """
    time_text = col(feed.time_column)
    city = (
        lit(None).cast("string") if feed == ENERGY else normalize_city_name(col(CITY))
    )

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    # In Spark, NaN equals itself and exceeds every number, so it works as a missing-value sentinel.
    has_conflict = any_of(
        has_multiple_values(coalesce(name, lit(float("nan")))) for name in feed.readings
    )
    cause = (
        when(has_multiple_values(parse_offset_minutes(time_text)), "clock_change")
        .when(has_conflict, "conflict")
        .otherwise("repeat")
    )
    return (
        df.withColumns({TIME: parse_local_timestamp(time_text), CITY: city})
        .groupBy(*HOUR_KEY, CITY)
        .agg(
            count(TIME).alias("n_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            cause.alias("cause"),
        )
        .where(col("n_rows") > 1)
    )
