"""Table specs for the base and quarantine tables."""

from __future__ import annotations

from kilohour.schema import HOUR_KEY, TIME, Feed
from kilohour.sources.tables import TableSpec

ENERGY_WEATHER = TableSpec("energy_weather_data", HOUR_KEY, TIME)
WEATHER_AGGREGATES = TableSpec("weather_aggregates", HOUR_KEY, TIME)


def cleaned_table_spec(feed: Feed) -> TableSpec:
    """Return the spec for the cleaned `energy` or `weather` table."""
    return TableSpec(feed.name, feed.key, TIME)


def invalid_time_table_spec(feed: Feed) -> TableSpec:
    return TableSpec(f"quarantine/{feed.name}_without_time")


def overlong_lines_table_spec(feed: Feed) -> TableSpec:
    return TableSpec(f"quarantine/{feed.name}_overlong_lines")
