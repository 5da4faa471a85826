"""Column names and schemas for the input feeds and the tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MARKET = "market_id"
TIME = "date_time"
CITY = "city_name"
PRICE = "price_actual"
DAY_AHEAD_PRICE = "price_day_ahead"
HOUR_KEY = (MARKET, TIME)

MAX_CITY_LENGTH = 100

# Columns summed into the renewable total, which by definition includes pumped storage consumption.
GENERATION = (
    "generation_biomass",
    "generation_hydro_pumped_storage_consumption",
    "generation_hydro_run_of_river_and_poundage",
    "generation_hydro_water_reservoir",
    "generation_other_renewable",
    "generation_solar",
    "generation_wind_onshore",
)
FORECASTS_AND_LOAD = (
    "forecast_solar_day_ahead",
    "forecast_wind_onshore_day_ahead",
    "total_load_forecast",
    "total_load_actual",
)
PRICES = (DAY_AHEAD_PRICE, PRICE)

# Lag columns and their offsets. Despite the "d" suffix, offsets are in rows (hours), not days.
PRICE_LAGS = {"price_lag_1d": 1, "price_lag_7d": 7, "price_lag_30d": 30}

ENERGY_READINGS = (*GENERATION, *FORECASTS_AND_LOAD, *PRICES)
ENERGY_MEASURES = (
    *GENERATION,
    "total_renewable_generation",
    *FORECASTS_AND_LOAD,
    *PRICES,
    "price_difference",
    *PRICE_LAGS,
)
WEATHER_READINGS = ("temp_min", "temp_max", "wind_speed", "humidity")
WEATHER_MEASURES = ("avg_temp", "wind_speed", "humidity")

# Hourly statistics across a market's cities, as SQL aggregates over the weather table.
WEATHER_STATISTICS = {
    f"{prefix}_{measure.removeprefix('avg_')}": f"{agg_func}({measure})"
    for measure in WEATHER_MEASURES
    for prefix, agg_func in (("avg", "avg"), ("max", "max"), ("std", "stddev_samp"))
}
WEATHER_MEANS = ("avg_temp", "avg_wind_speed", "avg_humidity")

MODEL_MEASURES = (*WEATHER_STATISTICS, *ENERGY_MEASURES)
MODEL_FEATURES = tuple(measure for measure in MODEL_MEASURES if measure != PRICE)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


INPUT_SCHEMAS = {
    "energy_feed": StructType(
        _fields(LongType(), "seq", MARKET)
        + _fields(StringType(), "time_text")
        + _fields(
            DoubleType(), *ENERGY_READINGS, "generation_thermal", "generation_tidal"
        )
        + _fields(StringType(), "remark")
    ),
    "weather_feed": StructType(
        _fields(LongType(), "seq", MARKET)
        + _fields(StringType(), "dt_iso", CITY)
        + _fields(DoubleType(), *WEATHER_READINGS, "pressure")
        + _fields(StringType(), "sky")
    ),
    "csv_files": StructType(
        _fields(LongType(), "file_id", MARKET)
        + _fields(StringType(), "feed", "file_name")
        + _fields(TimestampNTZType(), "received_at")
        + _fields(StringType(), "csv_text")
    ),
    "price_history": StructType(
        _fields(LongType(), MARKET)
        + _fields(TimestampNTZType(), TIME)
        + _fields(DoubleType(), *PRICES)
    ),
    "price_updates": StructType(
        _fields(LongType(), "update_id", MARKET)
        + _fields(TimestampNTZType(), TIME)
        + _fields(DoubleType(), *PRICES)
        + _fields(TimestampNTZType(), "published_at")
    ),
    "model_weights": StructType(
        _fields(StringType(), "tensor_name")
        + _fields(IntegerType(), "n_rows", "n_cols")
        + _fields(ArrayType(FloatType()), "weights")
    ),
    "model_bounds": StructType(
        _fields(LongType(), MARKET)
        + _fields(StringType(), "measure")
        + _fields(DoubleType(), "low", "high")
    ),
}

ENERGY_SCHEMA = StructType(
    _fields(LongType(), MARKET)
    + _fields(TimestampNTZType(), TIME)
    + _fields(DoubleType(), *ENERGY_MEASURES)
)
WEATHER_SCHEMA = StructType(
    _fields(LongType(), MARKET)
    + _fields(TimestampNTZType(), TIME)
    + _fields(StringType(), CITY)
    + _fields(DoubleType(), *WEATHER_MEASURES)
)


@dataclass(frozen=True)
class Feed:
    """Per-feed configuration that lets most jobs process both raw feeds with the same code."""

    name: str
    time_column: str
    csv_time_column: str
    place_columns: tuple[str, ...]
    readings: tuple[str, ...]
    spaced_headers: bool

    @property
    def input_name(self) -> str:
        return f"{self.name}_feed"

    @property
    def text_columns(self) -> tuple[str, ...]:
        return (self.time_column, *self.place_columns)

    @property
    def loaded_columns(self) -> tuple[str, ...]:
        return (*self.text_columns, *self.readings)

    @property
    def unloaded_columns(self) -> tuple[str, ...]:
        used = {"seq", MARKET, *self.loaded_columns}
        return tuple(
            name for name in INPUT_SCHEMAS[self.input_name].names if name not in used
        )

    @property
    def key(self) -> tuple[str, ...]:
        """The primary key columns of the cleaned table."""
        return (*HOUR_KEY, *self.place_columns)


ENERGY = Feed(
    name="energy",
    time_column="time_text",
    csv_time_column="time",
    place_columns=(),
    readings=ENERGY_READINGS,
    spaced_headers=True,
)
WEATHER = Feed(
    name="weather",
    time_column="dt_iso",
    csv_time_column="dt_iso",
    place_columns=(CITY,),
    readings=WEATHER_READINGS,
    spaced_headers=False,
)
FEEDS = (ENERGY, WEATHER)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
