"""Clean the raw feeds. The result depends on the order of these steps:

1. Forward-fill missing values in file order, including timestamps and city names.
2. Drop rows whose timestamp is still invalid after the fill.
3. Deduplicate by hour (and city), keeping the first row.
4. Add derived measures and lags.

A filled value can therefore come from a row that is later dropped, or from the previous city in
the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    size,
    try_element_at,
    when,
)

from kilohour.functions.clock import parse_local_timestamp
from kilohour.functions.values import (
    normalize_city_name,
    nan_to_null,
    blank_to_null,
    sum_of,
)
from kilohour.operators.rows import first_per_key
from kilohour.operators.series import BLOCK, SeriesSpec, series_by_arrival, forward_fill
from kilohour.schema import (
    DAY_AHEAD_PRICE,
    ENERGY,
    ENERGY_SCHEMA,
    GENERATION,
    PRICE,
    PRICE_LAGS,
    TIME,
    WEATHER_SCHEMA,
    Feed,
)

_TIME_IS_VALID_COL = "time_is_readable"


def clean_feed(
    raw_df: DataFrame, feed: Feed, series: SeriesSpec | None = None
) -> DataFrame:
    """Clean a raw energy or weather feed. `series` sets the row order, which defaults to `seq`."""
    return (series or series_by_arrival(raw_df)).apply(
        raw_df,
        lambda part_df, spec: clean_filled(fill(part_df, feed, spec), feed, spec),
    )


def clean_filled(filled_df: DataFrame, feed: Feed, series: SeriesSpec) -> DataFrame:
    """Apply the steps of `clean_feed` that follow the forward fill."""
    deduped_df = deduplicate_readings(filled_df, feed, series)
    if feed == ENERGY:
        return select_energy_columns(with_price_lags(deduped_df, series))
    return select_weather_columns(deduped_df)


def forward_fill_columns(feed: Feed) -> tuple[str, ...]:
    """Return the names of the columns that `fill` forward-fills."""
    return (TIME, _TIME_IS_VALID_COL, *feed.place_columns, *feed.readings)


def normalize(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `date_time`, normalize city names and convert all missing values to null."""
    return raw_df.withColumns(
        {
            TIME: parse_local_timestamp(col(feed.time_column)),
            **{name: normalize_city_name(col(name)) for name in feed.place_columns},
            **{name: nan_to_null(col(name)) for name in feed.readings},
        }
    )


def fill(raw_df: DataFrame, feed: Feed, series: SeriesSpec) -> DataFrame:
    """Forward-fill missing values.

    Timestamps are parsed first so that the raw string is shuffled only when parsing fails.
    The validity flag is forward-filled too, so a missing timestamp that follows an invalid one
    is also invalid.
    """
    raw_time = col(feed.time_column)
    is_parsed = col(TIME).isNotNull()
    flagged_df = normalize(raw_df.drop(*feed.unloaded_columns), feed).withColumns(
        {
            _TIME_IS_VALID_COL: when(blank_to_null(raw_time).isNotNull(), is_parsed),
            feed.time_column: when(~is_parsed, raw_time),
        }
    )
    return forward_fill(series.blocked(flagged_df), series, forward_fill_columns(feed))


def filter_invalid_time_rows(filled_df: DataFrame) -> DataFrame:
    """Return the filled rows that cleaning drops because they have no valid timestamp."""
    return filled_df.where(~col(_TIME_IS_VALID_COL).eqNullSafe(True)).drop(
        TIME, _TIME_IS_VALID_COL, BLOCK
    )


def deduplicate_readings(
    filled_df: DataFrame, feed: Feed, series: SeriesSpec
) -> DataFrame:
    """Keep the first row with a valid timestamp for each key of the cleaned table."""
    return first_per_key(
        filled_df.where(col(_TIME_IS_VALID_COL)), feed.key, [series.position]
    )


def is_first_in_block(feed: Feed, series: SeriesSpec) -> Column:
    """Return whether `deduplicate_readings` would keep a filled row within its own block."""
    return col(_TIME_IS_VALID_COL) & series.first_in_block(
        *feed.key, _TIME_IS_VALID_COL
    )


def midpoint_temperature() -> Column:
    return (col("temp_min") + col("temp_max")) / 2


def select_weather_columns(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumn("avg_temp", midpoint_temperature()).select(
        WEATHER_SCHEMA.names
    )


def select_energy_columns(lagged_df: DataFrame) -> DataFrame:
    derived_cols = {
        "total_renewable_generation": sum_of(
            coalesce(name, lit(0.0)) for name in GENERATION
        ),
        "price_difference": col(PRICE) - col(DAY_AHEAD_PRICE),
    }
    return lagged_df.withColumns(derived_cols).select(ENERGY_SCHEMA.names)


def with_price_lags(
    energy_df: DataFrame,
    series: SeriesSpec,
    prior_prices: Column | None = None,
    backfill: bool = True,
) -> DataFrame:
    """Add lagged prices to forward-filled, deduplicated energy rows.

    `prior_prices` is an array of the market's last prices before these rows, used when cleaning in
    batches. With `backfill`, a null lag takes the next non-null value in its column. Forward-filled
    prices are null only at the start of a market's series, so that value is always the first
    price, provided there are enough rows for it to appear as a lag.
    """
    price = col(PRICE)
    prior_prices = (
        array().cast("array<double>") if prior_prices is None else prior_prices
    )
    windowed_df = series.with_columns(
        energy_df,
        {
            "_index": series.row_index(),
            "_first_price": series.first_value(price),
            "_n_prices": series.total(price.isNotNull().cast("long")),
            **{name: series.lag(price, offset) for name, offset in PRICE_LAGS.items()},
        },
    )
    index = col("_index")
    first_price = coalesce(get(prior_prices, 0), col("_first_price"))
    n_prices = size(prior_prices) + col("_n_prices")
    lags = {}
    for name, offset in PRICE_LAGS.items():
        prior_batch_lag = try_element_at(prior_prices, (index - offset).cast("int"))
        lag = when(index >= offset, col(name)).otherwise(prior_batch_lag)
        lags[name] = (
            backfill_lag(lag, offset, first_price, n_prices) if backfill else lag
        )
    return windowed_df.withColumns(lags).drop("_index", "_first_price", "_n_prices")


def backfill_lag(
    lag: Column, offset: int, first_price: Column, n_prices: Column
) -> Column:
    """Fill a null lag with the first price if the market has more than `offset` prices."""
    return coalesce(lag, when(n_prices > offset, first_price))
