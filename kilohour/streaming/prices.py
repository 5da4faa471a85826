"""Streams of prices and price updates, which may arrive out of order and arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import DataStreamWriter

from kilohour.functions.clock import day_of
from kilohour.risk.corrections import VERSION_ORDER, PriceStore, quarantine_untimed
from kilohour.risk.metrics import HOURLY_RISK, day_is_complete, price_bar
from kilohour.schema import HOUR_KEY, INPUT_SCHEMAS, MARKET, PRICE, PRICES, TIME
from kilohour.session import run_concurrently
from kilohour.sources.folders import Folder
from kilohour.sources.tables import Table, TableSpec
from kilohour.streaming.inboxes import batch_writer, update_writer

DAILY_BARS = TableSpec("daily_bars", (MARKET, "day"), "day", "year")
LATEST_PRICES = TableSpec("latest_prices", HOUR_KEY, TIME)


def upsert_daily_bars(prices: DataFrame, root: Folder) -> DataStreamWriter:
    """Upsert the bar for each day with new prices. State is a few values per market and day."""
    bars = (
        prices.where(col(TIME).isNotNull())
        .groupBy(MARKET, day_of(col(TIME)).alias("day"))
        .agg(
            count(PRICE).alias("n_prices"),
            *(aggregate.alias(name) for name, aggregate in price_bar().items()),
            day_is_complete().alias("is_complete"),
        )
    )
    return update_writer(bars, root, "daily_bars", Table(root, DAILY_BARS).upsert)


def upsert_latest_prices(updates: DataFrame, root: Folder) -> DataStreamWriter:
    """Deduplicate by `update_id`, then upsert each hour's latest update and version count."""
    # Each update with a null timestamp gets its own group, so it is quarantined intact.
    null_time_key = when(col(TIME).isNull(), col("update_id")).alias("stray")
    latest_updates = (
        updates.dropDuplicates(["update_id"])
        .groupBy(*HOUR_KEY, null_time_key)
        .agg(
            F.max(struct(*VERSION_ORDER, *PRICES)).alias("winner"),
            count("*").alias("n_versions"),
        )
        .select(
            *HOUR_KEY,
            *(f"winner.{name}" for name in (*PRICES, *VERSION_ORDER)),
            "n_versions",
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = batch_df.where(col(TIME).isNotNull())
        batch_updates = batch_df.select(INPUT_SCHEMAS["price_updates"].names)
        run_concurrently(
            root.spark,
            lambda: Table(root, LATEST_PRICES).upsert(valid_df, label),
            lambda: quarantine_untimed(batch_updates, root, label),
        )

    return update_writer(latest_updates, root, "latest_prices", process_batch)


def upsert_hourly_risk(updates: DataFrame, root: Folder) -> DataStreamWriter:
    """Apply updates to the prices stored under `root` and recompute risk for the affected hours."""
    price_store = PriceStore(root)
    risk_table = Table(root, HOURLY_RISK)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        price_store.apply(batch_df, label)
        risk_table.upsert(price_store.restated_hourly_risk(label), label)

    return batch_writer(updates, root, "hourly_risk", process_batch)
