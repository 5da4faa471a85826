"""Upsert price updates into the price table and restate the affected risk metrics.

As in batch cleaning, each step runs under a commit label and is safe to retry after a failure.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, desc, explode, lit, sequence, struct

from kilohour.functions.clock import day_of
from kilohour.operators.rows import first_per_key
from kilohour.risk.frames import DAILY, HOURLY_LOOKBACK
from kilohour.risk.metrics import daily_risk, hourly_risk
from kilohour.schema import HOUR_KEY, MARKET, PRICES, TIME
from kilohour.session import run_concurrently
from kilohour.sources.folders import Folder
from kilohour.sources.tables import Table, TableSpec

PRICE_TABLE = TableSpec("prices", HOUR_KEY, TIME)
UNTIMED_UPDATES = TableSpec("quarantine/price_updates_without_time", ("update_id",))

# Columns that order the versions of an hourly record. The highest version takes precedence.
VERSION_ORDER = ("published_at", "update_id")

# Gives about three million rows per bucket per month, which is a good file size.
MARKETS_PER_BUCKET = 4096

_DAY_KEY = [MARKET, DAILY.column]


def quarantine_untimed(updates_df: DataFrame, root: Folder, label: str) -> None:
    """Quarantine updates with a null timestamp, deduplicating repeated deliveries."""
    Table(root, UNTIMED_UPDATES).upsert(
        updates_df.where(col(TIME).isNull()).distinct(), label
    )


class PriceStore:
    """Price table that stores each row's version, so updates can be applied in any order."""

    def __init__(self, root: Folder) -> None:
        self.table = Table(root, PRICE_TABLE)
        self._root = root

    def load(
        self, history_df: DataFrame, markets_per_bucket: int = MARKETS_PER_BUCKET
    ) -> None:
        """Overwrite the table with unversioned history rows, which any update supersedes.

        Data is partitioned by month and market bucket, so a correction reads only its partition.
        """
        num_markets = history_df.select(MARKET).distinct().count()
        num_buckets = max(1, math.ceil(num_markets / markets_per_bucket))
        null_version_cols = {
            "published_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
        }
        valid_df = history_df.where(col(TIME).isNotNull()).select(*HOUR_KEY, *PRICES)
        self.table.replace(valid_df.withColumns(null_version_cols), buckets=num_buckets)

    def apply(self, updates_df: DataFrame, label: str) -> None:
        """Upsert each hour's latest update, unless the same or a newer version is stored."""
        valid_df = updates_df.where(col(TIME).isNotNull()).select(
            *HOUR_KEY, *PRICES, *VERSION_ORDER
        )
        latest_df = first_per_key(
            valid_df, HOUR_KEY, [desc(name) for name in VERSION_ORDER]
        )
        stored_df = self.table.read(self.table.periods_of(valid_df), before=label)
        stored_df = stored_df.where(col("update_id").isNotNull())
        stored_version, update_version = (
            struct(*(df[c] for c in VERSION_ORDER)) for df in (stored_df, latest_df)
        )
        is_stale = [
            *(stored_df[c] == latest_df[c] for c in HOUR_KEY),
            stored_version >= update_version,
        ]
        run_concurrently(
            self._root.spark,
            lambda: self.table.upsert(
                latest_df.join(stored_df, is_stale, "left_anti"), label
            ),
            lambda: quarantine_untimed(updates_df, self._root, label),
        )

    def restated_daily_risk(self, label: str) -> DataFrame:
        """Recompute daily risk for days whose price bar or window frame changed under `label`."""
        changed_df = self.table.written(label)
        lookback_days = DAILY.lookback.days
        prices_df = self._prices_on(
            _expand_market_days(changed_df, lookback_days, lookback_days)
        )
        return daily_risk(prices_df).join(
            _expand_market_days(changed_df, 0, lookback_days), _DAY_KEY, "left_semi"
        )

    def restated_hourly_risk(self, label: str) -> DataFrame:
        """Recompute hourly risk for hours whose window frame changed under `label`."""
        changed_df = self.table.written(label)
        lookback_days = HOURLY_LOOKBACK.days + 1
        risk_df = hourly_risk(
            self._prices_on(
                _expand_market_days(changed_df, lookback_days, lookback_days)
            )
        )
        range_end = col(TIME) + lit(HOURLY_LOOKBACK)
        affected_ranges_df = changed_df.select(
            col(MARKET).alias("market"),
            col(TIME).alias("since"),
            range_end.alias("until"),
            explode(sequence(day_of(col(TIME)), day_of(range_end))).alias("on_day"),
        )
        join_condition = [
            col(MARKET) == col("market"),
            day_of(col(TIME)) == col("on_day"),
            col(TIME).between(col("since"), col("until")),
        ]
        return risk_df.join(affected_ranges_df, join_condition, "left_semi")

    def _prices_on(self, days_df: DataFrame) -> DataFrame:
        partitions = self.table.periods_of(
            days_df.withColumnRenamed(DAILY.column, TIME)
        )
        prices_df = self.table.read(partitions).withColumn(
            DAILY.column, day_of(col(TIME))
        )
        return prices_df.join(days_df, _DAY_KEY, "left_semi").drop(DAILY.column)


def _expand_market_days(df: DataFrame, days_before: int, days_after: int) -> DataFrame:
    """Return the distinct (market, day) pairs in the given inclusive range around each row."""
    days_df = df.select(MARKET, day_of(col(TIME)).alias("own_day")).distinct()
    offsets_df = days_df.withColumn(
        "shift", explode(sequence(lit(-days_before), lit(days_after)))
    )
    return offsets_df.select(
        MARKET, date_add("own_day", "shift").alias(DAILY.column)
    ).distinct()
