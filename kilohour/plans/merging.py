"""Incremental merges of new deliveries and price updates into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kilohour.etl.incremental import BatchCleaner, refresh_statistics
from kilohour.etl.tables import WEATHER_AGGREGATES, overlong_lines_table_spec
from kilohour.operators.series import SeriesSpec, series_by_arrival, series_by_delivery
from kilohour.plans.journal import Journal
from kilohour.risk.corrections import PriceStore
from kilohour.risk.metrics import DAILY_RISK, daily_risk
from kilohour.schema import MARKET, WEATHER, Feed
from kilohour.session import materialize_temporarily, run_concurrently
from kilohour.sources.deliveries import (
    overlong_lines,
    parse_deliveries,
    well_formed_rows,
)
from kilohour.sources.folders import Folder
from kilohour.sources.tables import Table, TableSpec

_FIRST_LOAD = "first_load"


class DeliveryMerge:
    """Merges delivered files into a feed's table and, for weather, refreshes its hourly statistics.

    Files are applied in merge order, then by `file_id` within a single merge.
    """

    def __init__(self, root: Folder, feed: Feed) -> None:
        self._root, self._feed = root, feed
        self._cleaner = BatchCleaner(root, feed)
        self._journal = Journal(root / f"state/{feed.name}_merges")
        self.table = self._cleaner.table
        self.statistics = Table(root, WEATHER_AGGREGATES)
        self.merged_files = Table(
            root, TableSpec(f"{feed.name}_merged_files", ("file_id",))
        )

    def load_once(self, feed_df: DataFrame) -> None:
        """Clean and store the feed, unless the initial load has already completed."""
        if not self._journal.finished():
            with self._journal.step(_FIRST_LOAD):
                self._add(feed_df, series_by_arrival(feed_df), _FIRST_LOAD)

    def merge(self, files: DataFrame) -> None:
        """Merge the files that have not been processed yet.

        Each merge records its file list first. If it is interrupted, the next call completes
        exactly that batch before processing any files that have arrived since.
        """
        if self.merged_files.holds(pending_label := self._journal.next_label("merge")):
            self._finish(files, pending_label)
        new_files = files.where(col("feed") == self._feed.name).select(
            "file_id", MARKET, "file_name"
        )
        if self.merged_files.exists():
            new_files = new_files.join(self.merged_files.read(), "file_id", "left_anti")
        if not new_files.isEmpty():
            label = self._journal.next_label("merge")
            self.merged_files.append(new_files, label)
            self._finish(files, label)

    def _finish(self, files: DataFrame, label: str) -> None:
        batch_files = files.join(
            self.merged_files.written(label), "file_id", "left_semi"
        )
        quarantine = Table(self._root, overlong_lines_table_spec(self._feed))
        with self._journal.step(label), materialize_temporarily(
            parse_deliveries(batch_files, self._feed)
        ) as parsed:
            valid_df = well_formed_rows(parsed)
            run_concurrently(
                self._root.spark,
                lambda: self._add(valid_df, series_by_delivery(valid_df), label),
                lambda: quarantine.append(overlong_lines(parsed), label),
            )

    def _add(self, df: DataFrame, series: SeriesSpec, label: str) -> None:
        self._cleaner.add(df, series, label)
        if self._feed == WEATHER:
            refresh_statistics(self.table, self.statistics, label)


class PriceMerge:
    """Upserts price updates into the stored prices and optionally maintains their daily risk."""

    def __init__(self, root: Folder, with_daily_risk: bool = False) -> None:
        self._book = PriceStore(root)
        self._journal = Journal(root / "state/price_merges")
        self._with_daily_risk = with_daily_risk
        self.prices = self._book.table
        self.daily_risk = Table(root, DAILY_RISK)

    def load_once(self, history: DataFrame) -> None:
        """Initialize the price table and, if enabled, the daily risk table, unless they exist."""
        if not self.prices.exists():
            self._book.load(history)
        if self._with_daily_risk and not self.daily_risk.exists():
            self.daily_risk.replace(daily_risk(self.prices.read()))

    def merge(self, updates: DataFrame) -> None:
        """Complete any interrupted merge, then apply the updates."""
        if self.prices.holds(pending_label := self._journal.next_label("merge")):
            self._merge(updates, pending_label)
        self._merge(updates, self._journal.next_label("merge"))

    def _merge(self, updates: DataFrame, label: str) -> None:
        with self._journal.step(label):
            self._book.apply(updates, label)
            if self.daily_risk.exists():
                self.daily_risk.upsert(self._book.restated_daily_risk(label), label)
