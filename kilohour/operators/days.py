"""Filter rows by market and day with a broadcast bitmap, avoiding a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    dayofmonth,
    lit,
    pmod,
    xxhash64,
)

from kilohour.functions.clock import day_of, month_of
from kilohour.schema import MARKET, TIME

SLOTS = 1 << 19


@dataclass(frozen=True)
class MarketDayBitmap:
    """An approximate set of the (market, day) pairs in a DataFrame.

    Each (market, month) is hashed to one of `SLOTS` slots holding one bit per day, so the bitmap is
    at most a few megabytes and can be broadcast. Hash collisions can cause false positives but
    never false negatives.
    """

    slots: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> MarketDayBitmap:
        """Build and collect the bitmap in one job, so using it never rescans `df`."""
        slots = df.groupBy(_slot().alias("_slot")).agg(
            bit_or(_day_bit()).alias("_days")
        )
        return cls(df.sparkSession.createDataFrame(slots.toArrow(), slots.schema))

    def inside(self, df: DataFrame) -> DataFrame:
        return self._matched(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `inside` filters out."""
        return self._matched(df, "left_anti")

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = (col("_slot") == _slot()) & (
            col("_days").bitwiseAND(_day_bit()) != 0
        )
        return df.join(broadcast(self.slots), join_condition, how)


def _slot() -> Column:
    return pmod(xxhash64(MARKET, month_of(col(TIME))), lit(SLOTS))


def _day_bit() -> Column:
    return call_function("shiftleft", lit(1), dayofmonth(day_of(col(TIME))) - 1)
