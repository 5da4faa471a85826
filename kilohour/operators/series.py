"""Skew-tolerant window functions for series that may be too long for one task.

A standard window sends all rows of a key to one task. This module splits a long series into
blocks of consecutive rows instead. The window is evaluated within each block, then combined with
state carried over from the other blocks, which is derived from one summary row per block. The
results match those of a standard window.

Splitting costs an extra pass, so it is only applied where needed: `series_by_arrival` and the other
`series_by_*` functions count the rows per market first and leave short series unsplit. For those
the plan is just a standard window, and later steps on the same key reuse its shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_element_at,
    when,
)

from kilohour.functions.clock import MICROSECOND, epoch_micros
from kilohour.functions.values import collect_in_order, last_elements, integer_divide
from kilohour.operators.rows import union_all
from kilohour.schema import MARKET, TIME
from kilohour.session import task_slots

BLOCK = "_block"
BLOCK_ROWS_SETTING = "spark.kilohour.blockRows"
DEFAULT_BLOCK_ROWS = 65_536
# Above this many long series, split every series instead of listing the long ones by ID.
MAX_LISTED = 1_000

_MAX_UNSPLIT_BLOCKS = 16
_MANY_MARKETS = 1_000
_LINES_PER_DELIVERY = 256
_OVERSIZED_BLOCK_FACTOR = 2


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed for block-wise evaluation.

    `local` is the result within one block. `summarize` builds a per-block aggregate, `inherit`
    builds a window expression over those summaries, and `combine` merges `local` with the
    inherited value.
    """

    local: Column
    summarize: Callable[[], Column]
    inherit: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are partitioned into series, ordered and split into blocks.

    `keys` identify a series and must not be null. `position` orders its rows without ties.
    `block` must be non-decreasing in `position`. `long_ids` lists the values of the first key
    whose series are split into blocks; None splits all series.
    """

    keys: tuple[str, ...]
    position: Column
    block: Column
    long_ids: tuple[object, ...] | None = None

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, SeriesSpec], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the short and long series separately and union the results.

        Short series then need one shuffle for the whole transform, however many the long ones need.
        """
        return union_all(transform(*part) for part in self.parts(rows))

    def parts(self, rows: DataFrame) -> list[tuple[DataFrame, SeriesSpec]]:
        """Split `rows` into short and long series, pairing each DataFrame with its spec."""
        if not self.long_ids:
            return [(rows, self)]
        return [
            (rows.where(~self._is_long()), replace(self, long_ids=())),
            (rows.where(self._is_long()), replace(self, long_ids=None)),
        ]

    def blocked(self, rows: DataFrame) -> DataFrame:
        """Add the block ID column if needed. Later steps preserve it and share a shuffle."""
        if self._whole or BLOCK in rows.columns:
            return rows
        # Wrap the ID in a struct so the single block of a short series has a non-null join key.
        return rows.withColumn(
            BLOCK, struct(when(self._is_long(), self.block).alias("id"))
        )

    def with_columns(
        self, rows: DataFrame, functions: Mapping[str, BlockWindowFunction]
    ) -> DataFrame:
        """Add or replace columns. Functions in the same call share one shuffle and one summary."""
        if self._whole:
            return rows.withColumns({name: f.local for name, f in functions.items()})
        blocked_df = self.blocked(rows)
        summary_df = (
            blocked_df.where(self._is_long())
            .groupBy(*self._block_key)
            .agg(*(f.summarize().alias(name) for name, f in functions.items()))
        )
        inherited_df = summary_df.select(
            *self._block_key,
            *(
                f.inherit(col(name)).alias(f"_inherited_{name}")
                for name, f in functions.items()
            ),
        )
        local_df = blocked_df.withColumns(
            {f"_local_{name}": f.local for name, f in functions.items()}
        )
        results = {
            name: f.combine(col(f"_local_{name}"), col(f"_inherited_{name}"))
            for name, f in functions.items()
        }
        output_cols = dict.fromkeys([*rows.columns, *functions])
        return (
            local_df.join(inherited_df, self._block_key, "left")
            .withColumns(results)
            .select(*output_cols)
        )

    def attach(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a one-row-per-series lookup to `rows`, replicating it per block for long series."""
        if self._whole:
            return rows.join(lookup_df, list(self.keys), how)
        blocked_df = self.blocked(rows)
        per_block_df = (
            blocked_df.select(self._block_key)
            .distinct()
            .join(lookup_df, list(self.keys))
        )
        joined_df = blocked_df.join(per_block_df, self._block_key, how)
        return joined_df if BLOCK in rows.columns else joined_df.drop(BLOCK)

    def first_in_block(self, *columns: str) -> Column:
        """Flag the first row per block and distinct `columns` value. Requires `blocked` rows."""
        window = Window.partitionBy(*dict.fromkeys([*self._block_key, *columns]))
        return row_number().over(window.orderBy(self.position)) == 1

    def last_value(self, value: Column) -> BlockWindowFunction:
        """Return the last non-null value up to and including the current row."""
        return BlockWindowFunction(
            local=F.last(value, ignorenulls=True).over(self._so_far),
            summarize=lambda: max_by(value, when(value.isNotNull(), self.position)),
            inherit=lambda last: F.last(last, ignorenulls=True).over(
                self._earlier_blocks()
            ),
            combine=coalesce,
        )

    def running_max(self, value: Column) -> BlockWindowFunction:
        """Return the running maximum, including the current row."""
        return BlockWindowFunction(
            local=F.max(value).over(self._so_far),
            summarize=lambda: F.max(value),
            inherit=lambda block_max: F.max(block_max).over(self._earlier_blocks()),
            combine=greatest,
        )

    def running_sum(self, value: Column) -> BlockWindowFunction:
        """Return the running sum, including the current row. `value` must not be null."""
        return BlockWindowFunction(
            local=F.sum(value).over(self._so_far),
            summarize=lambda: F.sum(value),
            inherit=lambda block_sum: F.sum(block_sum).over(self._earlier_blocks()),
            combine=lambda local, inherited: local + coalesce(inherited, lit(0)),
        )

    def row_index(self) -> BlockWindowFunction:
        """Return a contiguous, zero-based row index within each series."""
        local_index = row_number().over(self._ordered).cast("long") - 1
        return replace(self.running_sum(lit(1)), local=local_index)

    def lag(self, value: Column, offset: int = 1) -> BlockWindowFunction:
        """Return the value `offset` rows earlier, or null at the start of a series."""

        def collect_tail() -> Column:
            return last_elements(collect_in_order(self.position, value), offset)

        def merge_preceding_tails(tails: Column) -> Column:
            # Blocks are never empty, so the preceding `offset` blocks contain enough rows.
            preceding_tails = collect_list(tails).over(self._blocks(-offset, -1))
            return last_elements(flatten(preceding_tails), offset)

        def resolve_lag(local_lag: Column, preceding_values: Column) -> Column:
            inherited = try_element_at(preceding_values, local_lag["source"])
            return when(local_lag["source"] >= 0, local_lag["value"]).otherwise(
                inherited
            )

        local = F.lag(value, offset).over(self._ordered)
        if not self._whole:
            source_index = row_number().over(self._ordered) - 1 - offset
            local = struct(local.alias("value"), source_index.alias("source"))
        return BlockWindowFunction(
            local, collect_tail, merge_preceding_tails, resolve_lag
        )

    def first_value(self, value: Column) -> BlockWindowFunction:
        """Return the first non-null value of the entire series."""
        return BlockWindowFunction(
            local=F.first(value, ignorenulls=True).over(self._entire),
            summarize=lambda: min_by(value, when(value.isNotNull(), self.position)),
            inherit=lambda first: F.first(first, ignorenulls=True).over(self._blocks()),
            combine=lambda local, inherited: coalesce(inherited, local),
        )

    def total(self, value: Column) -> BlockWindowFunction:
        """Return the sum over the entire series."""
        return BlockWindowFunction(
            local=F.sum(value).over(self._entire),
            summarize=lambda: F.sum(value),
            inherit=lambda block_sum: F.sum(block_sum).over(self._blocks()),
            combine=lambda local, inherited: coalesce(inherited, local),
        )

    @property
    def _whole(self) -> bool:
        return self.long_ids == ()

    @property
    def _block_key(self) -> list[str]:
        return list(self.keys) if self._whole else [*self.keys, BLOCK]

    def _is_long(self) -> Column:
        if self.long_ids is None:
            return lit(True)
        return col(self.keys[0]).isin(list(self.long_ids))

    @cached_property
    def _ordered(self) -> WindowSpec:
        return Window.partitionBy(*self._block_key).orderBy(self.position)

    @cached_property
    def _so_far(self) -> WindowSpec:
        return self._ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def _entire(self) -> WindowSpec:
        return self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _blocks(
        self,
        start: int = Window.unboundedPreceding,
        end: int = Window.unboundedFollowing,
    ) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK).rowsBetween(start, end)

    def _earlier_blocks(self) -> WindowSpec:
        return self._blocks(Window.unboundedPreceding, -1)


def forward_fill(
    rows: DataFrame, series: SeriesSpec, columns: Iterable[str]
) -> DataFrame:
    """Fill nulls with each column's last non-null value. Leading nulls are left unfilled."""
    return series.with_columns(
        rows, {name: series.last_value(col(name)) for name in columns}
    )


def series_by_arrival(feed: DataFrame) -> SeriesSpec:
    """Build a spec that orders each market's rows by `seq`.

    Each block is a `seq` range sized to hold the target number of the market's rows on average.
    Oversized ranges are subdivided by `seq` itself, which is unique and so bounds the block size.
    """
    seq = col("seq")
    long_ids, block_rows = _find_skewed_markets(feed)
    block = fine = integer_divide(seq, block_rows)
    if long_ids != ():
        coarse = call_function("div", seq, _seq_block_width(feed, long_ids, block_rows))
        block = _split_oversized_blocks(
            feed, coarse, fine, _OVERSIZED_BLOCK_FACTOR * block_rows
        )
    return SeriesSpec((MARKET,), seq, block, long_ids)


def _seq_block_width(
    feed: DataFrame, long_ids: tuple[int, ...] | None, block_rows: int
) -> Column:
    """Return the width of a block's `seq` range for each skewed market.

    If there are too many to list, use the median width of the largest markets for all of them.
    """
    seq_span = F.max("seq").cast("double") - F.min("seq") + 1
    width = greatest(ceil(seq_span * block_rows / count("*")), lit(block_rows))
    stats_df = feed.groupBy(MARKET).agg(count("*").alias("size"), width.alias("width"))
    largest_df = stats_df.orderBy(desc("size"), MARKET).limit(
        len(long_ids or ()) or MAX_LISTED + 1
    )
    ids, _, widths = zip(*largest_df.collect())
    if long_ids is None:
        return lit(sorted(widths)[len(widths) // 2])
    ids, widths = (
        from_json(lit(json.dumps(items)), "array<long>") for items in (ids, widths)
    )
    return get(widths, array_position(ids, col(MARKET)).cast("int") - 1)


def _split_oversized_blocks(
    rows: DataFrame, coarse: Column, fine: Column, max_rows: int
) -> Column:
    """Build a block ID from the `coarse` ranges, subdividing those over `max_rows` by `fine`."""
    counts_df = rows.where(coarse.isNotNull()).groupBy(coarse, MARKET).count()
    oversized_df = counts_df.where(col("count") > max_rows).limit(MAX_LISTED + 1)
    range_ids = _sorted_ids_within_limit([row[0] for row in oversized_df.collect()])
    return struct(
        coarse, fine if range_ids is None else when(coarse.isin(*range_ids), fine)
    )


def series_by_delivery(lines: DataFrame) -> SeriesSpec:
    """Build a spec that orders each market's rows by `file_id` and `line_no`.

    Each block is a range of files. Oversized ranges are subdivided by file and line number.
    """
    long_ids, block_rows = _find_skewed_markets(lines)
    block = coarse = integer_divide(
        col("file_id"), max(1, block_rows // _LINES_PER_DELIVERY)
    )
    if long_ids != ():
        fine = struct("file_id", integer_divide(col("line_no"), block_rows))
        block = _split_oversized_blocks(lines, coarse, fine, block_rows)
    return SeriesSpec((MARKET,), struct("file_id", "line_no"), block, long_ids)


def series_by_time(rows: DataFrame, *subkeys: str) -> SeriesSpec:
    """Build a spec with one time-ordered series per market and `subkeys` value, such as the city.

    Blocks stay within the target size even with a reading every minute. `rows` is only counted, so
    it may be any table with at least as many rows per market, such as the raw feed.
    """
    long_ids, block_rows = _find_skewed_markets(rows)
    block = integer_divide(
        epoch_micros(col(TIME)), timedelta(minutes=block_rows) // MICROSECOND
    )
    return SeriesSpec((MARKET, *subkeys), col(TIME), block, long_ids)


def _find_skewed_markets(rows: DataFrame) -> tuple[tuple[int, ...] | None, int]:
    """Return the IDs of the markets to split and the rows per block. Runs one job over `market_id`.

    A market spanning only a few blocks is left unsplit if it cannot cause a straggler task: either
    it is well below the average rows per task, or a thousand others are as large. Block size grows
    with the square root of the longest series' length, so its summaries also fit in one task.
    """
    spark = rows.sparkSession
    block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    largest_df = (
        rows.groupBy(MARKET).count().orderBy(desc("count")).limit(MAX_LISTED + 1)
    )
    sizes = dict(largest_df.collect())
    half_task_rows = sum(sizes.values()) // (2 * task_slots(spark))
    baseline_rows = min(sizes.values()) if len(sizes) >= _MANY_MARKETS else 0
    max_rows = min(
        max(block_rows, half_task_rows, baseline_rows), _MAX_UNSPLIT_BLOCKS * block_rows
    )
    long_ids = _sorted_ids_within_limit(
        [market for market, size in sizes.items() if size > max_rows]
    )
    return long_ids, max(block_rows, math.isqrt(max(sizes.values(), default=0)))


def _sorted_ids_within_limit(ids: list[int]) -> tuple[int, ...] | None:
    return tuple(sorted(ids)) if len(ids) <= MAX_LISTED else None
