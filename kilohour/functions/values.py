"""Null handling and small arithmetic helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    collect_list,
    expr,
    greatest,
    isnan,
    lit,
    ltrim,
    size,
    sort_array,
    struct,
    when,
)

# Differences up to this size are treated as floating-point rounding error.
FLOAT_TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def blank_to_null(value: Column) -> Column:
    """Replace empty or space-only strings with null."""
    return when(ltrim(value) != "", value)


def normalize_city_name(name: Column) -> Column:
    """Trim leading spaces and convert blank names to null. Preserve case and trailing spaces."""
    return blank_to_null(ltrim(name))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike `dropna`, this can be pushed down through joins."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def collect_in_order(sort_key: Column, value: Column) -> Column:
    """Collect values, including nulls, in `sort_key` order. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(sort_key, value.alias("value"))))["value"]


def last_elements(values: Column, count: int) -> Column:
    """Return the last `count` elements of an array, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)
