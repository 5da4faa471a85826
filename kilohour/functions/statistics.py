"""Statistical functions not built into Spark, mostly for numeric array columns."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    get,
    greatest,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from kilohour.functions.values import integer_divide


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the RMSE of the non-null errors."""
    return sqrt(avg(error * error))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: Column) -> Column:
    """Return the mean, or null if empty. Pass a column, as an expression is evaluated twice."""
    return try_divide(array_sum(values), size(values))


def moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the count `n`, `mean` and population `variance` over a group or window.

    Nulls are ignored, and all three fields are 0 if there are no values. If all values are equal,
    that value is used as the mean to avoid rounding error from summation, so the variance stays
    exactly 0 when groups are merged.
    """
    n, average, max_value, variance = (
        aggregate if window is None else aggregate.over(window)
        for aggregate in (F.count(value), avg(value), F.max(value), var_pop(value))
    )
    mean = when(variance == 0, max_value).otherwise(average)
    return _as_moments(n, coalesce(mean, lit(0.0)), coalesce(variance, lit(0.0)))


def merge_moments(first: Column, second: Column) -> Column:
    """Merge two groups' `moments`, avoiding catastrophic cancellation from sums of squares."""
    n = first["n"] + second["n"]
    delta = second["mean"] - first["mean"]
    weight = second["n"] / greatest(n, lit(1))
    variance = (1 - weight) * (
        first["variance"] + weight * delta * delta
    ) + weight * second["variance"]
    return _as_moments(n, first["mean"] + weight * delta, variance)


def sample_stddev(group: Column) -> Column:
    """Return the sample standard deviation from `moments`, or null for fewer than two values."""
    n = group["n"]
    return when(n > 1, sqrt(group["variance"] * n / (n - 1)))


def _as_moments(n: Column, mean: Column, variance: Column) -> Column:
    return struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))


def percentile_rank(count: Column, percent: Column | int) -> tuple[Column, Column]:
    """Return a percentile's zero-based index in sorted values and its interpolation fraction.

    Integer percents keep the arithmetic exact. Otherwise, rounding error could put a rank just
    below the value it falls on and exclude that value from the tail.
    """
    rank_hundredths = (count.cast("long") - 1) * percent
    return integer_divide(rank_hundredths, 100), (rank_hundredths % 100) / 100


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Linearly interpolate from `lower` to `upper`. Return exactly `lower` if they are equal."""
    return lower + fraction * (coalesce(upper, lower) - lower)


def sorted_percentile(values: Column, percent: Column | int) -> Column:
    """Return the linearly interpolated percentile of an ascending array, or null if it is empty."""
    index, fraction = percentile_rank(size(values), percent)
    index = index.cast("int")
    return interpolate(get(values, index), get(values, index + 1), fraction)
