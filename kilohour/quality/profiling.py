"""Raw feed profiling: column statistics, missing values, city counts, and first and last rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from kilohour.functions.clock import parse_local_timestamp
from kilohour.functions.values import nan_to_null, blank_to_null
from kilohour.operators.rows import aggregate_and_unpivot, top_per_key, union_all
from kilohour.operators.series import SeriesSpec
from kilohour.schema import CITY, ENERGY, MARKET, PRICE, TIME, Feed
from kilohour.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Typical accuracy: 0.4% relative error for distinct counts and 0.1% rank error for quartiles.
_DISTINCT_SKETCH_BITS = 16
_QUANTILE_SKETCH_SIZE = 1_024
_SKETCH_MERGE_PARTITIONS = 64
_NAME_PREFIX_LENGTH = 4


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type and counts, treating null, NaN and blanks as missing."""
    dtypes = dict(df.dtypes)

    def build_column_stats(name: str) -> dict[str, Column]:
        value = col(f"`{name}`")
        if dtypes[name] == "string":
            value = blank_to_null(value)
        elif dtypes[name] in ("double", "float"):
            value = nan_to_null(value)
        return {
            "column_position": lit(df.columns.index(name) + 1),
            "data_type": lit(dtypes[name]),
            "row_count": count("*"),
            "present_count": count(value),
            "missing_count": count("*") - count(value),
        }

    return aggregate_and_unpivot(df, [], "column_name", df.columns, build_column_stats)


def approx_profile(df: DataFrame) -> DataFrame:
    """Profile each double column: exact count and range, approximate distinct count and quartiles.

    Runs in a single pass. Sketches are merged in two stages so that no task receives them all.
    """

    def build_sketch_aggregates(name: str) -> dict[str, Column]:
        value = nan_to_null(col(name))
        value_hash = when(value.isNotNull(), xxhash64(value))
        return {
            "n_values": count(value),
            "low": F.min(value),
            "high": F.max(value),
            "distinct": hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS),
            "quantiles": kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE),
        }

    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    salted_df = df.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
    sketches = aggregate_and_unpivot(
        salted_df, ["merger"], "column_name", double_columns, build_sketch_aggregates
    )
    # Placeholder rows keep every column in the result even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(double_columns)).alias("column_name")
    )
    merged_sketches = (
        sketches.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("n_values"), lit(0)).alias("n_values"),
            hll_sketch_estimate(hll_union_agg("distinct", True)).alias("n_distinct"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            kll_merge_agg_double("quantiles", _QUANTILE_SKETCH_SIZE).alias("quantiles"),
        )
    )
    quartiles = {
        name: when(
            col("n_values") > 0, kll_sketch_get_quantile_double("quantiles", lit(rank))
        )
        for name, rank in QUARTILES.items()
    }
    return merged_sketches.withColumns(quartiles).select(
        "column_name", "n_values", "n_distinct", "low", *QUARTILES, "high"
    )


def ranked_city_counts(weather_by_stage: dict[str, DataFrame]) -> DataFrame:
    """Count weather rows per city and rank cities by descending count per market and stage."""
    counts = union_all(
        df.groupBy(lit(stage).alias("stage"), MARKET, CITY).agg(
            count("*").alias("row_count")
        )
        for stage, df in weather_by_stage.items()
    )
    negated_count = (-col("row_count")).alias("rarity")
    prefix = substring(CITY, 1, _NAME_PREFIX_LENGTH).alias("prefix")
    series = SeriesSpec(
        (MARKET, "stage"), struct(negated_count, CITY), struct(negated_count, prefix)
    )
    named_city_counts = materialize(counts.where(blank_to_null(col(CITY)).isNotNull()))
    return series.with_columns(
        named_city_counts, {"city_rank": series.running_sum(lit(1))}
    )


def head_and_tail(df: DataFrame, feed: Feed, num_rows: int = 5) -> DataFrame:
    """Return each market's first and last raw rows in file order, with a per-market row index."""
    preview_df = df.select(
        MARKET,
        "seq",
        col(feed.time_column).alias("time_text"),
        (lit(None).cast("string") if feed == ENERGY else col(CITY)).alias(CITY),
        nan_to_null(col(PRICE if feed == ENERGY else "temp_max")).alias("reading"),
    )
    rank = col("rank").cast("long")
    head = top_per_key(preview_df, [MARKET], ["seq"], num_rows, "rank")
    tail = top_per_key(preview_df, [MARKET], [desc("seq")], num_rows, "rank")
    dfs_by_side = {
        "head": head.withColumn("row_index", rank - 1),
        "tail": tail.join(df.groupBy(MARKET).count(), MARKET).withColumn(
            "row_index", col("count") - rank
        ),
    }
    return union_all(
        side_df.select(
            MARKET,
            lit(side).alias("side"),
            "seq",
            "row_index",
            "time_text",
            parse_local_timestamp(col("time_text")).alias(TIME),
            CITY,
            "reading",
        )
        for side, side_df in dfs_by_side.items()
    )
