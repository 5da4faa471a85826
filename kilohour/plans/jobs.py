"""Jobs that reload, rebuild or update the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from kilohour.etl.loading import extract_feed_files, store_feeds
from kilohour.etl.tables import ENERGY_WEATHER, cleaned_table_spec
from kilohour.forecast.model import MODEL_FOLDER, PriceModel, network_from_table
from kilohour.forecast.scaling import bounds_from_rows
from kilohour.operators.rows import union_all
from kilohour.operators.series import series_by_arrival, series_by_delivery
from kilohour.plans.merging import DeliveryMerge, PriceMerge
from kilohour.plans.reload import Reload
from kilohour.plans.serving import build_outlook, derived_tables, publish_tables
from kilohour.schema import ENERGY, MARKET, PRICE, WEATHER, Feed
from kilohour.session import run_for_each
from kilohour.sources.catalog import CatalogDatabase
from kilohour.sources.folders import Folder
from kilohour.sources.inputs import has_input, read_feed, read_input
from kilohour.sources.tables import Table, TableSpec, output_folder


def refresh_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run the daily full reload, from the delivered CSV files to the energy and weather tables."""
    files = read_input(spark, data_dir, "csv_files")
    output = output_folder(spark, output_dir)
    reload = Reload(
        _staging_folder(output, staging_dir),
        output,
        lambda feed, staging: extract_feed_files(files, feed, staging, output),
        series_by_delivery,
    )
    reload.run()
    return reload.summary()


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    stop_before: str | None = "load_energy",
) -> DataFrame:
    """Reload both tables from the feeds, skipping stages that have already completed.

    By default this also exercises restart recovery: the reload stops once before the `stop_before`
    stage, and a new run resumes it using only the state persisted in staging.
    """
    output = output_folder(spark, output_dir)

    def create_reload() -> Reload:
        return Reload(
            _staging_folder(output, staging_dir),
            output,
            lambda feed, staging: staging.replace(
                read_feed(spark, data_dir, feed).drop(*feed.unloaded_columns)
            ),
            series_by_arrival,
        )

    if stop_before:
        create_reload().resume(stop_before)
    reload = create_reload()
    reload.resume()
    return reload.summary()


def _staging_folder(output: Folder, staging_dir: str | None) -> Folder:
    return Folder(output.spark, str(staging_dir)) if staging_dir else output / "staging"


def full_market_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all six stored tables from the raw feeds and summarize each per market."""
    root = output_folder(spark, output_dir)
    derived = derived_tables(*store_feeds(data_dir, root))
    run_for_each(spark, lambda spec: Table(root, spec).replace(derived[spec]), derived)
    summary_measures = dict.fromkeys(derived, "cvar_95") | {
        cleaned_table_spec(ENERGY): PRICE,
        cleaned_table_spec(WEATHER): "avg_temp",
        ENERGY_WEATHER: "avg_temp",
    }
    return union_all(
        _summarize_table(root, spec, measure)
        for spec, measure in summary_measures.items()
    )


def _summarize_table(root: Folder, spec: TableSpec, measure: str) -> DataFrame:
    day = col(spec.time_column).cast("date")
    by_market = (
        Table(root, spec).read().groupBy(lit(spec.name).alias("table_name"), MARKET)
    )
    return by_market.agg(
        count("*").alias("row_count"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        avg(measure).alias("mean_value"),
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the joined and risk tables to the catalog and query each hour's risk with SQL."""
    root = output_folder(spark, output_dir)
    return publish_tables(*store_feeds(data_dir, root), CatalogDatabase(root, database))


def outlook_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each market's latest risk and next-hour forecast from loaded tables and a saved model.

    Any raw feeds in `data_dir` are loaded first. If `model_dir` is not set, a model is built from
    the `model_weights` and `model_bounds` tables and saved. The outlook reads only persisted data.
    """
    root = output_folder(spark, output_dir)
    if model_dir is None:
        network = network_from_table(read_input(spark, data_dir, "model_weights"))
        bounds = bounds_from_rows(read_input(spark, data_dir, "model_bounds"))
        PriceModel(network, bounds).save(root / MODEL_FOLDER)
        model_dir = (root / MODEL_FOLDER).path
    if has_input(spark, data_dir, ENERGY.input_name):
        store_feeds(data_dir, root)
        data_dir = root.path
    return build_outlook(spark, data_dir, model_dir, root.path)


def merge_energy_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new energy files into the stored energy table. The result matches a full reload."""
    return _merge_deliveries(spark, data_dir, output_dir, ENERGY).table.read()


def merge_weather_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new weather files into the stored table and refresh the affected statistics."""
    return _merge_deliveries(spark, data_dir, output_dir, WEATHER).statistics.read()


def _merge_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DeliveryMerge:
    merger = DeliveryMerge(output_folder(spark, output_dir), feed)
    merger.load_once(read_feed(spark, data_dir, feed))
    merger.merge(read_input(spark, data_dir, "csv_files"))
    return merger


def price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected prices, keeping the latest version for each hour."""
    merger = PriceMerge(output_folder(spark, output_dir))
    return _merge_prices(spark, data_dir, merger).prices.read().drop("published_at")


def risk_daily_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply price updates and recompute only the affected days of the daily risk table."""
    merger = PriceMerge(output_folder(spark, output_dir), with_daily_risk=True)
    return _merge_prices(spark, data_dir, merger).daily_risk.read()


def _merge_prices(spark: SparkSession, data_dir: str, merger: PriceMerge) -> PriceMerge:
    merger.load_once(read_input(spark, data_dir, "price_history"))
    merger.merge(read_input(spark, data_dir, "price_updates"))
    return merger
