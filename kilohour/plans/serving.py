"""Serving layer for analysts and dashboards: catalog tables and the market outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from kilohour.etl.joining import build_complete_features, join_mean_weather
from kilohour.etl.loading import read_loaded_table
from kilohour.etl.tables import ENERGY_WEATHER
from kilohour.forecast.model import PriceModel
from kilohour.forecast.outlook import predict_next_hour
from kilohour.operators.rows import first_per_key
from kilohour.risk import metrics
from kilohour.schema import FEEDS, MARKET, PRICE, TIME
from kilohour.session import run_for_each
from kilohour.sources.catalog import CatalogDatabase
from kilohour.sources.database import Database
from kilohour.sources.folders import Folder
from kilohour.sources.tables import TableSpec, overwrite_table

MARKET_OUTLOOK = TableSpec("market_outlook", (MARKET,))

# Dashboard query on the catalog tables: each joined hour with its hourly, daily and weekly risk.
HOURS_WITH_RISK_SQL = """
SELECT j.market_id, j.date_time, j.price_actual, j.total_load_actual,
       j.total_renewable_generation, j.avg_temp,
       h.volatility_1d, h.var_95 AS var_hourly, h.cvar_95 AS cvar_hourly,
       d.volatility_7d, d.var_95 AS var_daily, d.cvar_95 AS cvar_daily,
       w.volatility_4w, w.var_95 AS var_weekly, w.cvar_95 AS cvar_weekly
FROM {energy_weather_data} AS j
LEFT JOIN {risk_metrics_hourly} AS h ON h.market_id = j.market_id AND h.date_time = j.date_time
LEFT JOIN {risk_metrics_daily} AS d ON d.market_id = j.market_id AND d.day = date(j.date_time)
LEFT JOIN {risk_metrics_weekly} AS w
    ON w.market_id = j.market_id AND w.week_start = trunc(date(j.date_time), 'week')
"""


def risk_tables(energy: DataFrame) -> dict[TableSpec, DataFrame]:
    return {
        metrics.HOURLY_RISK: metrics.hourly_risk(energy),
        metrics.DAILY_RISK: metrics.daily_risk(energy),
        metrics.WEEKLY_RISK: metrics.weekly_risk(energy),
    }


def derived_tables(energy: DataFrame, weather: DataFrame) -> dict[TableSpec, DataFrame]:
    return {ENERGY_WEATHER: join_mean_weather(energy, weather)} | risk_tables(energy)


def publish_tables(
    energy: DataFrame, weather: DataFrame, catalog: CatalogDatabase
) -> DataFrame:
    """Publish the joined and risk tables to the catalog and run `HOURS_WITH_RISK_SQL` on them."""
    spark = energy.sparkSession
    tables = derived_tables(energy, weather)
    run_for_each(spark, lambda spec: catalog.publish(spec, tables[spec]), tables)
    qualified_names = {spec.name: catalog.qualified(spec.name) for spec in tables}
    return spark.sql(HOURS_WITH_RISK_SQL.format_map(qualified_names))


def build_outlook(
    spark: SparkSession, source: str | Database, model_dir: str, output_dir: str
) -> DataFrame:
    """Rebuild the risk tables from loaded tables, and store each market's latest risk and forecast.

    The forecast is null for markets that lack a full window of usable rows or scaling bounds.
    """
    root = Folder(spark, output_dir)
    model = PriceModel.load(Folder(spark, model_dir))
    energy, weather = (read_loaded_table(spark, source, feed) for feed in FEEDS)
    risk = risk_tables(energy)
    stored_risk = dict(
        zip(
            risk,
            run_for_each(
                spark, lambda spec: overwrite_table(risk[spec], root, spec), risk
            ),
        )
    )

    def get_latest_risk(spec: TableSpec, period: str, *measures: str) -> DataFrame:
        tail_risk_columns = (
            col(f"{name}_95").alias(f"{name}_{period}") for name in ("var", "cvar")
        )
        df = stored_risk[spec].select(
            MARKET, spec.time_column, *measures, *tail_risk_columns
        )
        return first_per_key(df, [MARKET], [desc(spec.time_column)])

    forecasts = predict_next_hour(model, build_complete_features(energy, weather))
    outlook = (
        get_latest_risk(metrics.HOURLY_RISK, "hourly", PRICE, "volatility_1d")
        .withColumnRenamed(TIME, "last_time")
        .join(
            get_latest_risk(metrics.DAILY_RISK, "daily", "volatility_7d"),
            MARKET,
            "left",
        )
        .join(
            get_latest_risk(metrics.WEEKLY_RISK, "weekly", "volatility_4w"),
            MARKET,
            "left",
        )
        .join(
            forecasts.select(MARKET, "forecast_time", "predicted_price"), MARKET, "left"
        )
    )
    return overwrite_table(outlook, root, MARKET_OUTLOOK)
