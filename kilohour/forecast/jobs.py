"""Jobs that prepare samples, train models and forecast prices.

"The saved model" is the one a training job wrote to `model_dir`. If `model_dir` is not set, the
network is loaded from the `model_weights` input table and scaling bounds are fitted on the feeds.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kilohour.etl.joining import (
    build_feature_frame,
    build_complete_features,
    weather_statistics,
)
from kilohour.etl.loading import read_cleaned_feeds, store_feeds
from kilohour.forecast import backtest, baselines, outlook, scoring
from kilohour.forecast.lstm import Architecture, Network
from kilohour.forecast.model import MODEL_FOLDER, PriceModel, network_from_table
from kilohour.forecast.optimizer import TrainingSettings
from kilohour.forecast.per_market import MarketModels
from kilohour.forecast.quantile import INPUTS, QuantileModel
from kilohour.forecast.samples import (
    SEQUENCE_LENGTH,
    TEST,
    TRAIN,
    VALIDATION,
    ForecastData,
    windows,
)
from kilohour.forecast.scaling import BOUNDS, bounds_by_measure
from kilohour.forecast.training import Trained, open_trainer
from kilohour.functions.statistics import root_mean_square
from kilohour.schema import HOUR_KEY, TIME
from kilohour.session import run_concurrently, create_local_dataframe
from kilohour.sources.folders import Folder
from kilohour.sources.inputs import read_input
from kilohour.sources.tables import TableSpec, output_folder, overwrite_table

log = logging.getLogger(__name__)

TEST_FORECASTS = TableSpec("test_forecasts", HOUR_KEY, TIME)
CHART_SAMPLES = 300
CANDIDATE_ARCHITECTURES = tuple(
    Architecture(units, layers) for layers in (1, 2) for units in (16, 32)
)


def _forecast_data_from_tables(
    energy_df: DataFrame, weather_df: DataFrame
) -> ForecastData:
    return ForecastData.from_features(
        build_feature_frame(energy_df, weather_statistics(weather_df))
    )


def _forecast_data_from_feeds(spark: SparkSession, data_dir: str) -> ForecastData:
    return _forecast_data_from_tables(*read_cleaned_feeds(spark, data_dir))


def _with_saved_bounds(data: ForecastData, root: Folder) -> ForecastData:
    return data.with_bounds(overwrite_table(data.bounds, root, BOUNDS))


def _load_model_and_data(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[PriceModel, ForecastData]:
    if model_dir:
        return PriceModel.load(
            Folder(spark, str(model_dir))
        ), _forecast_data_from_feeds(spark, data_dir)
    network, data = run_concurrently(
        spark,
        lambda: network_from_table(read_input(spark, data_dir, "model_weights")),
        lambda: _forecast_data_from_feeds(spark, data_dir),
    )
    return PriceModel(network, data.bounds), data


def _load_model_and_rows(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[PriceModel, DataFrame]:
    """Load the model and the complete feature rows.

    A model in `model_dir` includes its scaling bounds, so the rows need not be split or stored.
    """
    if model_dir:
        features_df = build_complete_features(*read_cleaned_feeds(spark, data_dir))
        return PriceModel.load(Folder(spark, str(model_dir))), features_df
    model, data = _load_model_and_data(spark, data_dir)
    return model, data.rows


def _save_model(
    result: Trained, data: ForecastData, settings: TrainingSettings, root: Folder
) -> PriceModel:
    """Return the trained model, saving it unless there was no training data."""
    model = PriceModel(
        result.network, data.bounds, asdict(settings), data.sequence_length
    )
    if result.history:
        model.save(root / MODEL_FOLDER)
    return model


def _train(
    data: ForecastData,
    architectures: Sequence[Architecture],
    settings: TrainingSettings,
    root: Folder,
) -> list[Trained]:
    with open_trainer(data.segments(TRAIN, VALIDATION), settings) as trainer:
        networks = [
            Network.random(architecture, settings.seed)
            for architecture in architectures
        ]
        return trainer.fit(networks, root / "training_state")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each market's complete rows chronologically into train, validation and test sets."""
    return _forecast_data_from_feeds(spark, data_dir).rows.select(
        *HOUR_KEY, "row_index", "split"
    )


def minmax_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save min-max bounds per market and measure, using rows before the test period."""
    data = _with_saved_bounds(
        _forecast_data_from_feeds(spark, data_dir), output_folder(spark, output_dir)
    )
    return bounds_by_measure(data.bounds)


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale all measures with the saved bounds, and inverse-transform the price as a check."""
    data = _with_saved_bounds(
        _forecast_data_from_feeds(spark, data_dir), output_folder(spark, output_dir)
    )
    return data.scaled_rows()


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 24 scaled feature rows, each labelled with the next price."""
    return windows(
        _forecast_data_from_feeds(spark, data_dir).segments(TRAIN, VALIDATION, TEST)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measure's out-of-range counts and mean shift in the test period."""
    return baselines.compute_feature_drift(_forecast_data_from_feeds(spark, data_dir))


def price_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(epochs=20),
    architecture: Architecture = Architecture(),
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Forecast end to end: write the tables, train and save the LSTM, and score the test period."""
    root = output_folder(spark, output_dir)
    data = _with_saved_bounds(
        _forecast_data_from_tables(*store_feeds(data_dir, root)), root
    )
    data = data.with_sequence_length(sequence_length)
    (result,) = _train(data, [architecture], settings, root)
    predictions_df = scoring.predict_test_period(
        _save_model(result, data, settings, root), data
    )
    if not result.history:
        return predictions_df.limit(0)
    saved_df = overwrite_table(predictions_df, root, TEST_FORECASTS)
    rmse = root_mean_square(col("predicted_scaled") - col("actual_scaled"))
    log.info("Test RMSE in scaled units: %s", saved_df.agg(rmse).first()[0])
    return saved_df


def lstm_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(epochs=10),
    architecture: Architecture = Architecture(),
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Train and save the LSTM, and report its train and validation RMSE per epoch.

    Rerunning an interrupted job with the same `output_dir` resumes from the last completed epoch.
    """
    root = output_folder(spark, output_dir)
    data = _with_saved_bounds(_forecast_data_from_feeds(spark, data_dir), root)
    data = data.with_sequence_length(sequence_length)
    (result,) = _train(data, [architecture], settings, root)
    _save_model(result, data, settings, root)
    return create_local_dataframe(
        spark,
        result.history,
        "epoch int, train_samples long, validation_samples long, "
        "train_rmse double, validation_rmse double",
    )


def lstm_size_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(
        epochs=6, batch_size=128, learning_rate=0.01
    ),
    architectures: Sequence[Architecture] = CANDIDATE_ARCHITECTURES,
) -> DataFrame:
    """Compare LSTM sizes by validation RMSE and save the best, preferring the smaller on ties."""
    root = output_folder(spark, output_dir)
    data = _with_saved_bounds(_forecast_data_from_feeds(spark, data_dir), root)
    candidates = {
        (
            result.history[-1].validation_rmse,
            architecture.num_layers,
            architecture.hidden_size,
        ): result
        for architecture, result in zip(
            architectures, _train(data, architectures, settings, root)
        )
        if result.history and result.history[-1].validation_samples
    }
    rows = []
    for (rmse, layers, units), result in candidates.items():
        last_epoch = result.history[-1]
        is_best = (rmse, layers, units) == min(candidates)
        rows.append(
            (
                units,
                layers,
                last_epoch.train_samples,
                last_epoch.validation_samples,
                rmse,
                is_best,
            )
        )
        if is_best:
            _save_model(result, data, settings, root)
    return create_local_dataframe(
        spark,
        rows,
        "hidden_size int, num_layers int, train_samples long, validation_samples long, "
        "validation_rmse double, is_best boolean",
    )


def lstm_per_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: MarketModels = MarketModels(),
) -> DataFrame:
    """Train, save and evaluate one LSTM per market. Reruns train only the missing models."""
    root = output_folder(spark, output_dir)
    data = _with_saved_bounds(_forecast_data_from_feeds(spark, data_dir), root)
    return models.test_errors(data, models.update(data, root))


def score_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every test sample with the saved model, in both scaled and price units."""
    return scoring.predict_test_period(
        *_load_model_and_data(spark, data_dir, model_dir)
    )


def saved_model_rmse(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's test RMSE per market and overall."""
    return scoring.prediction_errors(score_saved_model(spark, data_dir, model_dir))


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each market's first 300 test predictions for the forecast chart."""
    return scoring.predict_test_start(
        *_load_model_and_data(spark, data_dir, model_dir), CHART_SAMPLES
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure feature importance for the saved model by ablating one feature at a time."""
    return scoring.ablation_errors(*_load_model_and_data(spark, data_dir, model_dir))


def forecast_next_hour(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast each market's next-hour price with the saved model."""
    return outlook.predict_next_hour(*_load_model_and_rows(spark, data_dir, model_dir))


def forecast_next_day(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast the next 24 hours autoregressively with the saved model."""
    return outlook.predict_next_day(*_load_model_and_rows(spark, data_dir, model_dir))


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the network and per-market bounds as one model, then reload it and list its contents."""
    model, _ = _load_model_and_data(spark, data_dir)
    folder = output_folder(spark, output_dir) / MODEL_FOLDER
    model.save(folder)
    return PriceModel.load(folder).contents()


def naive_forecast_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive forecasts on the test samples as a benchmark for model error."""
    return baselines.evaluate_naive_forecasts(
        _forecast_data_from_feeds(spark, data_dir)
    )


def linear_price_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear model per market as a cheap baseline, and score the test set."""
    root = output_folder(spark, output_dir)
    data = _with_saved_bounds(_forecast_data_from_feeds(spark, data_dir), root)
    models_df = overwrite_table(
        baselines.fit_linear_models(data), root, baselines.LINEAR_MODELS
    )
    return baselines.predict_linear(models_df, data)


def forecast_value_at_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a 5% quantile model of the next price, and check for test-set VaR breaches."""
    root = output_folder(spark, output_dir)
    data = _with_saved_bounds(_forecast_data_from_feeds(spark, data_dir), root)
    model = QuantileModel.fit(data.segments(TRAIN, VALIDATION))
    if model is None:
        return (
            QuantileModel(dict.fromkeys(INPUTS, 0.0), 0.0)
            .predict(data.segments(TEST))
            .limit(0)
        )
    model.save(root / "quantile_model", data.bounds)
    return model.predict(data.segments(TEST))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining: fit on each market's history and score the following week."""
    return backtest.walk_forward(read_input(spark, data_dir, "price_history"))
