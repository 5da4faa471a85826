"""Train a separate small LSTM for each market, in parallel across markets."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, col, count, lit, pmod, sqrt, xxhash64

from kilohour.forecast.lstm import Architecture, Network
from kilohour.forecast.optimizer import Learner, TrainingSettings
from kilohour.forecast.samples import (
    SAMPLE_COLUMNS,
    TEST,
    TRAIN,
    ForecastData,
    SampleBatch,
    sample_count,
)
from kilohour.forecast.scaling import element_for
from kilohour.forecast.scoring import squared_error
from kilohour.functions.values import integer_divide
from kilohour.operators.batches import flat_values, map_batches, append_columns
from kilohour.operators.segments import SEGMENT, repartition_segments
from kilohour.schema import MARKET, PRICE
from kilohour.session import (
    materialize,
    materialize_temporarily,
    create_local_dataframe,
    materialize_partitioned,
    task_slots,
)
from kilohour.sources.folders import Folder
from kilohour.sources.tables import Table, TableSpec

MARKET_MODELS = TableSpec("market_models", (MARKET,))

_STATE_SCHEMA = f"{MARKET} long, state array<float>"
_MODEL_KEY_COLUMNS = [MARKET, "train_samples", "checksum", "settings"]
# Market sizes are skewed, so many short tasks finish a wave faster than one task per slot.
_TASKS_PER_MARKET, _TASKS_PER_SLOT = 4, 16


@dataclass(frozen=True)
class MarketModels:
    """Trains missing models in waves (groups of markets), saving each wave when it completes.

    Each market is trained with standard Adam. An epoch iterates over its samples in chunks of at
    most `chunk_segments` segments. A task loads one part of at most `chunks_per_task` chunks, so a
    single-part market runs all epochs in one task. Larger markets checkpoint their training state
    to a table between parts, which yields the same weights. All markets in a wave have the same
    number of parts.
    """

    architecture: Architecture = Architecture(hidden_size=16, num_layers=1)
    settings: TrainingSettings = TrainingSettings(epochs=20, learning_rate=0.01)
    chunk_segments: int = 256
    markets_per_slot: int = 32
    chunks_per_task: int = 8

    def update(self, data: ForecastData, root: Folder) -> DataFrame:
        """Train any missing models and return each market's stored weights, bounds and settings.

        A stored model is reused only if it was trained on the same samples with the same settings.
        """
        spark = root.spark
        table = Table(root, MARKET_MODELS)
        segments_df = materialize(
            data.segments(TRAIN).select(MARKET, "split", SEGMENT, *SAMPLE_COLUMNS)
        )
        chunk_settings = {"chunk_segments": self.chunk_segments}
        settings_json = json.dumps(
            asdict(self.architecture) | asdict(self.settings) | chunk_settings
        )
        required_df = segments_df.groupBy(MARKET).agg(
            F.sum(sample_count()).alias("train_samples"),
            bit_xor(xxhash64(SEGMENT, *SAMPLE_COLUMNS)).alias("checksum"),
            ceil(count("*") / self.chunk_segments).alias("chunks"),
            lit(settings_json).alias("settings"),
        )
        missing_df = (
            required_df.join(table.read(), _MODEL_KEY_COLUMNS, "left_anti")
            if table.exists()
            else required_df
        )
        missing_df = materialize(self._in_waves(missing_df.join(data.bounds, MARKET)))
        train_df = segments_df.join(
            missing_df.select(MARKET, "chunks", "parts", "wave"), MARKET
        )
        train_df = train_df.withColumn("chunk", col(SEGMENT) % col("chunks")).drop(
            "chunks"
        )
        train_df = train_df.withColumn(
            "part", integer_divide(col("chunk"), self.chunks_per_task)
        )
        with (
            materialize_partitioned(
                missing_df.drop("chunks"), "parts", "wave"
            ) as read_markets,
            materialize_partitioned(train_df, "parts", "wave", "part") as read_part,
        ):
            waves = sorted(missing_df.groupBy("parts", "wave").count().collect())
            for num_parts, wave, num_markets in waves or [(0, 0, 0)]:
                num_tasks = min(
                    _TASKS_PER_MARKET * num_markets, _TASKS_PER_SLOT * task_slots(spark)
                )
                with ExitStack() as exit_stack:
                    read_wave_part = partial(read_part, num_parts, wave)
                    weights_df = self._train(
                        spark, read_wave_part, num_parts, num_tasks, exit_stack
                    )
                    table.upsert(weights_df.join(read_markets(num_parts, wave), MARKET))
        return table.read().join(required_df, _MODEL_KEY_COLUMNS, "left_semi")

    def test_errors(self, data: ForecastData, models_df: DataFrame) -> DataFrame:
        """Return each market's test RMSE for its model and for a training-mean baseline."""
        architecture = self.architecture

        def compute_squared_errors(batch: pa.RecordBatch) -> pa.RecordBatch:
            model_errors, baseline_errors = [], []
            for index, (weights, mean) in enumerate(
                zip(batch["parameters"], batch["train_mean"])
            ):
                samples = SampleBatch.of(batch.slice(index, 1))
                network = Network(architecture, weights.values.to_numpy())
                model_errors.append(squared_error(network, samples))
                baseline_errors.append(
                    np.sum((samples.labels.astype(np.float64) - mean.as_py()) ** 2)
                )
            sample_counts = batch.select([MARKET, "train_samples", "n"])
            return append_columns(
                sample_counts, model=model_errors, baseline=baseline_errors
            )

        means_df = data.train_means().select(
            MARKET, element_for("means", PRICE).alias("train_mean")
        )
        market_params_df = models_df.select(MARKET, "train_samples", "parameters").join(
            means_df, MARKET
        )
        columns = [MARKET, SEGMENT, sample_count().alias("n"), *SAMPLE_COLUMNS]
        squared_errors_df = map_batches(
            repartition_segments(
                data.segments(TEST).select(columns).join(market_params_df, MARKET)
            ),
            compute_squared_errors,
            f"{MARKET} long, train_samples long, n int, model double, baseline double",
        )
        return squared_errors_df.groupBy(MARKET, "train_samples").agg(
            F.sum("n").alias("test_samples"),
            sqrt(F.sum("model") / F.sum("n")).alias("test_rmse"),
            sqrt(F.sum("baseline") / F.sum("n")).alias("baseline_rmse"),
        )

    def _in_waves(self, markets_df: DataFrame) -> DataFrame:
        wave_size = self.markets_per_slot * task_slots(markets_df.sparkSession)
        markets_df = markets_df.withColumn(
            "parts", ceil(col("chunks") / self.chunks_per_task)
        )
        wave_counts_df = markets_df.groupBy("parts").agg(
            ceil(count("*") / wave_size).alias("waves")
        )
        wave = pmod(xxhash64(MARKET), "waves")
        return (
            markets_df.join(wave_counts_df, "parts")
            .withColumn("wave", wave)
            .drop("waves")
        )

    def _train(
        self,
        spark: SparkSession,
        read_part: Callable[[int], DataFrame],
        num_parts: int,
        num_tasks: int,
        exit_stack: ExitStack,
    ) -> DataFrame:
        """Train one wave and return its weights. Consecutive passes over a part share a task."""
        states_df = create_local_dataframe(spark, [], _STATE_SCHEMA)
        schedule = product(range(self.settings.epochs), range(num_parts))
        for part, passes in groupby(schedule, itemgetter(1)):
            updated_df = self._after_passes(
                states_df, read_part(part), [epoch for epoch, _ in passes], num_tasks
            )
            states_df = exit_stack.enter_context(materialize_temporarily(updated_df))
        parameters = F.slice("state", 1, self.architecture.n_parameters)
        return states_df.select(MARKET, parameters.alias("parameters"))

    def _after_passes(
        self,
        states_df: DataFrame,
        segments_df: DataFrame,
        epochs: Sequence[int],
        num_tasks: int,
    ) -> DataFrame:
        settings = self.settings
        initial_network = Network.random(self.architecture, self.settings.seed)

        def train_market(part: pa.Table, previous_state: pa.Table) -> pa.Table:
            learner = Learner.starting_from(initial_network)
            if previous_state.num_rows:
                learner = Learner(
                    initial_network.architecture, flat_values(previous_state["state"])
                )
            chunks = {
                chunk: SampleBatch.of(
                    part.filter(pc.equal(part["chunk"], chunk)).sort_by(SEGMENT)
                )
                for chunk in sorted(part["chunk"].unique().to_pylist())
            }
            for epoch, chunk in product(epochs, chunks):
                rng = np.random.default_rng([settings.seed, epoch, chunk])
                learner, _ = learner.after_epoch(chunks[chunk], settings, rng)
            return pa.table({MARKET: part[MARKET][:1], "state": [learner.state]})

        grouped_segments, grouped_states = (
            df.repartition(num_tasks, MARKET).groupBy(MARKET)
            for df in (segments_df, states_df)
        )
        return grouped_segments.cogroup(grouped_states).applyInArrow(
            train_market, _STATE_SCHEMA
        )
