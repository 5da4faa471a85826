"""Reference forecasts, computed one sample at a time from the output of the SQL definitions."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from kilohour.schema import MODEL_FEATURES, MODEL_MEASURES
from tests.comparing import run_reference_query

FEATURES = list(MODEL_FEATURES)
KEY = ["market_id", "date_time"]


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
    time_columns = pdf.select_dtypes("datetime").columns
    micros_pdf = pdf.astype(dict.fromkeys(time_columns, "datetime64[us]"))
    return pa.Table.from_pandas(micros_pdf, preserve_index=False)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@cache
def build_reference_forecast(data_dir: str) -> ReferenceForecast:
    return ReferenceForecast(data_dir)


class ReferenceForecast:
    def __init__(self, data_dir: str) -> None:
        def load_reference(name):
            return run_reference_query(name, data_dir).to_pandas()

        self.tensors = {
            row.tensor_name: row.weights.astype(float).reshape(row.n_rows, row.n_cols)
            for row in pd.read_parquet(f"{data_dir}/model_weights.parquet").itertuples()
        }
        self.rows = load_reference("split_rows").sort_values(KEY)
        bounds = load_reference("minmax_bounds").pivot(
            index="market_id", columns="measure"
        )
        self.low = bounds["low"]
        self.span = bounds["span"]
        samples = load_reference("sequence_windows").merge(
            self.rows[[*KEY, "price_actual"]]
        )
        self.samples = samples.assign(
            x=samples.x.map(lambda x: np.stack(x).astype(float)),
            y=samples.y.astype(float),
        ).sort_values(KEY)
        self.train_rows = self.rows[self.rows.split == "train"].groupby("market_id")
        self.train_means = (
            self.train_rows[list(MODEL_MEASURES)].mean() - self.low
        ) / self.span

    def of_split(self, split: str) -> pd.DataFrame:
        return self.samples[self.samples.split == split]

    def mean_baseline_rmse(self, samples: pd.DataFrame) -> float:
        return rmse(samples.y - samples.market_id.map(self.train_means.price_actual))

    def predict(self, window: np.ndarray) -> float:
        tensors = self.tensors
        for layer in (1, 2):
            bias = (tensors[f"b_input_{layer}"] + tensors[f"b_hidden_{layer}"])[:, 0]
            h, c, outputs = np.zeros(128), np.zeros(128), []
            for x in window:
                z = (
                    tensors[f"w_input_{layer}"] @ x
                    + tensors[f"w_hidden_{layer}"] @ h
                    + bias
                )
                i, f, g, o = z.reshape(4, -1)
                c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
                h = sigmoid(o) * np.tanh(c)
                outputs.append(h)
            window = outputs
        return (tensors["w_output"] @ h + tensors["b_output"]).item()

    def report(self, samples: pd.DataFrame, predicted) -> pd.DataFrame:
        low, span = (
            samples.market_id.map(bound.price_actual) for bound in (self.low, self.span)
        )
        return samples[KEY].assign(
            actual_scaled=samples.y,
            predicted_scaled=predicted,
            actual_price=samples.price_actual,
            predicted_price=low + predicted * span,
        )

    def scored(self) -> pd.DataFrame:
        test_samples = self.of_split("test")
        return self.report(test_samples, test_samples.x.map(self.predict))

    def after(self, market: int, history: pd.DataFrame) -> tuple[float, float]:
        """Return the scaled and unscaled next-hour prediction from a market's history."""
        low = self.low.loc[market]
        span = self.span.loc[market]
        window = (history[FEATURES][-24:] - low[FEATURES]) / span[FEATURES]
        scaled = self.predict(window.to_numpy(float))
        return scaled, low.price_actual + scaled * span.price_actual

    def next_hour(self) -> pd.DataFrame:
        forecasts = [
            (
                market,
                *history.date_time.iloc[[-24, -1]],
                history.date_time.iloc[-1] + pd.Timedelta(hours=1),
            )
            + self.after(market, history)
            for market, history in self.rows.groupby("market_id")
            if len(history) >= 24
        ]
        time_columns = ["window_start", "window_end", "forecast_time"]
        return pd.DataFrame(
            forecasts,
            columns=["market_id", *time_columns, "predicted_scaled", "predicted_price"],
        )

    def next_day(self) -> pd.DataFrame:
        forecasts = []
        for market, history in self.rows.groupby("market_id"):
            series = history.to_dict("records")
            for horizon in range(1, 25) if len(series) >= 30 else ():
                _, price = self.after(market, pd.DataFrame(series[-24:]))
                forecast_time = series[-1]["date_time"] + pd.Timedelta(hours=1)
                row = series[-24] | {
                    f"price_lag_{n}d": series[-n]["price_actual"] for n in (1, 7, 30)
                }
                difference = price - row["price_day_ahead"]
                series.append(
                    row
                    | {
                        "date_time": forecast_time,
                        "price_actual": price,
                        "price_difference": difference,
                    }
                )
                forecasts.append((market, horizon, forecast_time, price))
        columns = ["market_id", "horizon", "forecast_time", "predicted_price"]
        return pd.DataFrame(forecasts, columns=columns).astype({"horizon": "int32"})
