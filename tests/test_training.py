"""Tests for forecast model training."""

from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
import pytest
from kilohour.forecast.quantile import QuantileModel
from kilohour.schema import MODEL_FEATURES
from kilohour.session import create_local_dataframe
from kilohour.sources.tables import Table


def test_var_quantile_model_assigns_largest_weight_to_predictive_feature(spark):
    features = np.random.default_rng(0).random((600, 26))
    wind_speed = features[:, MODEL_FEATURES.index("avg_wind_speed")]
    labels = np.cumsum(np.append(0.5, 0.05 * (0.5 - wind_speed[:-1])))
    segment = (24, labels.tolist(), features.tolist())
    schema = "steps int, label array<float>, features array<array<float>>"
    model = QuantileModel.fit(create_local_dataframe(spark, [segment], schema))
    assert (
        max(MODEL_FEATURES, key=lambda name: abs(model.weights[name]))
        == "avg_wind_speed"
    )
    assert model.weights["avg_wind_speed"] < -2 and model.error_quantile > -0.5
