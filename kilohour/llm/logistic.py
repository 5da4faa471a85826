"""The logistic function and its inverse."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
