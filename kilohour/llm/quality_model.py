"""A calibrated logistic regression over hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kilohour.llm.arrays import to_list_array, owners, is_run_start, to_struct_array
from kilohour.llm.logistic import sigmoid
from kilohour.llm.words import TokenizedTexts, window_hashes

FEATURE_TYPE = "array<struct<bucket: int, value: float>>"

# Word unigrams, word bigrams and character trigrams each hash into a separate bucket range.
_FAMILY_BITS = 16
_BUCKET_BITS = _FAMILY_BITS + 2
_FOLDS = 3
_EPOCHS = 10
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket and an intercept, which give calibrated log-odds of good quality."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: pa.ListArray, labels: np.ndarray) -> QualityModel:
        """Average the models from three-fold cross-validation and calibrate on out-of-fold margins.

        If either class has no examples, return a model that predicts 0.5 for every text.
        """
        weights = np.zeros(1 << _BUCKET_BITS)
        intercept = 0.0
        if labels.all() or not labels.any():
            return cls(weights, intercept)
        split_indices = features.value_lengths().to_numpy().cumsum()[:-1]
        fields = (
            np.split(field.to_numpy(), split_indices)
            for field in features.flatten().flatten()
        )
        examples = list(zip(*fields, labels.tolist()))
        folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
        margins = np.zeros(len(labels))
        for fold in range(_FOLDS):
            fold_model = _descend(
                [examples[row] for row in np.flatnonzero(folds != fold)]
            )
            for row in np.flatnonzero(folds == fold):
                buckets, values, _ = examples[row]
                margins[row] = (
                    fold_model.weights[buckets] @ values + fold_model.intercept
                )
            weights += fold_model.weights / _FOLDS
            intercept += fold_model.intercept / _FOLDS
        slope, bias = _fit_platt_scaling(margins, labels)
        return cls(slope * weights, slope * intercept + bias)

    def probabilities(self, features: pa.ListArray) -> np.ndarray:
        buckets, values = (field.to_numpy() for field in features.flatten().flatten())
        text_indices = owners(features.value_lengths().to_numpy())
        margins = np.bincount(
            text_indices, self.weights[buckets] * values, len(features)
        )
        return sigmoid(margins + self.intercept)


def ngram_features(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray
) -> pa.ListArray:
    """Return each text's hash buckets with the square root of their relative frequency.

    Frequencies are per n-gram family, so each family has unit L2 norm regardless of text length.
    """
    bigram_text_indices, bigram_starts = words.windows(2)
    families = (
        (owners(words.counts), hashes >> (64 - _FAMILY_BITS)),
        (
            bigram_text_indices,
            window_hashes(hashes, 2)[bigram_starts] >> (64 - _FAMILY_BITS),
        ),
        _character_trigrams(texts),
    )
    keys = np.concatenate(
        [
            text_indices.astype(np.uint32) << _BUCKET_BITS
            | family_idx << _FAMILY_BITS
            | ngram_hashes.astype("u4")
            for family_idx, (text_indices, ngram_hashes) in enumerate(families)
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(is_run_start(keys))
    family_starts = np.arange(4 * len(texts) + 1, dtype=np.uint32) << _FAMILY_BITS
    totals = np.diff(np.searchsorted(keys, family_starts)).astype(np.float32)
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    keys = keys[run_starts]
    bounds = np.searchsorted(keys, family_starts)
    entries = to_struct_array(
        bucket=(keys & ((1 << _BUCKET_BITS) - 1)).view(np.int32),
        value=np.sqrt(counts / np.repeat(totals, np.diff(bounds))),
    )
    return to_list_array(entries, bounds[::4])


def _character_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    multiplier = np.uint32(0x9E3779B1)
    hashes = (
        (code_points[:-2] * multiplier ^ code_points[1:-1]) * multiplier
        ^ code_points[2:]
    ) * multiplier
    in_same_text = text_indices[:-2] == text_indices[2:]
    return text_indices[2:][in_same_text], hashes[in_same_text] >> (32 - _FAMILY_BITS)


def _descend(examples: Sequence[tuple[np.ndarray, np.ndarray, bool]]) -> QualityModel:
    """Minimise log loss with seeded SGD, decaying the learning rate linearly to zero."""
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    intercept = 0.0
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)])
    for row, learning_rate in zip(
        order, np.linspace(_LEARNING_RATE, 0, len(order), endpoint=False)
    ):
        buckets, values, label = examples[row]
        current_weights = weights.take(buckets)
        step = float(
            learning_rate * (label - sigmoid(current_weights @ values + intercept))
        )
        weights.put(buckets, current_weights + step * values)
        intercept += step
    return QualityModel(weights, intercept)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log-odds, weakly regularised towards identity."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([margins, np.ones_like(margins)])
    identity_params = np.array([1.0, 0.0])
    # The second derivative of the log loss is at most 1/4, so these steps never overshoot.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = identity_params
    for _ in range(1000):
        gradient = inputs.T @ (targets - sigmoid(inputs @ params)) - (
            params - identity_params
        )
        params = params + inv_hessian_bound @ gradient
    return float(params[0]), float(params[1])
