"""All people, addresses and numbers here are synthetic test data."""

from __future__ import annotations

import re

import numpy as np
from kilohour.llm.jobs import personal_data_report
from kilohour.llm.weak_labels import estimate_reliabilities, train_classifier


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_valid_card_number(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_valid_pii_matches(text):
    return {
        pii_type: [match for match in re.finditer(pattern, text) if is_valid(match[0])]
        for pii_type, (pattern, is_valid) in RULES.items()
    }


def generate_noisy_votes(accuracies, num_samples=20_000):
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], num_samples)
    is_correct = rng.random((num_samples, len(accuracies))) < accuracies
    return true_labels, np.where(is_correct, 1, -1) * true_labels[:, None] * (
        rng.random(is_correct.shape) < 0.6
    )


def test_reliabilities_are_recovered_without_labels():
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    patterns, counts = np.unique(
        generate_noisy_votes(accuracies)[1], axis=0, return_counts=True
    )
    np.testing.assert_allclose(
        estimate_reliabilities(patterns, counts), accuracies, atol=0.03
    )


def test_classifier_learns_features_unused_by_labeling_functions():
    true_labels, votes = generate_noisy_votes(np.array([0.95, 0.85, 0.8]))
    patterns, counts = np.unique(
        np.column_stack([votes, true_labels > 0]), axis=0, return_counts=True
    )
    (weights,) = train_classifier(
        patterns[:, :3], patterns[:, 3:], [2], counts
    ).feature_weights
    assert weights[0] < -0.2 and weights[1] > 0.2
