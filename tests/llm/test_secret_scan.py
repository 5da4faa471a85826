"""All credentials here are synthetic test data."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql.functions import array, lit

from kilohour.llm import randomness
from kilohour.llm.jobs import secret_report

RULES = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def find_secret_matches(text):
    return {
        secret_type: [
            match for match in re.finditer(pattern, text) if len(match[1]) >= min_length
        ]
        for secret_type, (pattern, min_length) in RULES.items()
    }


def generate_random_tokens(count, lengths=(20, 32, 44, 80)):
    rng = random.Random(0)
    alphabets = list(randomness.ALPHABETS.values())
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice(lengths)))
        for _ in range(count)
    ]


def generate_identifiers(count):
    rng = random.Random(1)
    parts = "Abstract Buffer Client Default Factory Handler Manager Reader Stream Utf8".split()
    return [rng.choice(["", "_", "/"]).join(rng.sample(parts, 4)) for _ in range(count)]


def test_each_randomness_test_detects_its_target_pattern(spark):
    alphabet_size = lit(16.0)
    non_uniform = lit([0, 15, 15, 0] * 16)
    ascending = lit([n // 4 for n in range(64)])
    tests = (
        randomness.uniformity_test,
        randomness.runs_test,
        randomness.serial_correlation_test,
    )
    p_values = [
        test(values, alphabet_size)
        for values in (non_uniform, ascending)
        for test in tests
    ]
    (results,) = spark.range(1).select(array(*p_values)).first()
    assert [p < 0.001 for p in results] == [True, False, False, False, True, True]
