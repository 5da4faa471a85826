"""Statistical tests of whether a token is a uniformly random string, as native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    create_map,
    exp,
    greatest,
    instr,
    least,
    lit,
    log,
    octet_length,
    regexp_replace,
    sequence,
    signum,
    sort_array,
    split,
    sqrt,
    transform,
    when,
)

from kilohour.llm.spans import let

# Ordered from smallest to largest alphabet, because encoding detection takes the first match.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_CHARACTER_CLASSES = ("0-9", "A-Z", "a-z", "+/_-")
_MIN_P_VALUE = 1e-30


def detect_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null if none does."""
    return coalesce(
        *(
            when(token.rlike(rf"\A[{re.escape(alphabet)}]*+\z"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the token's p-value under the null hypothesis of independent, uniform characters.

    Uses Fisher's method to combine chi-squared tests on characters and on character classes, a
    runs test and a serial correlation test. Pooling characters into classes keeps the expected
    counts large enough to be meaningful for short tokens.
    """
    alphabet_map = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )

    def compute_p_value(alphabet: Column) -> Column:
        size = octet_length(alphabet).cast("double")

        def combine_tests(values: Column) -> Column:
            return _fisher_combined_p_value(
                uniformity_test(values, size),
                character_class_test(token, alphabet),
                runs_test(values, size),
                serial_correlation_test(values, size),
            )

        return let(
            transform(split(token, ""), lambda c: instr(alphabet, c) - 1), combine_tests
        )

    return let(alphabet_map[encoding], compute_p_value)


def uniformity_test(values: Column, size: Column) -> Column:
    """Return the p-value of a chi-squared test of uniformity over `size` symbols.

    The values are sorted so that their squared counts can be summed in a single pass.
    """

    def accumulate_squares(acc: Column, value: Column) -> Column:
        run_length = when(value == acc[0], acc[1]).otherwise(0.0)
        return array(value, run_length + 1, acc[2] + 2 * run_length + 1)

    length = F.size(values)
    sum_of_squares = aggregate(
        sort_array(values), lit([-1.0, 0.0, 0.0]), accumulate_squares
    )[2]
    return _chi_squared_tail(sum_of_squares * size / length - length, size - 1)


def character_class_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a chi-squared test on digit, uppercase, lowercase and symbol counts.

    Classes that do not occur in the alphabet are excluded.
    """

    def count_chars(text: Column, char_class: str) -> Column:
        return octet_length(regexp_replace(text, f"[^{char_class}]++", ""))

    counts = array(
        *(
            array(count_chars(token, c), count_chars(alphabet, c))
            for c in _CHARACTER_CLASSES
        )
    )

    def add_deviation(acc: Column, cell: Column) -> Column:
        expected = cell[1] / F.length(alphabet) * F.length(token)
        return acc + F.pow(cell[0] - expected, 2) / expected

    def compute_p_value(cells: Column) -> Column:
        return _chi_squared_tail(
            aggregate(cells, lit(0.0), add_deviation), F.size(cells) - 1
        )

    return let(F.filter(counts, lambda cell: cell[1] > 0), compute_p_value)


def runs_test(values: Column, size: Column) -> Column:
    """Return the p-value of a runs test on values above and below the alphabet's midpoint."""
    return _neighbour_test(
        transform(values, lambda value: signum(value - (size - 1) / 2))
    )


def serial_correlation_test(values: Column, size: Column) -> Column:
    """Return the p-value of a lag-1 serial correlation test on the symbol values."""

    def standardise(stddev: Column) -> Column:
        return transform(values, lambda value: (value - (size - 1) / 2) / stddev)

    return _neighbour_test(let(sqrt((size * size - 1) / 12), standardise))


def _neighbour_test(standardised: Column) -> Column:
    """Return the p-value of a two-sided z-test on the products of adjacent values.

    If the values are independent with mean 0 and variance 1, each product also has mean 0 and
    variance 1.
    """

    def compute_p_value(scores: Column) -> Column:
        num_pairs = F.size(scores) - 1
        product_sum = aggregate(
            sequence(lit(1), num_pairs),
            lit(0.0),
            lambda acc, i: acc + scores[i - 1] * scores[i],
        )
        return 2 * _normal_tail(F.abs(product_sum) / sqrt(num_pairs))

    return let(standardised, compute_p_value)


def _fisher_combined_p_value(*p_values: Column) -> Column:
    """Combine p-values using Fisher's method.

    The statistic is chi-squared with two degrees of freedom per test, so its tail probability has
    a closed form.
    """

    def compute_p_value(half_statistic: Column) -> Column:
        series = lit(1.0)
        for order in range(len(p_values) - 1, 0, -1):
            series = 1 + series * half_statistic / order
        return least(exp(-half_statistic) * series, lit(1.0))

    return let(
        -sum(log(greatest(p, lit(_MIN_P_VALUE))) for p in p_values), compute_p_value
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.0002 with Page's logistic formula."""
    return let(z_score, lambda z: 1 / (1 + exp(1.5976 * z * (1 + 0.04417 * z * z))))
