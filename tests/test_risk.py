"""Tests for risk metrics, with reference GARCH recursions for the volatility models."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from kilohour.risk import metrics, monitoring, volatility
from tests.comparing import collect_column


def simulate_garch_changes(count, alpha, beta, seed):
    variance, changes = 4.0, []
    for noise in np.random.default_rng(seed).normal(size=count):
        changes.append(noise * variance**0.5)
        variance = 4.0 * (1 - alpha - beta) + alpha * changes[-1] ** 2 + beta * variance
    return np.array(changes)


def garch_loss(changes, alpha, beta):
    """Return the mean loss and one-step-ahead variance for scalar or array parameters."""
    long_run_variance = np.mean(changes**2)
    variance, loss = long_run_variance + 0 * alpha, 0
    for change in changes:
        loss = loss + np.log(variance) + change**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * change**2 + beta * variance
        )
    return loss / len(changes), variance


def test_var_coverage_flags_only_miscalibrated_markets_with_clustered_breaches(spark):
    # Breaches cluster in full two-day periods: 5% of days in 100 markets and 20% in another 20.
    breach_pct_expr = "if(market_id < 100, 5, 20)"
    daily_df = spark.range(120 * 364).selectExpr(
        "id div 364 AS market_id",
        "date_add(date '2024-01-01', int(id % 364)) AS day",
        "array_repeat(1, 23) AS tested",
        f"if(pmod(xxhash64(id div 2), 100) < {breach_pct_expr}, tested, array()) AS shortfalls",
    )
    rejection_flags = collect_column(
        monitoring.var_coverage(daily_df), "is_rejected", "market_id"
    )
    assert sum(rejection_flags[:100]) <= 12 and sum(rejection_flags[100:]) >= 19
