"""Check results that have no exact SQL reference against brute force or error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from tapemill.analytics import queries as analytics
from tapemill.monitoring import queries as monitoring
from tapemill.operators.quantiles import approximate_percentiles
from tests.compare import assert_rows_equal, connect, to_sorted_rows, run_reference_sql

RANK_ERROR = 0.005


def assert_percentiles(estimates, quantiles, values) -> None:
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(math.floor((quantile - RANK_ERROR) * count), 1)
        max_rank = min(math.ceil((quantile + RANK_ERROR) * count) + 1, count)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_large_group_percentiles_are_within_rank_error(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "1 key", "id * 7919 % 200000 value"
    )
    ((_, *estimates),) = to_sorted_rows(
        approximate_percentiles(df, ["key"], "value", (50, 99))
    )
    assert_percentiles(estimates, (0.5, 0.99), range(200_000))


def test_latency_percentiles(spark, data_dir):
    loads = run_reference_sql("timed_loads", data_dir).to_pandas()
    daily_latencies = dict(
        list(loads.groupby(["data_type", loads.ingested_at.dt.date]).latency_seconds)
    )
    rows = to_sorted_rows(monitoring.approx_latency_percentiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in daily_latencies.items()],
    )
    for row in rows:
        assert_percentiles(row[3:], (0.5, 0.95, 0.99), daily_latencies[row[:2]])


def test_volume_quantiles(spark, data_dir):
    bars = run_reference_sql("current_bars", data_dir).to_pandas().query("volume >= 0")
    volumes = dict(list(bars.groupby("symbol").volume))
    rows = to_sorted_rows(analytics.approx_volume_quantiles(spark, data_dir))
    exact_stats = [
        (symbol, len(values), values.max()) for symbol, values in volumes.items()
    ]
    assert_rows_equal([row[:3] for row in rows], exact_stats)
    for row in rows:
        assert_percentiles(row[3:], (0.5, 0.9, 0.99), volumes[row[0]])


def test_distinct_counts(spark, data_dir):
    exact_counts = connect(data_dir).execute("""
        SELECT kind, date_trunc(kind, ts)::DATE, count(*), count(DISTINCT symbol),
            count(DISTINCT (symbol, ts))
        FROM staged_bars, unnest(['day', 'week', 'month']) kinds(kind)
        GROUP BY ALL
    """)
    rows = to_sorted_rows(analytics.approx_distinct_bars(spark, data_dir))
    for estimated, expected in zip(
        rows, to_sorted_rows(exact_counts.fetchall()), strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05)


def test_smoothed_indicators_match_sequential_recurrence(spark, data_dir):
    bars = (
        run_reference_sql("current_bars", data_dir)
        .to_pandas()
        .dropna(subset="close_price")
    )
    expected = []
    for symbol, symbol_bars in (
        bars[bars.close_price > 0].sort_values("ts").groupby("symbol")
    ):
        closes = symbol_bars.close_price.astype(float)
        emas = [closes.ewm(span=span, adjust=False).mean() for span in (12, 26)]
        indicators = zip(
            symbol_bars.ts,
            symbol_bars.close_price,
            *emas,
            compute_wilders_rsi(symbol_bars.close_price),
        )
        expected += [(symbol, *row) for row in indicators]
    assert_rows_equal(analytics.smoothed_indicators(spark, data_dir), expected)


def compute_wilders_rsi(closes: pd.Series) -> list[float | None]:
    changes = np.diff(closes).astype(float)
    gains_and_losses = np.column_stack([changes, -changes]).clip(0)
    rsi_values = [None] * 14
    for i in range(14, len(closes)):
        if i == 14:
            means = gains_and_losses[:14].mean(axis=0)
        else:
            means = (13 * means + gains_and_losses[i - 1]) / 14
        rsi_values.append(100 * means[0] / means.sum() if means.any() else None)
    return rsi_values
