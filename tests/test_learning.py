"""Test fitted models against brute-force references, held-out data and injected patterns."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapemill.learning import clusters, failures, queries, volume
from tapemill.marts.bars import current_bars
from tapemill.sources.dataset import read_table
from tests.compare import assert_rows_equal, connect, to_sorted_rows, run_reference_sql
from tests.rows import at, bar, market_time, write_dataset


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_returns_by_symbol(data_dir: str, min_days: int) -> dict[str, pd.Series]:
    returns = (
        run_reference_sql("log_returns", data_dir)
        .to_pandas()
        .set_index("trade_date")
        .sort_index()
    )
    return {
        symbol: group
        for symbol, group in returns.groupby("symbol").r
        if len(group) >= min_days
    }


def assert_factor_matches_full_decomposition(spark, data_dir: str) -> None:
    returns = {
        s: r for s, r in get_returns_by_symbol(data_dir, 20).items() if r.nunique() > 1
    }
    expected = []
    if returns:
        matrix = (
            pd.DataFrame({s: (r - r.mean()) / r.std() for s, r in returns.items()})
            .fillna(0)
            .T
        )
        left_vectors, singular_values, _ = np.linalg.svd(matrix)
        loadings = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
        variance_ratio = singular_values[0] ** 2 / (singular_values**2).sum()
        expected = [
            (s, len(returns[s]), loading, variance_ratio)
            for s, loading in zip(returns, loadings)
        ]
    assert_rows_equal(queries.leading_return_factor(spark, data_dir), expected)


def test_return_factor_matches_leading_singular_vector(spark, data_dir):
    assert_factor_matches_full_decomposition(spark, data_dir)


def test_iterative_solver_matches_full_svd_on_long_history(spark, tmp_path):
    rng = Random(8)
    market_prices = [rng.uniform(90, 110) for _ in range(250)]
    rows = [
        bar(
            market_time(0, day),
            price + rng.uniform(-5, 5),
            symbol=symbol,
            raw_id=ord(symbol),
        )
        for symbol in "ABCDE"
        for day, price in enumerate(market_prices)
        if rng.random() < 0.9
    ]
    assert_factor_matches_full_decomposition(
        spark, write_dataset(tmp_path, staged_bars=rows)
    )


def evaluate_garch(
    returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    variance = h = sum(r * r for r in returns) / len(returns)
    loss = 0.0
    for r in returns:
        loss += math.log(h / variance) + r * r / h
        h = variance * (1 - alpha - beta) + alpha * r * r + beta * h
    return loss, math.sqrt(h)


def test_volatility_models_match_or_beat_grid_search(spark, data_dir):
    returns = {
        s: list(r) for s, r in get_returns_by_symbol(data_dir, 30).items() if r.any()
    }
    fits = to_sorted_rows(queries.fit_volatility_models(spark, data_dir))
    assert_rows_equal(
        [fit[:2] for fit in fits], [(s, len(r)) for s, r in returns.items()]
    )
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for symbol, _, alpha, beta, loss, next_volatility in fits:
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.99
        assert (loss, next_volatility) == pytest.approx(
            evaluate_garch(returns[symbol], alpha, beta)
        )
        assert (
            loss
            <= min(evaluate_garch(returns[symbol], *params)[0] for params in grid)
            + 1e-9
        )


def test_clusters_are_compact_and_numbered_by_min_symbol(spark, data_dir):
    bars = run_reference_sql("current_bars", data_dir).to_pandas().query("volume > 0")
    bars = bars.assign(
        part=np.digitize(bars.ts.dt.hour * 60 + bars.ts.dt.minute, [630, 900])
    )
    expected = [
        (
            symbol,
            *[
                group.volume[group.part == part].sum() / group.volume.sum()
                for part in range(3)
            ],
        )
        for symbol, group in bars.groupby("symbol")
        if group.trade_date.nunique() >= 20
    ]
    rows = to_sorted_rows(queries.cluster_symbols(spark, data_dir))
    assert_rows_equal([row[:4] for row in rows], expected)
    if rows:
        points = np.array([row[1:4] for row in rows])
        labels = np.array([row[4] for row in rows])
        assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= (
            (points - points.mean(axis=0)) ** 2
        ).sum() / 2


def test_clusters_are_independent_of_partitioning(spark, datasets):
    bars_df = current_bars(read_table(spark, datasets["given"], "staged_bars"))
    shares_df = clusters.compute_session_shares(bars_df)
    assert_rows_equal(
        clusters.cluster(shares_df.repartition(7)), clusters.cluster(shares_df)
    )


def test_identical_symbols_form_one_cluster(spark, tmp_path):
    rows = [
        bar(market_time(0, day), symbol=s, raw_id=ord(s))
        for s in "AB"
        for day in range(20)
    ]
    clusters_df = queries.cluster_symbols(
        spark, write_dataset(tmp_path, staged_bars=rows)
    )
    assert_rows_equal(clusters_df, [("A", 1.0, 0.0, 0.0, 0), ("B", 1.0, 0.0, 0.0, 0)])


def test_volume_forecast_covers_all_held_out_days_with_enough_history(spark, data_dir):
    bars = run_reference_sql("current_bars", data_dir).to_pandas().query("volume > 0")
    expected = []
    for symbol, group in bars.groupby("symbol"):
        log_volumes = np.log(group.groupby("trade_date").volume.sum())
        days = zip(log_volumes.index[5:], log_volumes.iloc[5:], log_volumes.iloc[4:])
        expected += [(symbol, *day) for day in days if day[0] >= queries.FORECAST_START]
    rows = to_sorted_rows(queries.forecast_daily_volume(spark, data_dir))
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(math.isfinite(row[4]) for row in rows)


def test_volume_forecast_beats_previous_day_baseline_on_held_out_days(spark, datasets):
    forecasts = to_pandas(queries.forecast_daily_volume(spark, datasets["given"]))
    assert len(forecasts) >= 100
    mse = (
        forecasts[["predicted", "previous"]].sub(forecasts.actual, axis=0).pow(2).mean()
    )
    assert mse.predicted < mse.previous


def test_volume_features_do_not_leak_same_day_or_future_data(spark, datasets):
    bars_df = current_bars(read_table(spark, datasets["awkward"], "staged_bars"))
    altered_df = bars_df.withColumn(
        "volume", F.expr("volume * IF(trade_date >= '2026-03-04', 9, 1)")
    )
    feature_dfs = [
        volume.examples(df)
        .where("trade_date <= '2026-03-04'")
        .select("symbol", "trade_date", "usual", F.posexplode("features"))
        for df in (bars_df, altered_df)
    ]
    assert_rows_equal(*feature_dfs)


def test_every_held_out_call_has_failure_probability(spark, data_dir):
    expected = connect(data_dir).execute(
        """SELECT DISTINCT request_id, pos, NOT success FROM ingestion_log
        WHERE requested_at BETWEEN ? AND ingested_at""",
        [queries.PREDICTION_START],
    )
    rows = to_sorted_rows(queries.predict_call_failure(spark, data_dir))
    assert_rows_equal([row[:3] for row in rows], expected.fetchall())
    assert all(0 <= row[3] <= 1 for row in rows)


def test_failure_model_meets_held_out_auc_threshold_and_is_deterministic(
    spark, datasets
):
    calls = to_pandas(queries.predict_call_failure(spark, datasets["large"]))
    num_failed = calls.failed.sum()
    num_succeeded = (~calls.failed).sum()
    u_statistic = (
        calls.failure_probability.rank()[calls.failed].sum()
        - num_failed * (num_failed + 1) / 2
    )
    assert min(num_failed, num_succeeded) >= 500
    assert u_statistic / (num_failed * num_succeeded) >= 0.8
    rerun_df = queries.predict_call_failure(spark, datasets["large"])
    assert_rows_equal(rerun_df, calls.itertuples(index=False))


def test_failure_features_do_not_leak_results_at_or_after_call_start(spark, datasets):
    log_df = read_table(spark, datasets["awkward"], "ingestion_log")
    cutoff = at(7 * 3600)
    flipped_df = log_df.withColumn(
        "success", F.col("success") != (F.col("ingested_at") >= cutoff)
    )
    feature_dfs = [
        failures.examples(df)
        .where(F.col("requested_at") <= cutoff)
        .select("request_id", "pos", "features")
        for df in (log_df, flipped_df)
    ]
    assert_rows_equal(*feature_dfs)


def test_every_day_has_finite_anomaly_score(spark, data_dir):
    scores = to_pandas(queries.score_unusual_days(spark, data_dir))
    expected = run_reference_sql("market_summary", data_dir).select(
        ["symbol", "trade_date"]
    )
    assert_rows_equal(zip(scores.symbol, scores.trade_date), expected)
    assert np.isfinite(scores.score).all()


def test_injected_per_symbol_anomalies_score_highest(spark, tmp_path):
    rng, rows = Random(6), []
    for raw_id, (symbol, baseline_volume) in enumerate(
        {"thin": 100, "busy": 5000}.items()
    ):
        for day in range(40):
            price = 60 if (symbol == "busy" and day >= 30) else 50
            bar_volume = 5000 if day == 12 else baseline_volume
            for minute in range(10):
                values = price * rng.gauss(1, 0.005), int(
                    bar_volume * rng.uniform(0.5, 1.5)
                )
                rows.append(
                    bar(market_time(minute, day), *values, symbol=symbol, raw_id=raw_id)
                )
    scores = to_pandas(
        queries.score_unusual_days(spark, write_dataset(tmp_path, staged_bars=rows))
    )
    top_days = scores.nlargest(2, "score")[
        ["symbol", "trade_date", "leading_measure", "is_unusual"]
    ]
    expected = [
        ("thin", market_time(0).date() + timedelta(12), "log_volume", True),
        ("busy", market_time(0).date() + timedelta(30), "log_return", True),
    ]
    assert_rows_equal(top_days.itertuples(index=False), expected)
    assert scores.is_unusual.mean() < 0.1
