"""Market analytics queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.analytics import (
    coverage,
    crypto,
    fundamentals,
    intraday,
    peers,
    returns,
    splits,
)
from tapemill.analytics.backtest import backtest
from tapemill.marts.bars import current_bars
from tapemill.sources import layout
from tapemill.sources.dataset import read_for_parsing, read_table
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse
from tapemill.staging.crypto import stage_daily_entries
from tapemill.staging.overview import stage_profiles


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily log return, moving averages and rolling volatility."""
    return returns.compute_indicators(
        returns.daily_closes(_read_staged_bars(spark, data_dir))
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with inferred stock splits and split-adjusted prices."""
    return splits.adjust_for_splits(
        returns.daily_closes(_read_staged_bars(spark, data_dir))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return returns.get_top_movers(_read_daily_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's beta against the median market return."""
    log_returns = _read_daily_returns(spark, data_dir).select(
        "symbol", "trade_date", "log_return"
    )
    return returns.compute_betas(checkpointed(log_returns))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily realized volatility, computed from bar-to-bar returns."""
    return intraday.compute_realized_volatility(_read_current_bars(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's intraday volume distribution in half-hour buckets."""
    return intraday.compute_half_hour_volumes(_read_current_bars(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each symbol's one-minute volume."""
    return intraday.estimate_volume_quantiles(_read_current_bars(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12- and 26-bar EMAs and the 14-bar RSI for each bar."""
    return intraday.compute_ema_and_rsi(_read_current_bars(spark, data_dir))


def backtest_trend_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three moving-average crossover rules on each symbol against buy-and-hold."""
    return backtest(_read_current_bars(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's five most correlated peers within its industry."""
    return peers.find_industry_peers(
        _read_daily_returns(spark, data_dir), _read_profiles(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of symbols linked by correlations of at least 0.8."""
    return peers.find_correlated_groups(_read_daily_returns(spark, data_dir))


def daily_valuation_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valuation metrics for each daily close, using fundamentals known before that day."""
    closes = returns.daily_closes(_read_staged_bars(spark, data_dir))
    return fundamentals.compute_valuations(closes, _read_profiles(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily index per sector, weighted by point-in-time market cap."""
    return fundamentals.compute_sector_index(
        _read_daily_returns(spark, data_dir), _read_profiles(spark, data_dir)
    )


def sector_valuation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by P/E ratio within each sector."""
    return fundamentals.rank_valuations(_read_profiles(spark, data_dir))


def crypto_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's daily market cap share, rank and return."""
    return crypto.compute_market_shares(_read_crypto_days(spark, data_dir))


def crypto_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's maximum drawdown and recovery date."""
    return crypto.compute_max_drawdowns(_read_crypto_days(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and bars per day, week and month from stored daily sketches."""
    sketch_table = Warehouse.scratch(spark).table(layout.DAILY_COVERAGE)
    sketch_table.replace(
        coverage.build_daily_sketches(read_table(spark, data_dir, "staged_bars"))
    )
    return coverage.estimate_period_counts(sketch_table.read())


def _read_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_bars")


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_bars(_read_staged_bars(spark, data_dir))


def _read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.compute_daily_returns(_read_staged_bars(spark, data_dir))


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_profiles(read_for_parsing(spark, data_dir, "raw_overview"))


def _read_crypto_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.get_latest_daily_records(
        stage_daily_entries(read_for_parsing(spark, data_dir, "raw_crypto_daily"))
    )
