"""Queries that deduplicate and summarize a dataset's staged bars."""

from pyspark.sql import DataFrame, SparkSession

from tapemill.marts import bars, grid, summary
from tapemill.sources.dataset import read_table


def market_summary_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLCV and VWAP per symbol from deduplicated bars."""
    return summary.daily_summary(_read_current_bars(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary of the staged bars as they are, counting every fetched copy."""
    return summary.daily_summary_with_duplicates(
        read_table(spark, data_dir, "staged_bars")
    )


def distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary in its window form: the distinct day figures that the bars carry."""
    return summary.daily_summary_by_windows(_read_current_bars(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested version of each bar, with its copy count."""
    return bars.current_bars_with_copy_counts(
        read_table(spark, data_dir, "staged_bars")
    )


def compact_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest 100 bars."""
    return bars.get_latest_bars(read_table(spark, data_dir, "staged_bars"))


def bars_with_day_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its day's first open and last close."""
    return bars.with_day_open_close(_read_current_bars(spark, data_dir)).select(
        "symbol", "ts", "trade_date", "close_price", "day_open", "day_close"
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its day's cumulative volume and running VWAP."""
    return bars.with_running_vwap(_read_current_bars(spark, data_dir)).select(
        "symbol", "ts", "close_price", "volume_so_far", "vwap"
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute bars to 5, 15, 30 and 60 minutes."""
    return summary.resample(_read_current_bars(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and monthly summaries per symbol."""
    return summary.period_summaries(_read_current_bars(spark, data_dir))


def fill_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's price onto a five-minute grid over the trading session."""
    return grid.build_price_grid(_read_current_bars(spark, data_dir))


def _read_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.current_bars(read_table(spark, data_dir, "staged_bars"))
