"""Polling coverage and efficiency per symbol.

A poll returns only a symbol's latest bars, and API calls are rate limited. Polling too rarely
loses bars permanently, while polling too often wastes quota on bars that are already ingested.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.times import HOUR, MINUTE, minute_of_day, utc_date
from tapemill.operators.ranking import first_per_key
from tapemill.staging.intraday import extract_bar_entries, stage_intervals

# The trading session runs from 04:00 until 20:00 exchange local time, on non-holiday weekdays.
SESSION_START = 4 * HOUR
SESSION_SECONDS = 16 * HOUR


def find_coverage_gaps(
    documents: DataFrame, holidays: Collection[date] = ()
) -> DataFrame:
    """Return the gaps between each symbol's documents, with their trading time in ``gap_minutes``.

    A document covers the time from the start of its first one-minute bar to the end of its last.
    A covered minute without a bar had no trades, whereas activity during a gap is unknown.
    Gaps entirely outside trading hours are excluded. Spans are merged within each day first,
    leaving few rows per symbol to merge across days.
    """
    spans = (
        extract_bar_entries(documents, with_fields=False)
        .filter("ts IS NOT NULL")
        .groupBy("symbol", "raw_id")
        .agg(F.min("ts").alias("start"), F.max("ts").alias("last"))
        .groupBy("symbol", "start")
        .agg(F.timestamp_add("MINUTE", F.lit(1), F.max("last")).alias("end"))
    )
    daily_spans = _merge_overlapping_spans(
        spans.withColumn("date", F.col("start").cast("date")), ["symbol", "date"]
    )
    next_start = F.lead("start").over(Window.partitionBy("symbol").orderBy("start"))
    start_seconds, end_seconds = (
        _elapsed_trading_seconds(F.col(name), holidays)
        for name in ("gap_start", "gap_end")
    )
    return (
        _merge_overlapping_spans(daily_spans, ["symbol"])
        .select("symbol", F.col("end").alias("gap_start"), next_start.alias("gap_end"))
        .filter("gap_end IS NOT NULL")
        .withColumn("gap_minutes", F.floor((end_seconds - start_seconds) / MINUTE))
        .filter("gap_minutes > 0")
    )


def _elapsed_trading_seconds(local_ts: Column, holidays: Collection[date]) -> Column:
    """Return the trading seconds from a fixed reference Monday to an exchange-local timestamp."""
    day = local_ts.cast("date")
    weekday_holidays = F.lit(sorted({d for d in holidays if d.weekday() < 5})).cast(
        "array<date>"
    )
    weeks = F.floor(F.date_diff(day, F.lit(date(2001, 1, 1))) / 7)
    weekday = F.weekday(day)
    trading_days = (
        5 * weeks
        + F.least(weekday, F.lit(5))
        - F.size(F.filter(weekday_holidays, lambda d: d < day))
    )
    seconds_since_open = (
        minute_of_day(local_ts) * MINUTE + F.second(local_ts) - SESSION_START
    )
    seconds_today = F.least(
        F.greatest(seconds_since_open, F.lit(0)), F.lit(SESSION_SECONDS)
    )
    is_trading_day = (weekday < 5) & ~F.array_contains(weekday_holidays, day)
    return trading_days * SESSION_SECONDS + F.when(
        is_trading_day, seconds_today
    ).otherwise(0)


def _merge_overlapping_spans(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans for each key."""
    window = Window.partitionBy(*key_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("follows_gap").over(window))
        .groupBy(*key_cols, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def daily_yield(documents: DataFrame) -> DataFrame:
    """Count all polls and those that returned new bars, per symbol and UTC ingestion date.

    All bar intervals are included. A revision of an existing bar does not count as new.
    """
    poll_key = ["symbol", "ingested_at", "raw_id"]
    bar_key = ["symbol", "bar_interval", "ts"]
    first_versions = first_per_key(
        stage_intervals(documents), bar_key, ["ingested_at", "raw_id"]
    )
    new_bar_counts = first_versions.groupBy(poll_key).agg(
        F.count("*").alias("new_bars")
    )
    return (
        documents.select("symbol", "ingested_at", "id")
        .unionByName(new_bar_counts, allowMissingColumns=True)
        .groupBy("symbol", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("id").alias("polls"),
            F.count("new_bars").alias("fruitful_polls"),
            F.coalesce(F.sum("new_bars"), F.lit(0)).alias("new_bars"),
        )
        .withColumn("idle_share", 1 - F.col("fruitful_polls") / F.col("polls"))
    )
