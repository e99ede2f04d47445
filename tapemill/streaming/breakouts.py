"""Daily alerts for bars that close outside the 52-week range known before their trade date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill.analytics.fundamentals import join_profile_as_of
from tapemill.functions.numbers import PRICE_TYPE
from tapemill.functions.times import utc_date
from tapemill.marts.bars import SYMBOL_DAY_KEY, with_trade_date
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import latest_per_key
from tapemill.sources import layout
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse
from tapemill.staging.overview import stage_profiles
from tapemill.streaming.runner import start_batch_stream

_BOUND_COLUMNS = ["fifty_two_week_high", "fifty_two_week_low"]


def get_latest_daily_ranges(documents: DataFrame) -> DataFrame:
    """Return the latest range per symbol and day, parsing overview documents once for all batches."""
    profiles = stage_profiles(documents).withColumn("day", utc_date("ingested_at"))
    daily_profiles = latest_per_key(profiles, ["symbol", "day"])
    return checkpointed(
        daily_profiles.select("symbol", "raw_id", "ingested_at", *_BOUND_COLUMNS)
    )


def start_breakouts(
    copies: LandingZone,
    ranges: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Stream staged bars into alerts, using static ranges from ``get_latest_daily_ranges``."""
    source = (copies, f"symbol string, ts timestamp_ntz, close_price {PRICE_TYPE}")
    batch_handler = partial(apply_closes, ranges=ranges)
    return start_batch_stream([source], warehouse, "breakouts", every, batch_handler)


def apply_closes(warehouse: Warehouse, copies: DataFrame, ranges: DataFrame) -> None:
    """Merge a batch's breakouts into the alerts. Every version of a bar counts, even if later revised."""
    closes = with_trade_date(copies.filter("close_price > 0"))
    daily_extremes = closes.groupBy(SYMBOL_DAY_KEY).agg(
        F.max("close_price").alias("highest"), F.min("close_price").alias("lowest")
    )
    breached_ranges = (
        join_profile_as_of(daily_extremes, ranges, *_BOUND_COLUMNS)
        .filter("highest > fifty_two_week_high OR lowest < fifty_two_week_low")
        .select(*SYMBOL_DAY_KEY, *_BOUND_COLUMNS)
    )
    unpivot_expr = "stack(2, 'high', fifty_two_week_high, 'low', fifty_two_week_low) AS (side, bound)"
    breakouts = (
        join_lookup(closes, breached_ranges, SYMBOL_DAY_KEY)
        .selectExpr(
            *SYMBOL_DAY_KEY,
            unpivot_expr,
            "ts AS first_ts",
            "close_price AS extreme_close",
        )
        .filter("IF(side = 'high', extreme_close > bound, extreme_close < bound)")
    )
    alerts_table = warehouse.table(layout.RANGE_BREAKOUTS)
    alerts_table.merge(
        checkpointed(_aggregate_breakouts_by_side(breakouts)),
        _aggregate_breakouts_by_side,
    )


def _aggregate_breakouts_by_side(breaks: DataFrame) -> DataFrame:
    close = F.col("extreme_close")
    extreme_close = F.when(F.col("side") == "high", F.max(close)).otherwise(
        F.min(close)
    )
    return breaks.groupBy(*SYMBOL_DAY_KEY, "side").agg(
        F.max("bound").alias("bound"),
        F.min("first_ts").alias("first_ts"),
        extreme_close.alias("extreme_close"),
    )
