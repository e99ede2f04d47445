"""Combined daily table of equities and crypto: close price, traded value and company profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.columns import first_matching_label
from tapemill.functions.numbers import to_double
from tapemill.functions.times import parse_bar_time, parse_date
from tapemill.marts.bars import SYMBOL_DAY_KEY, with_trade_date
from tapemill.operators.asof import asof_join
from tapemill.operators.ranking import latest_per_key
from tapemill.staging.series import explode_series

ASSET_DAY_KEY = ["asset_class", *SYMBOL_DAY_KEY]
# Close prices and volumes at or above this value are treated as invalid.
VALUE_UPPER_BOUND = 10**18


def build_asset_daily(intraday: DataFrame, crypto: DataFrame) -> DataFrame:
    """Compute daily ``close_price`` and ``traded_value`` per asset from the latest entry versions.

    A valid entry has a parseable time, a positive close and a non-negative volume. Each invalid
    entry gets its own row with details in ``rejected``, so the documents are scanned only once.
    """
    bar_time = parse_bar_time(F.col("entry_key"))
    date = parse_date(F.col("entry_key"))
    series_key = feeds.intraday_series_key(feeds.DEFAULT_INTERVAL)
    equity_bars = _parse_entries(
        intraday, series_key, feeds.BAR_KEYS["close_price"], bar_time
    )
    crypto_bars = _parse_entries(
        crypto, feeds.CRYPTO_SERIES_KEY, feeds.CRYPTO_KEYS["close_usd"], date
    )
    entries = _label_entries(equity_bars, "equity", feeds.INTRADAY).union(
        _label_entries(crypto_bars, "crypto", feeds.CRYPTO)
    )
    latest_entries = latest_per_key(
        entries, ["asset_class", "symbol", "ts", "rejected"]
    )
    return (
        with_trade_date(latest_entries)
        .groupBy(*ASSET_DAY_KEY, "rejected")
        .agg(
            F.max_by("close", "ts").alias("close_price"),
            F.sum(F.col("close") * F.col("volume")).alias("traded_value"),
        )
    )


def with_company_profiles(daily: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich equities with the ``name`` and ``sector`` as of the end of their trade date in UTC."""
    is_equity = F.col("asset_class") == "equity"
    equities = daily.filter(is_equity).withColumn(
        "next_day", F.date_add("trade_date", 1)
    )
    versions = profiles.select("symbol", "raw_id", "ingested_at", "name", "sector")
    enriched = asof_join(equities, versions, "symbol", "next_day")
    enriched = enriched.select(*daily.columns, "name", "sector")
    return enriched.unionByName(daily.filter(~is_equity), allowMissingColumns=True)


def _parse_entries(
    documents: DataFrame, series_key: str, close_key: str, timestamp: Column
) -> DataFrame:
    keys = {"close": close_key, "volume": feeds.BAR_KEYS["volume"]}
    numeric_cols = {
        name: _parse_bounded_number(F.col("fields")[key]) for name, key in keys.items()
    }
    entries = explode_series(documents, series_key, keys.values())
    return entries.withColumns(
        {"ts": timestamp.cast("timestamp_ntz"), **numeric_cols}
    ).drop("fields")


def _parse_bounded_number(text: Column) -> Column:
    """Parse a number, returning null if it is at or above ``VALUE_UPPER_BOUND``.

    A double cannot distinguish the bound from values just below it, so those are checked as decimals.
    """
    value = to_double(text)
    rounds_to_bound = (value == VALUE_UPPER_BOUND) & (
        text.try_cast("decimal(38,18)") < VALUE_UPPER_BOUND
    )
    return F.when((value < VALUE_UPPER_BOUND) | rounds_to_bound, value)


def _label_entries(entries: DataFrame, asset_class: str, feed: feeds.Feed) -> DataFrame:
    reason = first_matching_label(
        {
            "bad_time": F.col("ts").isNull(),
            "bad_close": F.expr("close IS NULL OR close <= 0"),
            "bad_volume": F.expr("volume IS NULL OR volume < 0"),
        }
    )
    table_name = F.lit(feed.bronze_table).alias("table_name")
    rejected = F.struct(table_name, "raw_id", "entry_key", reason.alias("reason"))
    labels = {
        "asset_class": F.lit(asset_class),
        "rejected": F.when(reason.isNotNull(), rejected),
    }
    return entries.withColumns(labels).drop("entry_key")
