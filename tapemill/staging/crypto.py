"""Parse crypto documents into typed daily rows. Each entry requires a date and six numeric fields."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.feeds import CRYPTO_KEYS, CRYPTO_QUOTE_KEYS, CRYPTO_SERIES_KEY, MARKETS
from tapemill.functions.columns import any_of, evaluate_once, all_matching_labels
from tapemill.functions.numbers import to_double
from tapemill.functions.times import parse_date
from tapemill.staging.series import explode_series

_REQUIRED_COLUMNS = ["ts", *CRYPTO_KEYS]


def parse_entries(documents: DataFrame) -> DataFrame:
    """Parse every entry of the daily series, setting unparseable fields to null."""
    return (
        explode_series(documents, CRYPTO_SERIES_KEY, CRYPTO_KEYS.values())
        .withColumn(
            "typed", evaluate_once(F.struct(*_build_typed_columns(CRYPTO_KEYS)))
        )
        .select("raw_id", "symbol", "entry_key", "typed.*", "ingested_at")
    )


def filter_complete_entries(entries: DataFrame) -> DataFrame:
    """Return the parsed entries that have every required field."""
    return entries.dropna(subset=_REQUIRED_COLUMNS).drop("entry_key")


def filter_incomplete_entries(entries: DataFrame) -> DataFrame:
    """Return the parsed entries to quarantine, with their ``missing_fields``."""
    missing_fields = all_matching_labels(
        {name: F.col(name).isNull() for name in _REQUIRED_COLUMNS}
    )
    return entries.filter(any_of(map(F.isnull, _REQUIRED_COLUMNS))).select(
        "raw_id", "symbol", "entry_key", missing_fields.alias("missing_fields")
    )


def stage_daily_entries(documents: DataFrame) -> DataFrame:
    """Return one row per complete entry in each document."""
    return filter_complete_entries(parse_entries(documents))


def stage_quotes(documents: DataFrame, markets: Iterable[str] = MARKETS) -> DataFrame:
    """Return one row per document, entry and quote currency (``market``), dropping incomplete rows.

    Price keys include the currency, while the market cap is always in dollars. Each document is
    parsed once for all markets.
    """
    keys_by_market = {
        market: {
            name: key.format(market=market) for name, key in CRYPTO_QUOTE_KEYS.items()
        }
        for market in markets
    }
    field_keys = sorted(
        {key for market_keys in keys_by_market.values() for key in market_keys.values()}
    )
    quotes = [
        F.struct(
            F.lit(market).alias("market"), *_build_typed_columns(keys_by_market[market])
        )
        for market in keys_by_market
    ]
    return (
        explode_series(documents, CRYPTO_SERIES_KEY, field_keys)
        .select("raw_id", "symbol", F.inline(F.array(*quotes)), "ingested_at")
        .dropna(subset=["ts", *CRYPTO_QUOTE_KEYS])
    )


def _build_typed_columns(keys_by_column: Mapping[str, str]) -> list[Column]:
    numeric_columns = [
        to_double(F.col("fields")[key]).alias(name)
        for name, key in keys_by_column.items()
    ]
    return [
        parse_date(F.col("entry_key")).cast("timestamp_ntz").alias("ts"),
        *numeric_columns,
    ]
