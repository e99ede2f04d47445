"""Tests for flattening raw documents, casting their fields and reporting parse errors."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from tapemill.feeds import BAR_KEYS, CRYPTO_KEYS, CRYPTO_QUOTE_KEYS, CRYPTO_SERIES_KEY
from tapemill.operators.constraints import DataQualityError
from tapemill.staging import crypto, intraday, overview
from tapemill.staging.view import build_staged_bars_query
from tests.compare import assert_rows_equal
from tests.rows import (
    MARKET_OPEN,
    START,
    document,
    entry,
    make_dataframe,
    price,
    series,
)


def test_only_the_requested_interval_is_staged(spark):
    payload = series({str(MARKET_OPEN): entry("1")}) | series(
        {str(MARKET_OPEN): entry("5")}, "5min"
    )
    rows = [
        document(1, payload),
        document(2, {}),
        document(3, [payload]),
        document(4, series({})),
    ]
    raw_df = make_dataframe(spark, "raw_intraday", rows)
    assert_rows_equal(
        intraday.stage_bars(raw_df),
        [(1, "AAA", MARKET_OPEN, *[price(1)] * 4, 100, START)],
    )
    intervals_df = intraday.stage_intervals(raw_df).select(
        "bar_interval", "close_price"
    )
    assert_rows_equal(intervals_df, [("1min", 1), ("5min", 5)])


def test_parse_errors_include_offending_text_and_fail_strict_staging(spark):
    # Synthetic entry with deliberately malformed values.
    malformed_entry = entry() | {"1. open": "abc", "2. high": None, "5. volume": "1e19"}
    raw_df = make_dataframe(
        spark, "raw_intraday", [document(1, series({"latest": malformed_entry}))]
    )
    expected = [
        ("ts", "bad_time", "latest"),
        ("1. open", "not_numeric", "abc"),
        ("5. volume", "too_large", "1e19"),
    ]
    errors_df = intraday.find_parse_errors(raw_df)
    assert_rows_equal(
        errors_df.select("field_name", "reason", "offending_text"), expected
    )
    with pytest.raises(DataQualityError, match="abc"):
        intraday.stage_bars(raw_df, strict=True)


def test_unquoted_numbers_keep_precision_in_regular_and_irregular_documents(spark):
    numbers = [
        "12345678901234.5678",
        "99999999999999.9999",
        "1e400",
        "1.00004999999999999999E0",
    ]
    fields = zip(BAR_KEYS.values(), [*numbers, "9007199254740993.0"])
    unquoted_json = (
        "{" + ", ".join(f'"{key}": {number}' for key, number in fields) + "}"
    )
    payloads = [
        f'{{"note": "a\\": 1e5, b", "Time Series (1min)": {{{extra_entry}"{MARKET_OPEN}": {bar_json}}}}}'
        for bar_json in (unquoted_json, re.sub(r": ([^,}]+)", r': "\1"', unquoted_json))
        for extra_entry in ("", '"2026-03-16 04:00:00": "halted", ')
    ]
    raw_df = make_dataframe(
        spark,
        "raw_intraday",
        [document(n, payload) for n, payload in enumerate(payloads)],
    )
    raw_df.createOrReplaceTempView("long_numbers")
    expected_row = (*map(Decimal, numbers[:2]), None, 1, 9007199254740993)
    for bars_df in (
        intraday.stage_bars(raw_df),
        spark.sql(build_staged_bars_query("long_numbers")),
    ):
        assert_rows_equal(
            bars_df.filter("volume IS NOT NULL").select(*BAR_KEYS), [expected_row] * 4
        )
    errors_df = intraday.find_parse_errors(raw_df).select("reason", "offending_text")
    assert_rows_equal(errors_df, [("too_large", "1e400")] * 4)


def test_missing_values_pass_strict_staging(spark):
    raw_df = make_dataframe(
        spark, "raw_intraday", [document(1, series({str(MARKET_OPEN): "halted"}))]
    )
    bars_df = intraday.stage_bars(raw_df, strict=True)
    assert_rows_equal(bars_df, [(1, "AAA", MARKET_OPEN, *[None] * 5, START)])


def test_incomplete_crypto_entries_are_excluded_and_reported(spark):
    valid_entry = dict.fromkeys(CRYPTO_KEYS.values(), "12345.67")
    entries = {
        "2026-03-16": valid_entry,
        "2026-03-15": valid_entry | {"5. volume": "-"},
        "latest": valid_entry,
    }
    raw_df = make_dataframe(
        spark, "raw_crypto_daily", [document(1, {CRYPTO_SERIES_KEY: entries})]
    )
    expected_staged = [(1, "AAA", datetime(2026, 3, 16), *[12345.67] * 6, START)]
    assert_rows_equal(crypto.stage_daily_entries(raw_df), expected_staged)
    expected_incomplete = [
        (1, "AAA", "2026-03-15", ["volume"]),
        (1, "AAA", "latest", ["ts"]),
    ]
    assert_rows_equal(
        crypto.filter_incomplete_entries(crypto.parse_entries(raw_df)),
        expected_incomplete,
    )


def test_profile_requires_only_a_string_symbol(spark):
    fields = {
        "Symbol": "BBB",
        "Name": "Café",
        "Sector": 7,
        "PERatio": "None",
        "EPS": 6.15,
    }
    rows = [
        document(1, fields),
        document(2, {"Symbol": 5}),
        document(3, {"symbol": "CCC"}),
    ]
    profiles_df = overview.stage_profiles(make_dataframe(spark, "raw_overview", rows))
    actual_df = profiles_df.select(
        "requested_symbol", "symbol", "name", "sector", "pe_ratio", "eps"
    )
    assert_rows_equal(actual_df, [("AAA", "BBB", "Café", None, None, 6.15)])


def test_crypto_quotes_are_staged_for_each_currency_with_complete_data(spark):
    usd_fields = dict.fromkeys(CRYPTO_KEYS.values(), "2")
    eur_fields = {key.format(market="EUR"): "3" for key in CRYPTO_QUOTE_KEYS.values()}
    entries = {
        "2026-03-01": eur_fields,
        "2026-03-02": eur_fields | usd_fields,
        "2026-03-03": eur_fields | usd_fields | {"3a. low (EUR)": "None"},
        "2026-02-30": eur_fields,
    }
    raw_df = make_dataframe(
        spark, "raw_crypto_daily", [document(1, {CRYPTO_SERIES_KEY: entries})]
    )
    quotes_df = crypto.stage_quotes(raw_df).selectExpr(
        "day(ts)", "market", "close_price"
    )
    assert_rows_equal(
        quotes_df, [(1, "EUR", 3), (2, "EUR", 3), (2, "USD", 2), (3, "USD", 2)]
    )
