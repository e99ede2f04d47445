"""Check each report against hand-calculated results on small, synthetic edge-case datasets."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest

from tapemill import feeds, registry
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.rows import (
    START,
    THROTTLE_BODY,
    at,
    bar,
    market_time,
    document,
    entry,
    price,
    make_request,
    make_response,
    result,
    series,
    write_dataset,
)

MON, TUE, WED = (date(2026, 3, day) for day in (16, 17, 18))
TUESDAY_START = datetime(2026, 3, 17, tzinfo=UTC)
MONDAY_END = TUESDAY_START - timedelta(microseconds=1)
LN2 = math.log(2)

# Maps query name to (input tables, columns to compare, expected rows). An empty column list means all.
EXAMPLES: dict[str, tuple[dict, list[str], list[tuple]]] = {}


def example(
    query_names: str, expected: list[tuple], columns: str = "", **tables: list[dict]
) -> None:
    EXAMPLES.update(
        dict.fromkeys(query_names.split(), (tables, columns.split(), expected))
    )


def closes(**symbols: list) -> list[dict]:
    """Build one bar per symbol per day starting on Monday, skipping days whose close is ``None``."""
    daily_closes = [
        (symbol, *day_close)
        for symbol, prices in symbols.items()
        for day_close in enumerate(prices)
    ]
    return [
        bar(market_time(0, day), close, symbol=symbol)
        for symbol, day, close in daily_closes
        if close is not None
    ]


def make_profile(
    raw_id: int, symbol: str, ingested_at: datetime = MONDAY_END, **fields
) -> dict:
    return document(raw_id, {"Symbol": symbol} | fields, ingested_at=ingested_at)


def make_52_week_range(low: float, high: float) -> dict:
    return {"52WeekLow": low, "52WeekHigh": high}


def make_crypto_document(raw_id: int, symbol: str, *daily_values, **overrides) -> dict:
    """Build a crypto document starting on Monday, using each day's value for all six numeric fields."""
    entries = {
        str(MON + timedelta(day)): dict.fromkeys(feeds.CRYPTO_KEYS.values(), value)
        for day, value in enumerate(daily_values)
    }
    return document(
        raw_id, {feeds.CRYPTO_SERIES_KEY: entries}, symbol=symbol, **overrides
    )


example(
    "expand_requests",
    [
        (1, 0, "A", "intraday", "TIME_SERIES_INTRADAY", "1min", "compact", None),
        (1, 1, "A", "intraday", "TIME_SERIES_INTRADAY", "1min", "compact", None),
        (2, 0, "", "crypto", "DIGITAL_CURRENCY_DAILY", None, None, "USD"),
    ],
    ingest_requests=[
        make_request(1, ["A", "A"]),
        make_request(2, [""], data_type="crypto", bar_interval="5min"),
        make_request(3, ["B"], data_type="overview", bar_interval="2min"),
    ],
)
example(
    "route_payloads",
    [
        (1, 0, 2, "AAA", "raw_intraday", at(21)),
        (2, 0, 4, "TENLETTERS", "raw_overview", at(41)),
    ],
    provider_responses=[
        *[
            make_response(1, 1, THROTTLE_BODY),
            make_response(1, 2),
            make_response(1, 3),
            make_response(3, 5),
        ],
        make_response(2, 4, symbol="TENLETTERS", data_type="overview"),
        *[make_response(4, symbol="ELEVENCHARS"), make_response(5, data_type="forex")],
    ],
)
example(
    "scan_bronze",
    [
        ("raw_intraday", MON, 1, 0),
        ("raw_intraday", TUE, 2, 3),
        ("raw_overview", TUE, 1, 0),
    ],
    "table_name ingest_date documents top_level_keys",
    raw_intraday=[
        document(1, [{"a": 1}], ingested_at=MONDAY_END),
        document(2, {"a": {"b": 1}}, ingested_at=TUESDAY_START),
        document(3, {"a": 1, "b": 2}),
    ],
    raw_overview=[document(1, {})],
)
example(
    "failed_ingestions",
    [(1, "?apikey=***&a=1\napikey=*** APIKEY=z"), (2, None)],
    "request_id error_text",
    ingestion_log=[
        # These API keys are dummy values.
        *[result(1, 0, False, error_text="?apikey=x&a=1\napikey=y APIKEY=z")] * 2,
        *[result(2, 0, False), result(3, 0, records_loaded=0)],
    ],
)
example(
    "request_status",
    [(1, 3, 2, False, 1, "Z,A", at(9)), (2, 1, 0, True, 0, None, at(0))],
    ingestion_log=[
        *[result(1, 0, False, pos=2, symbol="A"), result(1, 9, pos=1)] * 2,
        *[result(1, 5, False, symbol="Z"), result(2, 0, records_loaded=0)],
    ],
)
example(
    "recent_ingestions",
    [
        (1, 200, 0),
        (2, 200, 1),
        *[(3 + request_id, request_id, 0) for request_id in range(98)],
    ],
    "recency request_id pos",
    ingestion_log=[
        result(200, 1, pos=1),
        result(200, 1),
        *[result(n, 0) for n in range(120)],
    ]
    * 2,
)
example(
    "failure_streaks",
    [(1, at(0), 2, at(9000.9), 9000), (4, at(9000.9), 1, None, None)],
    "request_id started_at failures recovered_at recovery_seconds",
    ingestion_log=[
        *[result(1, 0, False), result(2, 9000, False)] * 2,
        *[result(3, 9000.9, records_loaded=0), result(4, 9000.9, False)],
    ],
)
example(
    "refresh_health_dashboard",
    [
        (at(0), 1, 1, 0, 1, 0, 0),
        (at(600), 1, 1, 1, 0, 1, 1),
        (at(900), 3, 2, 1, 1, 0, 1),
        (at(3600), 5, 3, 1, 1, 0, 1),
        (at(86_400), None, 3, 1, 0, 0, 2),
    ],
    ingestion_log=[
        *[result(1, 0), result(2, 300.5, False, symbol="B")] * 2,
        result(3, 900, symbol="B", requested_at=at(895)),
        *[result(4, 3600, requested_at=at(3601)), result(5, 86_400, records_loaded=0)],
    ],
)
example(
    "check_column_rules",
    [
        ("calls", 1, "1", "symbol", "not_null"),
        ("calls", 2, "0", "data_type", "not_null"),
        ("bars", 5, "latest", "ts", "not_null"),
        ("bars", 5, "latest", "symbol", "max_length"),
    ],
    ingest_requests=[
        make_request(1, ["É" * 10, None]),
        make_request(2, [""], data_type=None),
    ],
    raw_intraday=[document(5, series({"latest": entry()}), symbol="TENLETTERS ")],
)
example(
    "reconcile_log_with_bronze",
    [
        ("AAA", 1, 1, "match"),
        ("B", 1, 0, "missing"),
        ("C", 0, 1, "extra"),
        ("D", 0, 0, "match"),
    ],
    "symbol logged stored verdict",
    ingestion_log=[
        *[
            result(1, 0),
            result(1, 0),
            result(2, 0, symbol="B"),
            result(3, 0, False, symbol="D"),
        ],
        result(4, -4.5 * 86_400 - 1),
    ],
    raw_intraday=[document(1, {}), document(2, {}, symbol="C")],
)
example(
    "payload_shape_audit",
    [
        (0, "not_object", None),
        (1, "empty", None),
        (2, "usable", False),
        (3, "no_data", None),
    ]
    + [(4, "other_series", None), (5, "message", None), (6, "usable", True)],
    "id shape symbol_matches",
    raw_intraday=[
        *[document(0, [{}]), document(1, {})],
        document(2, series({"x": 1}) | {"Meta Data": {"2. Symbol": "aaa"}}),
        *[
            document(3, series({})),
            document(4, series({}, "5min")),
            document(5, {"Note": ""}),
        ],
    ],
    raw_overview=[make_profile(6, "AAA")],
)
example(
    "payload_key_drift",
    [
        ("document", "Time Series (1min)", "object", 2, 2, at(0), at(5)),
        ("entry", "v", "string", 3, 2, at(0), at(5)),
        ("entry", "v", "null", 1, 1, at(5), at(5)),
    ],
    "key_level key_name json_type occurrences documents first_seen_at last_seen_at",
    raw_intraday=[
        document(1, series({"a": {"v": "1"}, "b": {"v": "2"}, "c": 7})),
        document(2, series({"a": {"v": "1"}, "b": {"v": None}}), ingested_at=at(5)),
        document(3, [{"v": 1}]),
    ],
)
example(
    "interval_consistency",
    [
        (market_time(0), 30, 3, 30, True),
        (market_time(5), 9, 1, 7, False),
        (market_time(10), 1, 0, None, None),
    ],
    "ts volume minute_bars minute_volume agrees",
    raw_intraday=[
        document(
            raw_id,
            series(
                {str(market_time(m)): entry(volume=v) for m, v in volumes.items()},
                interval,
            ),
        )
        for raw_id, interval, volumes in [
            (1, "1min", {0: "99", 1: "-", 4: "19.5", 5: "7"}),
            (2, "1min", {0: "10"}),
            (3, "5min", {0: "30", 5: "9", 10: "1"}),
        ]
    ],
)
example(
    "publish_warehouse_catalog",
    [(MON, 1, 1, "current", 1), (TUE, 2, 1, "stale", 2), (WED, 1, 0, "unpublished", 1)],
    "trade_date view_bars published_bars status rebuilt_bars",
    raw_intraday=[
        document(
            n,
            series({str(market_time(0, day)): None for day in (n, n + 1)}),
            ingested_at=ingested_at,
        )
        for n, ingested_at in enumerate([MONDAY_END, TUESDAY_START])
    ],
)

# On the first Monday, the first bar has a null open, the second is revised, and the last has a null close.
TWO_DAYS_OF_BARS = [
    bar(market_time(0), 10, 100, open_price=None),
    *[
        bar(market_time(4), 99, 900),
        bar(market_time(4), 99, 900),
        bar(market_time(4), 20, 300, raw_id=2),
    ],
    *[
        bar(market_time(5), 30, 400, close_price=None),
        bar(market_time(0, days=7), 40, 200),
    ],
]
example(
    "bars_with_day_open_close",
    [(10, None, None), (20, None, None), (None, None, None), (40, 40, 40)],
    "close_price day_open day_close",
    staged_bars=TWO_DAYS_OF_BARS,
)
example(
    "distinct_summary",
    [(None, 30, 10, None, 800, 8.75, 3), (40, 40, 40, 40, 200, 40, 1)],
    "open_price high_price low_price close_price total_volume vwap record_count",
    staged_bars=TWO_DAYS_OF_BARS,
)
example(
    "running_vwap",
    [(100, 10), (400, 17.5), (800, 8.75), (200, 40)],
    "volume_so_far vwap",
    staged_bars=TWO_DAYS_OF_BARS,
)
example(
    "resample_bars",
    [("5min", market_time(0), 20, 400, 2), ("5min", market_time(5), None, 400, 1)]
    + [("15min", market_time(0), None, 800, 3), ("30min", market_time(0), None, 800, 3)]
    + [("60min", market_time(-30), None, 800, 3)],
    "bar_interval bucket_start close_price total_volume record_count",
    staged_bars=TWO_DAYS_OF_BARS[:-1],
)
example(
    "period_summary",
    [("week", MON, None, 8.75, 1), ("week", date(2026, 3, 23), 40, 40, 1)]
    + [("month", date(2026, 3, 1), 40, 15, 2)],
    "period_kind period_start close_price vwap trading_days",
    staged_bars=TWO_DAYS_OF_BARS,
)
example(
    "refetch_inflation",
    [("AAA", MON, 5, 2600, 3, 800, 3.25)],
    staged_bars=TWO_DAYS_OF_BARS[:-1],
)
example(
    "bar_revisions",
    [(1, 3, "volume", 100, None), (2, 4, "high_price,volume", None, 100)],
    "revision raw_id changed_columns old_volume new_volume",
    staged_bars=[
        *[
            bar(market_time(0)),
            bar(market_time(0), raw_id=2),
            bar(market_time(0), volume=None, raw_id=3),
        ]
        * 2,
        bar(market_time(0), high_price=11, raw_id=4),
    ],
)
example(
    "bar_sanity_violations",
    [
        (market_time(1), "missing_value"),
        (market_time(2), "price_not_positive"),
        (market_time(2), "negative_volume"),
    ]
    + [(market_time(3), "high_below_low"), (market_time(3), "outside_range")],
    "ts rule_name",
    staged_bars=[
        *[
            bar(market_time(0), -1),
            bar(market_time(0), volume=0, raw_id=2),
            bar(market_time(1), high_price=None),
        ],
        *[bar(market_time(2), 0, -1), bar(market_time(3), high_price=9)],
    ],
)
example(
    "missing_trading_days",
    [("B", TUE, date(2026, 3, 19), 2)],
    staged_bars=closes(
        A=[1, 1, None, 1, 1, 1], B=[1, None, None, None, 1], C=[None, 1]
    ),
)
example(
    "realized_volatility",
    [("AAA", MON, 2, math.sqrt(5) * LN2, 2 * LN2)],
    staged_bars=[
        *[bar(market_time(m), c) for m, c in enumerate([4, 8, 0, 2])],
        bar(market_time(0, 1), 64),
    ],
)
example(
    "volume_profile",
    [("AAA", "09:30", 30, 2, 0.75, 0.75), ("AAA", "10:00", 10, 1, 0.25, 1)],
    staged_bars=[
        *[bar(market_time(0), volume=10), bar(market_time(29, 1), volume=20)],
        *[
            bar(market_time(30), volume=10),
            bar(market_time(60), volume=0),
            bar(market_time(31, 1), volume=-5),
        ],
    ],
)
example(
    "daily_indicators",
    [(None, None, None)] * 4
    + [(1.4, None, None), (1.6, None, None)] * 7
    + [(1.4, None, None), (1.6, 1.5, None), (1.4, 1.5, LN2 * math.sqrt(20 / 19))],
    "mean_5 mean_20 volatility_20",
    staged_bars=closes(A=[1, 2] * 10 + [0, 1]),
)
example(
    "top_movers",
    [
        (TUE, "gainer", 1, "Z", 2),
        *[(TUE, "gainer", 2 + n, f"S{n}", 1) for n in range(9)],
    ]
    + [(WED, "loser", 1, "GAP", -0.75)],
    "trade_date side place symbol daily_return",
    staged_bars=closes(
        Z=[1, 3], FLAT=[1, 1], GAP=[4, None, 1], **{f"S{n}": [1, 2] for n in range(10)}
    ),
)
example(
    "market_beta",
    [("FLAT", 20, 0, 0, None), ("MEDIAN", 20, 1, 0, 1), ("WILD", 20, 2, 0, 1)],
    staged_bars=closes(
        FLAT=[1] * 21, MEDIAN=[1, 2] * 10 + [1], WILD=[1, 4] * 10 + [1], NEW=[1]
    ),
)
example(
    "daily_valuation_asof",
    [(MON, None, None, None), (TUE, 1, 15, 2), (WED, 2, None, None)],
    "trade_date profile_id price_to_earnings range_position",
    staged_bars=closes(A=[30, 30, 30]),
    raw_overview=[
        make_profile(1, "A", EPS="2", **make_52_week_range(10, 20)),
        make_profile(2, "A", TUESDAY_START, EPS="0", **make_52_week_range(10, 10)),
    ],
)
example(
    "sector_performance",
    [("Tech", TUE, 2, 1, 0.625, 162.5), ("Tech", WED, 1, 0, 0, 162.5)],
    staged_bars=closes(A=[1, 2, 2], B=[2, 1], C=[1, 9]),
    raw_overview=[
        make_profile(raw_id, symbol, Sector="Tech", MarketCapitalization=market_cap)
        for raw_id, (symbol, market_cap) in enumerate(
            [("A", "3"), ("B", "1"), ("C", "0")]
        )
    ],
)
example(
    "sector_valuation_ranks",
    [
        ("A", 1, 4, 20, 0.5),
        ("B", 1, 4, 20, 0.5),
        ("C", 3, 4, 20, 1.5),
        ("D", 4, 4, 20, 5),
    ],
    "symbol pe_rank sector_size sector_median relative_pe",
    raw_overview=[
        make_profile(raw_id, symbol, Sector="Tech", PERatio=pe_ratio)
        for raw_id, (symbol, pe_ratio) in enumerate(
            zip("ABCDEE", [10, "10.0", 30, 100, 5, "None"])
        )
    ],
)
PROFILE_DOCUMENTS = [
    *[
        make_profile(1, "A", at(0), Name="Old", EPS="1.5"),
        make_profile(2, "A", at(1), Name="Old", EPS=1.5),
    ],
    *[
        make_profile(3, "A", at(2), Name="Tied", EPS="9"),
        make_profile(4, "A", at(2), Name="New", EPS="-"),
    ],
]
example(
    "fundamentals_history",
    [(1, "Old", 1.5, at(0), at(2), 2), (2, "New", None, at(2), None, 1)],
    "version name eps valid_from valid_to documents",
    raw_overview=PROFILE_DOCUMENTS,
)
example(
    "upsert_company_profiles",
    [("New", None, 4, at(0))],
    "name eps raw_id first_seen_at",
    raw_overview=PROFILE_DOCUMENTS,
)
example(
    "crypto_market_share",
    [("A", MON, 0.4, 1, None), ("B", MON, 0.4, 1, None), ("C", MON, 0.2, 3, None)]
    + [("A", TUE, 1, 1, 0.5), ("B", WED, 1, 1, None)],
    "symbol trade_date market_share cap_rank daily_return",
    raw_crypto_daily=[
        make_crypto_document(1, "A", 2, 3),
        make_crypto_document(2, "B", 2, 0, 5),
        make_crypto_document(3, "C", 1),
    ],
)
example(
    "crypto_drawdown",
    [("A", 6, 0.75, MON, WED, date(2026, 3, 21)), ("B", 2, 0.5, MON, TUE, None)],
    raw_crypto_daily=[
        make_crypto_document(1, "A", 8, 8, 2, 2, 7, 8),
        make_crypto_document(2, "B", 4, 2, 0),
    ],
)
example(
    "build_cross_asset_mart",
    [
        ("equity", "AAA", MON, 0.12345, 20, "Monday's"),
        ("crypto", "AAA", MON, 3, 9, None),
    ]
    + [("crypto", "AAA", WED, 1e18, 1e36, None)],
    "asset_class symbol trade_date close_price traded_value name",
    raw_intraday=[
        document(
            1,
            series(
                {
                    str(market_time(0)): entry("2", "10"),
                    str(market_time(1)): entry("0.12345", "0"),
                }
            ),
        ),
        document(
            2,
            series(
                {
                    str(market_time(0)): entry("0", "10"),
                    str(market_time(2)): entry("5", "-1"),
                }
            ),
        ),
    ],
    raw_crypto_daily=[make_crypto_document(1, "AAA", "3", "1e18", "9" * 18)],
    raw_overview=[
        make_profile(1, "AAA", Name="Monday's"),
        make_profile(2, "AAA", TUESDAY_START, Name="Late"),
    ],
)
example(
    "stream_crypto_upsert",
    [(MON, 2, 2), (TUE, 1, 3)],
    "trade_date close_usd raw_id",
    raw_crypto_daily=[
        make_crypto_document(3, "A", 1, 1),
        make_crypto_document(2, "A", 2, "-", ingested_at=at(1)),
    ],
)
example(
    "stream_success_windows",
    [
        (at(-24 * 3600), 0, 1, 0),
        *[(at(-3600 * n), 1, 1, 0.5) for n in range(1, 24)],
        (START, 1, 0, 1),
    ],
    "window_start successes failures success_rate",
    ingestion_log=[result(1, -0.5, False), result(2, 0), result(2, 0)],
)
example(
    "stream_request_deadlines",
    [(1, 2, 2, True, at(120)), (2, 2, 0, False, None)],
    ingest_requests=[
        make_request(1, ["A", None]),
        make_request(2, ["A", "B"]),
        make_request(3, []),
    ],
    provider_responses=[
        make_response(request_id, pos=pos, finished_at=at(seconds))
        for request_id, pos, seconds in [
            (1, 0, 0),
            (1, 1, 120),
            (2, 0, -1),
            (2, 1, 120.1),
            (9, 0, 5),
        ]
    ],
)
example(
    "stream_range_breakouts",
    [
        ("AAA", TUE, "high", 20, market_time(1, 1), 30),
        ("AAA", TUE, "low", 10, market_time(4, 1), price(9.99)),
    ],
    staged_bars=[
        *[
            bar(market_time(m, 1), close)
            for m, close in enumerate([20, 21, 30, 0, 9.99])
        ],
        *[bar(market_time(2, 1), 15, raw_id=2), bar(market_time(0), 99)],
    ],
    raw_overview=[make_profile(1, "AAA", **make_52_week_range(10, 20))],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single small query leaves most cores idle."""

    def run_example(name: str, data_dir) -> list[tuple]:
        tables, columns, _ = EXAMPLES[name]
        result_df = registry.get_all_queries()[name](
            spark, write_dataset(data_dir, **tables)
        )
        return to_sorted_rows(result_df.select(columns or "*"))

    selected_tests = request.session.items
    query_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name][2])
