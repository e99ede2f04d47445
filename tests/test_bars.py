"""Tests for bar summaries, data quality checks and analytics, using hand-computed cases."""

from datetime import date
from itertools import groupby, product
from math import prod
from random import Random
from statistics import mean

import pytest

from tapemill.analytics.backtest import backtest
from tapemill.analytics.returns import daily_closes
from tapemill.analytics.splits import adjust_for_splits
from tapemill.marts import bars, grid, summary
from tapemill.marts.queries import latest_bars
from tapemill.operators import joins, skew
from tapemill.quality.bars import find_bad_ticks
from tapemill.quality.queries import bar_revisions, check_unique_keys
from tapemill.sources.dataset import read_table
from tests.compare import (
    assert_matches_reference,
    assert_rows_equal,
    to_sorted_rows,
    run_reference_sql,
)
from tests.metrics import measure_shuffle_rows
from tests.rows import (
    at,
    bar,
    market_time,
    document,
    make_dataframe,
    price,
    write_dataset,
)

DAY = date(2026, 3, 16)
TWO_BARS = [
    bar(market_time(0), 11, 100, open_price=10, high_price=12, low_price=9),
    bar(market_time(1), 14, 300, open_price=11, high_price=15, low_price=10),
]


def current(spark, rows):
    return bars.current_bars(make_dataframe(spark, "staged_bars", rows))


def test_duplicate_ingestion_only_inflates_summary_with_duplicates(spark):
    duplicated_rows = TWO_BARS + [
        row | {"raw_id": 2, "ingested_at": at(300)} for row in TWO_BARS
    ]
    expected_deduplicated = [("AAA", DAY, 10, 15, 9, 14, 400, price(13.25), 2)]
    assert_rows_equal(
        summary.daily_summary(current(spark, duplicated_rows)), expected_deduplicated
    )
    expected_inflated = [("AAA", DAY, 10, 15, 9, 14, 800, price(13.25), 4)]
    assert_rows_equal(
        summary.daily_summary_with_duplicates(
            make_dataframe(spark, "staged_bars", duplicated_rows)
        ),
        expected_inflated,
    )


def test_vwap_and_open_price_edge_cases(spark):
    cases = {
        "near half": [("1.0000", 50_001), ("1.0001", 49_999)],
        "no volume": [(10, 0), (10, 0)],
        "no close": [(None, 100), (10, 100)],
        "overflow": [(10, 2**62), (10, 2**62)],
    }
    rows = [
        bar(market_time(minute), *values, symbol=symbol)
        for symbol, day_bars in cases.items()
        for minute, values in enumerate(day_bars)
    ]
    expected = [("near half", 1, 1), ("no volume", 10, None), ("no close", None, 5)]
    summary_df = summary.daily_summary(current(spark, rows)).select(
        "symbol", "open_price", "vwap"
    )
    assert_rows_equal(summary_df, [*expected, ("overflow", 10, None)])


def test_latest_bars_handles_many_duplicates_and_sub_minute_timestamps(spark):
    rows = [bar(market_time(minute)) for minute in (0, 200, 200.5, 300)]
    rows += [bar(market_time(0, days=1), raw_id=raw_id) for raw_id in range(50)]
    latest_df = bars.get_latest_bars(
        make_dataframe(spark, "staged_bars", rows), 3
    ).select("recency", "ts")
    assert_rows_equal(
        latest_df,
        [(1, market_time(0, days=1)), (2, market_time(300)), (3, market_time(200.5))],
    )


def test_price_grid_forward_fills_across_days_without_lookahead(spark):
    rows = [
        bar(market_time(5), 1),
        bar(market_time(400), 2),
        bar(market_time(0, days=3), 0),
    ]
    prices = dict(
        to_sorted_rows(
            grid.build_price_grid(current(spark, rows)).select("grid_ts", "price")
        )
    )
    assert len(prices) == 2 * 78
    assert [prices[market_time(minute)] for minute in (5, 10, 390)] == [None, 1, 1]
    assert prices[market_time(5, days=3)] == prices[market_time(390, days=3)] == 2


def test_close_deviating_exactly_ten_percent_is_not_a_bad_tick(spark):
    closes = {"at": "0.33", "beyond": "0.3301"}
    rows = [
        bar(market_time(minute), close if minute == 2 else "0.3", symbol=symbol)
        for symbol, close in closes.items()
        for minute in range(5)
    ]
    assert_rows_equal(
        find_bad_ticks(current(spark, rows)),
        [("beyond", market_time(2), price("0.3301"), 0.3, 4)],
    )


@pytest.mark.parametrize("tail_length", [1, 1000])
def test_daily_closes_are_independent_of_tail_length(spark, datasets, tail_length):
    closes = daily_closes(
        read_table(spark, datasets["awkward"], "staged_bars"), tail_length
    )
    assert_rows_equal(
        closes,
        run_reference_sql("daily_closes", datasets["awkward"]).drop_columns("growth"),
    )


def test_bar_revisions_match_reference_with_hot_keys(spark, datasets, monkeypatch):
    data_dir = datasets["awkward"]
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    regular_df, hot_df = skew.split_off_hot_keys(
        read_table(spark, data_dir, "staged_bars"), bars.BAR_KEY
    )
    assert (
        hot_df.count() > 1000
        and regular_df.groupBy(bars.BAR_KEY).count().filter("count > 10").isEmpty()
    )
    assert_matches_reference(bar_revisions(spark, data_dir), "bar_revisions", data_dir)


def test_latest_bars_match_reference_with_hot_keys(spark, datasets, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    assert_matches_reference(
        latest_bars(spark, datasets["awkward"]), "latest_bars", datasets["awkward"]
    )


def test_adjusts_for_splits_but_not_bad_ticks(spark):
    closes = [100, 102, 51, 52, 520, 52, 53, 212, 210]
    rows = [bar(market_time(0, days=day), close) for day, close in enumerate(closes)]
    adjusted_rows = to_sorted_rows(
        adjust_for_splits(daily_closes(make_dataframe(spark, "staged_bars", rows)))
    )
    assert [row[3] for row in adjusted_rows] == [
        None,
        None,
        2,
        None,
        None,
        None,
        None,
        0.25,
        None,
    ]
    assert [row[4] for row in adjusted_rows] == [
        200,
        204,
        204,
        208,
        2080,
        208,
        212,
        212,
        210,
    ]


def test_split_detection_ignores_price_crashes_and_marks_boundary_splits_unconfirmed(
    spark,
):
    closes = {
        "crash": [100, 100, 13.5, 13.5],
        "3 for 2": [90, 90, 60, 60],
        "second day": [100, 50, 50, 50],
        "latest day": [10, 10, 10, 100],
    }
    rows = [
        bar(market_time(0, days=day), close, symbol=symbol)
        for symbol in closes
        for day, close in enumerate(closes[symbol])
    ]
    adjusted_df = adjust_for_splits(
        daily_closes(make_dataframe(spark, "staged_bars", rows))
    )
    splits_df = adjusted_df.dropna().select("symbol", "split_ratio", "unconfirmed")
    assert_rows_equal(
        splits_df,
        [("3 for 2", 1.5, False), ("second day", 2, True), ("latest day", 0.1, True)],
    )


@pytest.mark.parametrize("bars_per_block", [2, 7, 1000])
def test_backtest_results_are_independent_of_block_size(spark, bars_per_block):
    rng = Random(5)
    rules = [(1, 2), (3, 8)]
    expected = []
    closes_by_symbol = {
        str(size): [rng.randint(1, 4) for _ in range(size)] for size in range(1, 60, 3)
    }
    for (symbol, closes), (fast, slow) in product(closes_by_symbol.items(), rules):
        prefixes = [closes[: i + 1] for i in range(len(closes))]
        signals = [
            len(prefix) >= slow and mean(prefix[-fast:]) > mean(prefix[-slow:])
            for prefix in prefixes
        ]
        signal_runs = groupby(
            zip(signals, [*closes[1:], closes[-1]]), key=lambda pair: pair[0]
        )
        trades = [[close for _, close in run] for signal, run in signal_runs if signal]
        gross_returns = [trade[-1] / trade[0] for trade in trades]
        metrics = (
            len(gross_returns),
            sum(ratio > 1 for ratio in gross_returns),
            prod(gross_returns, start=1.0),
        )
        expected.append((symbol, fast, slow, *metrics, closes[-1] / closes[0]))
    rows = [
        bar(market_time(400 * i), close, symbol=symbol)
        for symbol, closes in closes_by_symbol.items()
        for i, close in enumerate([*closes, 0, None])
    ]
    assert_rows_equal(backtest(current(spark, rows), rules, bars_per_block), expected)


@pytest.mark.parametrize("bars_per_block", [1, 5, 6, 7])
def test_backtest_sorts_null_timestamps_first_and_skips_null_symbols(
    spark, bars_per_block
):
    timestamps = [
        None,
        market_time(0, days=-30_000),
        market_time(0),
        market_time(1),
        market_time(0, 1),
        market_time(0, days=400),
    ]
    rows = [
        bar(ts, close, symbol=symbol)
        for symbol in ("", None)
        for ts, close in zip(timestamps, [1, 2, 4, 3, 5, 6])
    ]
    rows += [bar(market_time(0), None, symbol="unpriced")]
    backtest_df = backtest(current(spark, rows * 2), [(1, 2)], bars_per_block)
    assert_rows_equal(backtest_df, [("", 1, 2, 2, 0, 0.75, 6.0)])


def generate_ten_weeks_of_bars() -> list[dict]:
    rng = Random(7)
    return [
        bar(market_time(minute, day), rng.randint(1, 9))
        for day in range(70)
        for minute in range(9)
    ]


def test_backtest_partitions_bars_into_blocks_in_one_shuffle(spark):
    rows = generate_ten_weeks_of_bars()
    backtest_df = backtest(current(spark, rows), [(2, 5)], bars_per_block=100)
    full_shuffle_sizes = [
        count for count in measure_shuffle_rows(backtest_df) if count >= len(rows)
    ]
    assert len(full_shuffle_sizes) == 1 and full_shuffle_sizes[0] < 1.2 * len(rows)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_backtest_with_intraday_block_boundaries_matches_single_block(
    spark, monkeypatch, broadcast_bytes
):
    bars_df = current(
        spark, [*generate_ten_weeks_of_bars(), bar(market_time(0), symbol="short")]
    )
    single_block_rows = to_sorted_rows(backtest(bars_df, [(2, 5), (7, 30)]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert_rows_equal(
        backtest(bars_df, [(2, 5), (7, 30)], bars_per_block=25), single_block_rows
    )


def test_duplicate_bronze_ids_are_reported_per_table(spark, tmp_path):
    intraday = [document(1, {}), document(1, {}), document(1, []), document(2, {})]
    data_dir = write_dataset(
        tmp_path, raw_intraday=intraday, raw_overview=[document(2, {})]
    )
    assert_rows_equal(check_unique_keys(spark, data_dir), [("raw_intraday", "1", 3, 2)])
