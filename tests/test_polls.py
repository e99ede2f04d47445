"""Test coverage gaps and redundant polls against hand-calculated results."""

from datetime import date, datetime

from tapemill.quality import polls
from tests.compare import assert_rows_equal
from tests.rows import START, at, market_time, document, entry, make_dataframe, series


def make_poll(
    raw_id: int, timestamps: list, interval: str = "1min", **overrides
) -> dict:
    return document(
        raw_id, series({str(ts): entry() for ts in timestamps}, interval), **overrides
    )


def test_gaps_are_reported_only_between_non_contiguous_documents(spark):
    rows = [
        make_poll(1, [market_time(0), market_time(30)]),
        make_poll(2, [market_time(5), market_time(6)]),
        make_poll(3, [market_time(31)]),
    ]
    rows += [
        make_poll(4, [market_time(33), market_time(0, days=2)]),
        make_poll(5, [market_time(0, days=1), "latest"]),
    ]
    rows += [
        make_poll(6, [market_time(32)], "5min"),
        make_poll(7, [market_time(32)], symbol="other"),
        document(8, {}),
    ]
    gaps_df = polls.find_coverage_gaps(make_dataframe(spark, "raw_intraday", rows))
    assert_rows_equal(gaps_df, [("AAA", market_time(32), market_time(33), 1)])


def test_gaps_count_only_trading_minutes_even_across_dst_transition(spark):
    bounds = {
        "weekend": (datetime(2026, 3, 6, 19, 59), datetime(2026, 3, 9, 4)),
        "night": (datetime(2026, 3, 9, 19, 59), datetime(2026, 3, 10, 4)),
        "noon to noon": (datetime(2026, 3, 6, 11, 59), datetime(2026, 3, 9, 12)),
        "over a holiday": (datetime(2026, 4, 2, 19, 58), datetime(2026, 4, 6, 4, 1)),
    }
    rows = [
        make_poll(n, [ts], symbol=symbol)
        for symbol in bounds
        for n, ts in enumerate(bounds[symbol])
    ]
    gaps_df = polls.find_coverage_gaps(
        make_dataframe(spark, "raw_intraday", rows), holidays=[date(2026, 4, 3)]
    )
    assert_rows_equal(
        gaps_df.select("symbol", "gap_minutes"),
        [("noon to noon", 960), ("over a holiday", 2)],
    )


def test_daily_yield_attributes_each_bar_to_its_earliest_poll(spark):
    rows = [
        make_poll(1, [market_time(0), market_time(1)], ingested_at=at(9)),
        make_poll(2, [market_time(0), market_time(1)]),
    ]
    rows += [
        make_poll(3, [market_time(0)], "5min"),
        document(4, {}),
        document(5, {}, symbol=""),
    ]
    expected = [("AAA", START.date(), 4, 2, 3, 0.5), ("", START.date(), 1, 0, 0, 1.0)]
    assert_rows_equal(
        polls.daily_yield(make_dataframe(spark, "raw_intraday", rows)), expected
    )
