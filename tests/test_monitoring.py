"""Test boundary conditions in the monitoring reports."""

from tapemill.monitoring import budget, incidents, panels
from tests.compare import assert_rows_equal
from tests.rows import START, at, make_dataframe, make_probe, make_response, result


def test_freshness_status_changes_at_five_and_fifteen_minutes(spark):
    ages = [299.999999, 300, 899, 900]
    rows = [
        result(request_id, -age, symbol=str(request_id))
        for request_id, age in enumerate(ages)
    ]
    rows += [
        result(8, 0, symbol="unloaded", records_loaded=0),
        result(9, 1, symbol="later"),
    ]
    expected = [
        (299, "green"),
        (300, "yellow"),
        (899, "yellow"),
        (900, "red"),
        (None, "red"),
    ]
    freshness_df = panels.freshness(make_dataframe(spark, "ingestion_log", rows), START)
    assert_rows_equal(freshness_df.select("stale_seconds", "freshness"), expected)


def test_health_status_depends_on_provider_not_warehouse(spark):
    probes = [
        make_probe(1, http_status=500),
        make_probe(2, warehouse_connected=False),
        make_probe(3, -60),
    ]
    log_df = make_dataframe(
        spark, "ingestion_log", [result(1, 5, records_loaded=0), result(2, 9, False)]
    )
    health_df = panels.health(make_dataframe(spark, "health_probes", probes), log_df)
    assert_rows_equal(health_df, [("healthy", True, False, START, at(5))])


def test_24_hour_window_excludes_start_and_includes_end(spark):
    rows = [
        result(1, -86_400),
        result(2, -86_399, False),
        result(3, 0),
        result(3, 0),
        result(4, 1),
    ]
    rates_df = panels.success_rates(make_dataframe(spark, "ingestion_log", rows), START)
    assert_rows_equal(
        rates_df, [("intraday", False, 1, 1, 0.5), ("all", True, 1, 1, 0.5)]
    )


def test_only_strictly_later_success_closes_failure(spark):
    rows = [
        result(1, 0, False, symbol="closed"),
        result(2, 1, symbol="closed", records_loaded=0),
    ]
    rows += [result(3, 0, False, symbol="tied"), result(4, 0, symbol="tied")]
    rows += [result(5, -1, False, symbol="tied"), result(6, 9000, False, symbol="tied")]
    rows += [result(7, 0, False, symbol="never")]
    expected = [("never", 0, 1, START, START), ("tied", 1, 2, START, at(9000))]
    open_failures_df = incidents.open_failures(
        make_dataframe(spark, "ingestion_log", rows)
    )
    assert_rows_equal(open_failures_df.drop("data_type"), expected)


def test_outage_ends_when_slot_has_no_probes_or_only_half_fail(spark):
    probes = [
        make_probe(n, seconds, http_status=None)
        for n, seconds in enumerate([0, 300, 900, 1200])
    ]
    log_rows = [result(1, 0, False), result(2, 599, records_loaded=0), result(3, 600)]
    outages_df = incidents.detect_outages(
        make_dataframe(spark, "health_probes", [*probes, make_probe(9, 1200)]),
        make_dataframe(spark, "ingestion_log", log_rows),
    )
    expected = [
        ("provider", START, at(600), 2, 2, 1, 1),
        ("provider", at(900), at(1200), 1, 0, 0, 0),
    ]
    assert_rows_equal(outages_df, expected)


def test_fetcher_rate_limit_allows_burst_then_one_call_every_twelve_seconds(
    spark, monkeypatch
):
    monkeypatch.setattr(budget, "CALLS_PER_BLOCK", 4)
    call_offsets = {
        1: [12 * call for call in range(50)],
        2: [0] * 5 + [12 * call for call in range(1, 20)],
        3: [0, *[900] * 6],
        4: [10 * call for call in range(27)],
        None: [0] * 9,
    }
    responses = [
        make_response(request_id, pos=pos, requested_at=at(offset))
        for request_id, offsets in enumerate(call_offsets.values())
        for pos, offset in enumerate(offsets)
    ]
    fetchers = [
        {"request_id": n, "fetcher_id": fetcher_id}
        for n, fetcher_id in enumerate(call_offsets)
    ]
    usage_df = budget.compute_budget_usage(
        make_dataframe(spark, "provider_responses", responses * 2),
        make_dataframe(spark, "request_fetchers", fetchers),
    )
    expected = [
        (1, 50, 1, 0),
        (2, 24, 5, 0),
        (3, 7, 6, 1),
        (4, 27, 32 / 6, 2),
        (None, 9, None, 0),
    ]
    assert_rows_equal(
        usage_df.select("fetcher_id", "attempts", "peak_used", "over_budget"), expected
    )
