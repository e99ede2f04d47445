"""Test ingestion requests, attempts and results against hand-computed expected values."""

from tapemill.ingest import attempts, requests, results
from tests.compare import assert_rows_equal
from tests.rows import (
    START,
    THROTTLE_BODY,
    at,
    make_dataframe,
    make_request,
    make_response,
)


def test_request_validation_reports_first_failed_rule(spark):
    rows = [
        make_request(1, ["", "AAA", "AAA"]),
        make_request(2, [], data_type="forex"),
        make_request(3, ["AAA", None], bar_interval="2min"),
        make_request(4, ["AAA"], data_type=None),
        make_request(5, ["AAA"], data_type="crypto", bar_interval=""),
    ]
    expected = [
        (1, True, None, "1min", 3),
        (2, False, "no_symbols", "1min", 0),
        (3, False, "null_symbol", "2min", 2),
        (4, False, "bad_data_type", "1min", 1),
        (5, False, "bad_interval", "", 1),
    ]
    assert_rows_equal(
        requests.build_validation_report(
            make_dataframe(spark, "ingest_requests", rows)
        ),
        expected,
    )


def test_only_top_level_note_is_classified_as_throttled(spark):
    outcome_by_body = {
        '{"Note": null}': "throttled",
        '{"a": 1, "a": 2, "Note": {}}': "throttled",
        '{"a": {"Note": 1}}': "ok",
        '[{"Note": 1}]': "ok",
        '{"note": "Note"}': "ok",
        '{"Note": 1} and more': "malformed",
    }
    rows = [
        make_response(request_id, body=body)
        for request_id, body in enumerate(outcome_by_body)
    ]
    classified_df = attempts.classify(make_dataframe(spark, "provider_responses", rows))
    assert_rows_equal(
        classified_df.select("request_id", "outcome"),
        enumerate(outcome_by_body.values()),
    )


def test_summarize_attempts_respects_max_attempts(spark):
    success, throttled = {}, {"body": THROTTLE_BODY}
    server_error = {"http_status": 500}
    no_response = {"http_status": None}
    sequences = {
        1: [success],
        2: [throttled, throttled, success],
        3: [throttled, throttled, throttled, success],
        4: [no_response, success, throttled],
        5: [server_error] * 3,
    }
    rows = [
        make_response(request_id, attempt, **overrides)
        for request_id, sequence in sequences.items()
        for attempt, overrides in enumerate(sequence, 1)
    ]
    summary_df = attempts.summarize_attempts(
        make_dataframe(spark, "provider_responses", rows * 2), max_attempts=3
    )
    expected = [
        (1, "ok", 1, 0, 1_000_000),
        (2, "ok", 3, 2, 21_000_000),
        (3, "throttled", 3, 3, 21_000_000),
        (4, "ok", 2, 0, 11_000_000),
        (5, "http_error", 3, 0, 21_000_000),
    ]
    assert_rows_equal(summary_df.drop("pos", "symbol", "data_type"), expected)


def test_results_distinguish_loaded_fetched_and_failed_calls(spark):
    requests_df = make_dataframe(
        spark,
        "ingest_requests",
        [make_request(1, ["AAA", "ELEVENCHARS", "BBB", "CCC"])],
    )
    # The access key is a dummy value.
    forbidden = make_response(
        1, pos=2, http_status=403, error_text="GET /q?apikey=made-up&x=1"
    )
    responses_df = make_dataframe(
        spark,
        "provider_responses",
        [make_response(1), make_response(1, pos=1), forbidden],
    )
    expected = [
        ("AAA", True, 1, None, at(11)),
        ("ELEVENCHARS", True, 0, None, at(11)),
        ("BBB", False, 0, "http_error: status 403: GET /q?apikey=***&x=1", at(11)),
        ("CCC", False, 0, "not_attempted", START),
    ]
    columns = ["symbol", "success", "records_loaded", "error_text", "ingested_at"]
    assert_rows_equal(
        results.build_results_from_requests(requests_df, responses_df).select(columns),
        expected,
    )


def test_backoff_audit_accepts_delay_equal_to_minimum(spark):
    start_seconds = {1: 0, 2: 3, 3: 7.999999, 4: 17, 5: 60}
    rows = [
        make_response(1, n, requested_at=at(s), finished_at=at(s + 1))
        for n, s in start_seconds.items()
    ]
    audit_df = attempts.audit_backoff(
        make_dataframe(spark, "provider_responses", [*rows, make_response(2, 3)])
    )
    expected = [(1, 2, "ok"), (1, 3, "too_soon"), (1, 4, "ok"), (1, 5, "over_limit")]
    assert_rows_equal(
        audit_df.select("request_id", "attempt", "verdict"),
        [*expected, (2, 3, "unknown")],
    )
