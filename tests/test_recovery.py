"""Test that recovery requests cover each failed symbol once, can be ingested and are idempotent."""

import pytest

from tapemill.plans import ingest, recovery
from tapemill.sources import layout
from tapemill.sources.landing import LandingZone
from tests.compare import assert_rows_equal
from tests.rows import (
    START,
    at,
    make_dataframe,
    write_landing_files,
    make_probe,
    make_request,
    make_response,
    result,
)


def test_writes_one_ingestible_request_per_data_type(uncoalesced, warehouse, tmp_path):
    symbols = [f"S{n:04}" for n in range(2000)]
    failures = [
        result(n, 0, False, symbol=symbol) for n, symbol in enumerate(reversed(symbols))
    ]
    failures.append(result(-1, 0, False, symbol="C", data_type="crypto"))
    log_df = make_dataframe(uncoalesced, "ingestion_log", failures)
    request_zone = LandingZone(str(tmp_path / "requests"), "json")
    for timestamp in (START, at(300)):
        recovery.request_recovery(log_df, request_zone.path, timestamp)
    logged_df = ingest.ingest_requests(
        request_zone, *write_landing_files(tmp_path, provider_responses=[]), warehouse
    )
    expected = [("intraday", pos, symbol) for pos, symbol in enumerate(symbols)]
    assert_rows_equal(
        logged_df.select("data_type", "pos", "symbol"), [*expected, ("crypto", 0, "C")]
    )
    assert logged_df.select("request_id").distinct().count() == 2


@pytest.mark.parametrize("ids_per_millisecond", [recovery._IDS_PER_MILLISECOND, 1])
def test_failed_tasks_are_recovered_once_with_original_interval(
    spark, warehouse, tmp_path, monkeypatch, ids_per_millisecond
):
    monkeypatch.setattr(recovery, "_IDS_PER_MILLISECOND", ids_per_millisecond)

    def run_recovery(requests, responses, probes):
        inputs = {"ingest_requests": requests, "provider_responses": responses}
        zones = write_landing_files(tmp_path, **inputs, health_probes=probes)
        return recovery.recover_tasks(
            *zones, warehouse, str(tmp_path / "requests"), START
        )

    requests = [
        make_request(1, ["Z", "OK", "A", "Z"], run_id=1, bar_interval="15min"),
        make_request(2, [], run_id=1, submitted_at=at(120)),
        make_request(3, ["HAND"]),
        make_request(4, ["UNPROBED"], run_id=2, data_type="crypto"),
    ]
    responses = [
        make_response(1, pos=1),
        make_response(4),
        make_response(5),
        make_response(6),
    ]
    expected = [
        (1, 1, "intraday", "15min", "Z", 0),
        (1, 1, "intraday", "15min", "A", 1),
        (3, None, "intraday", "1min", "HAND", 0),
        (4, 2, "crypto", "1min", "UNPROBED", 0),
    ]
    assert_rows_equal(
        run_recovery(requests, responses, [make_probe(1, run_id=1)]), expected
    )
    rejected_df = warehouse.table(layout.REJECTED_REQUESTS).read()
    assert_rows_equal(
        rejected_df.select("request_id", "reject_reason"), [(2, "no_symbols")]
    )

    new_requests = [
        make_request(5, ["OK"], run_id=1, data_type="crypto"),
        make_request(6, ["OK", "NEW"]),
    ]
    expected.append((6, None, "intraday", "1min", "NEW", 0))
    assert_rows_equal(run_recovery(requests + new_requests, [], []), expected)
    written_df = recovery.read_recovery_requests(spark, str(tmp_path / "requests"))
    id_pairs = (
        written_df.select("request_id", "recovers_request_id").distinct().collect()
    )
    assert len(id_pairs) == len(dict(id_pairs)) == 4 and max(dict(id_pairs)) < 0
