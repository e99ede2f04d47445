"""Batch ingestion of newly landed requests and responses into bronze and the ingestion log."""

from pyspark.sql import DataFrame

from tapemill import schemas
from tapemill.ingest.attempts import CALL_KEYS
from tapemill.ingest.requests import (
    build_provider_calls,
    normalize_requests,
    with_reject_reason,
)
from tapemill.ingest.results import (
    CALL_DETAIL_COLUMNS,
    build_results_from_calls,
    build_results_from_responses,
)
from tapemill.plans import bronze
from tapemill.plans.concurrency import run_concurrently
from tapemill.plans.recording import (
    store_pending_responses,
    record_results,
    union_pending_responses,
)
from tapemill.sources import layout
from tapemill.sources.inbox import discover_new_deliveries, read_landed
from tapemill.sources.landing import LandingZone
from tapemill.sources.warehouse import Warehouse


def ingest_requests(
    requests: LandingZone, responses: LandingZone, warehouse: Warehouse
) -> DataFrame:
    """Ingest valid requests, quarantine invalid ones, and return the ingestion log.

    Only new files are read, and a request and its attempts may land in any order. A failed call
    is logged rather than raised, so it does not block other calls.
    """
    for request_files, response_files in discover_new_deliveries(
        warehouse, "ingest", requests, responses
    ):
        _ingest(
            warehouse,
            read_requests(warehouse, request_files),
            read_responses(warehouse, response_files),
        )
    warehouse.publish(*layout.BRONZE.values(), layout.INGESTION_LOG)
    return warehouse.table(layout.INGESTION_LOG).read()


def load_responses(responses: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Load new responses without their requests, check id uniqueness, and return all of bronze.

    All ids are checked before the first load; after that, only newly assigned ids are checked.
    """
    if not bronze.last_loaded_id(warehouse):
        bronze.require_unique_ids(warehouse)
    for (new_files,) in discover_new_deliveries(warehouse, "load", responses):
        last_checked_id = bronze.last_loaded_id(warehouse)
        attempts = read_responses(warehouse, new_files)
        record_results(warehouse, build_results_from_responses(attempts), attempts)
        bronze.require_unique_ids(warehouse, above=last_checked_id)
    warehouse.publish(*layout.BRONZE.values())
    return bronze.read_stored_documents(warehouse)


def read_requests(warehouse: Warehouse, requests: LandingZone) -> DataFrame:
    """Read and normalize landed requests, which may have one row per request or one per symbol."""
    return normalize_requests(read_landed(warehouse, requests, schemas.LANDED_REQUESTS))


def read_responses(warehouse: Warehouse, responses: LandingZone) -> DataFrame:
    """Read landed responses, quarantining corrupt records."""
    return read_landed(warehouse, responses, schemas.PROVIDER_RESPONSES)


def quarantine_invalid_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Store the requests that fail validation, with their reject reason."""
    invalid = with_reject_reason(requests).filter("reject_reason IS NOT NULL")
    warehouse.table(layout.REJECTED_REQUESTS).append_new(invalid)


def _ingest(warehouse: Warehouse, requests: DataFrame, responses: DataFrame) -> None:
    calls = build_provider_calls(requests).select(CALL_DETAIL_COLUMNS)
    attempts = union_pending_responses(warehouse, responses, calls)
    # The log has a row for each call of an earlier request, even if it was never attempted.
    logged = warehouse.table(layout.INGESTION_LOG).matching(responses)
    previous_calls = logged.withColumnRenamed("ingested_at", "submitted_at").select(
        CALL_DETAIL_COLUMNS
    )
    calls = calls.union(previous_calls).dropDuplicates(CALL_KEYS)
    run_concurrently(
        warehouse.spark,
        lambda: record_results(
            warehouse, build_results_from_calls(calls, attempts), attempts
        ),
        lambda: store_pending_responses(warehouse, responses, calls),
        lambda: quarantine_invalid_requests(warehouse, requests),
    )
