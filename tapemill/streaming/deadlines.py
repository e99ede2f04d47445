"""Match requests to responses to determine which received all their data by the deadline.

A stream-stream join would drop rows behind its watermark. Instead, both streams are converted to
call events: the submission (attempt 0) and each successful attempt. A request is re-evaluated
whenever one of its events arrives, so the two sides may arrive in any order and with any delay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill import feeds, schemas
from tapemill.functions.times import add_seconds
from tapemill.ingest.attempts import ATTEMPT_KEYS, CALL_KEYS, get_attempts_within_limit
from tapemill.ingest.requests import explode_symbols, normalize_requests
from tapemill.plans.concurrency import run_concurrently
from tapemill.sources import layout
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse
from tapemill.streaming.runner import start_batch_stream


def start_deadlines(
    requests: LandingZone,
    responses: LandingZone,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates each request's deadline status as requests and responses arrive."""

    def batch_handler(
        warehouse: Warehouse, request_batch: DataFrame, response_batch: DataFrame
    ) -> None:
        apply_events(
            warehouse, call_events(normalize_requests(request_batch), response_batch)
        )

    sources = (requests, schemas.LANDED_REQUESTS), (
        responses,
        schemas.PROVIDER_RESPONSES,
    )
    return start_batch_stream(sources, warehouse, "deadlines", every, batch_handler)


def call_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Build a submission event per requested symbol and a completion event per successful attempt."""
    calls = explode_symbols(requests)
    successful_attempts = get_attempts_within_limit(responses).filter("outcome = 'ok'")
    submissions = calls.selectExpr(
        *CALL_KEYS, "0 AS attempt", "submitted_at AS happened_at"
    )
    return submissions.unionByName(
        successful_attempts.selectExpr(*ATTEMPT_KEYS, "finished_at AS happened_at")
    )


def apply_events(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append a batch's new events and upsert the deadline status of the affected requests."""
    events_table = warehouse.table(layout.CALL_EVENTS)
    incoming_events = checkpointed(batch.distinct())
    existing_events = events_table.candidates(incoming_events).select(
        incoming_events.columns
    )
    new_events = incoming_events.join(existing_events, ATTEMPT_KEYS, "left_anti")
    statuses = _evaluate_deadlines(
        existing_events.unionByName(incoming_events),
        incoming_events.select("request_id").distinct(),
    )
    run_concurrently(
        warehouse.spark,
        lambda: events_table.append(new_events),
        lambda: warehouse.table(layout.REQUEST_DEADLINES).upsert(
            checkpointed(statuses)
        ),
    )


def _evaluate_deadlines(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the deadline status of the given requests. ``events`` may contain duplicates."""
    calls = events.filter("attempt = 0").selectExpr(
        *CALL_KEYS, "happened_at AS submitted_at"
    )
    responses = events.filter("attempt > 0").selectExpr(
        *CALL_KEYS, "happened_at AS finished_at"
    )
    deadline = add_seconds("submitted_at", feeds.TASK_TIMEOUT_SECONDS)
    within_deadline = F.col("finished_at").between(F.col("submitted_at"), deadline)
    all_on_time = F.count("answered_at") == F.count("*")
    return (
        calls.join(requests, "request_id")
        .join(responses, CALL_KEYS, "left")
        .groupBy(CALL_KEYS)
        .agg(F.min(F.when(within_deadline, F.col("finished_at"))).alias("answered_at"))
        .groupBy("request_id")
        .agg(
            F.count("*").cast("int").alias("calls"),
            F.count("answered_at").cast("int").alias("answered"),
            all_on_time.alias("on_time"),
            F.when(all_on_time, F.max("answered_at")).alias("completed_at"),
        )
    )
