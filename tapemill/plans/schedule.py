"""Set-based batch processing of scheduled runs.

A *run* is one trigger of the schedule. It requires a heartbeat probe and has one independent *task*
per data type. A task tries its requests in order until one succeeds or the try limit is reached.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill import feeds, schemas
from tapemill.ingest.attempts import CALL_KEYS
from tapemill.ingest.requests import explode_symbols, build_provider_calls
from tapemill.ingest.results import build_results_from_requests
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import first_per_key, top_per_key
from tapemill.plans.concurrency import run_concurrently
from tapemill.plans.ingest import read_requests, read_responses
from tapemill.plans.recording import (
    store_pending_responses,
    record_results,
    union_pending_responses,
    retract_results,
)
from tapemill.sources import layout
from tapemill.sources.inbox import discover_new_deliveries, read_landed
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import checkpointed
from tapemill.sources.tables import Table
from tapemill.sources.warehouse import Warehouse

TASK_KEY = ["run_id", "data_type"]


def carry_out_runs(
    requests: LandingZone,
    responses: LandingZone,
    probes: LandingZone,
    warehouse: Warehouse,
    max_tries: int = feeds.MAX_TASK_TRIES,
) -> DataFrame:
    """Process the runs with newly landed input and return the stored report for all runs.

    A run is never finalized. Whenever one of its requests, responses or probes lands, it is
    recomputed from all of its input, so the result does not depend on how that input is batched.
    A retry is retracted if late-arriving data shows that the previous try succeeded.
    """
    for zones in discover_new_deliveries(
        warehouse, "schedule", requests, responses, probes
    ):
        new_requests, new_responses, new_probes = read_run_inputs(warehouse, *zones)
        _process_runs(
            warehouse,
            new_requests.filter("run_id IS NOT NULL"),
            new_responses,
            new_probes,
            max_tries,
        )
    return warehouse.table(layout.SCHEDULED_RUNS).read()


def read_run_inputs(
    warehouse: Warehouse,
    requests: LandingZone,
    responses: LandingZone,
    probes: LandingZone,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed requests, responses and heartbeat probes."""
    return (
        read_requests(warehouse, requests),
        read_responses(warehouse, responses),
        read_landed(warehouse, probes, schemas.HEALTH_PROBES).filter(
            "run_id IS NOT NULL"
        ),
    )


def union_stored_rows(new_df: DataFrame, table: Table, runs: DataFrame) -> DataFrame:
    """Union new rows with the stored rows for the given runs and deduplicate."""
    return new_df.unionByName(table.matching(runs, ["run_id"])).distinct()


def _process_runs(
    warehouse: Warehouse,
    requests: DataFrame,
    responses: DataFrame,
    probes: DataFrame,
    max_tries: int,
) -> None:
    specs = (
        layout.INGESTION_LOG,
        layout.RUN_REQUESTS,
        layout.RUN_PROBES,
        layout.SCHEDULED_RUNS,
    )
    log, stored_requests, stored_probes, report = map(warehouse.table, specs)
    # A response only affects its run if its request was tried, in which case the log has the run ID.
    sources = requests, probes, log.matching(responses)
    runs = reduce(DataFrame.union, (df.select("run_id") for df in sources))
    heartbeats = _get_heartbeats(union_stored_rows(probes, stored_probes, runs))
    pending = join_lookup(
        union_stored_rows(requests, stored_requests, runs),
        heartbeats,
        ["run_id"],
        "left",
    )
    pending = checkpointed(pending.fillna({"heartbeat": "missing"}))

    is_supported_type = F.col("data_type").isin(*feeds.DATA_TYPES)
    runnable = pending.filter("heartbeat != 'missing'").filter(is_supported_type)
    queued = top_per_key(
        runnable, TASK_KEY, ["submitted_at", "request_id"], max_tries, "try_number"
    )
    attempts = union_pending_responses(
        warehouse, responses, build_provider_calls(queued)
    )
    outcomes = results = checkpointed(build_results_from_requests(queued, attempts))
    if log.periods:
        outcomes = results.unionByName(log.matching(results))
        outcomes = outcomes.groupBy(CALL_KEYS).agg(
            F.bool_or("success").alias("success")
        )
    tries = checkpointed(_get_tries_until_success(queued, outcomes))
    tried_results = results.join(tries, "request_id", "left_semi")

    retract_results(warehouse, pending.join(tries, "request_id", "left_anti"))
    run_concurrently(
        warehouse.spark,
        lambda: record_results(warehouse, tried_results, attempts, append_only=False),
        lambda: store_pending_responses(warehouse, responses, tried_results),
        lambda: _replace_recovery_symbols(
            warehouse, pending, _get_symbols_to_recover(tries, outcomes)
        ),
        lambda: stored_requests.append_new(requests),
        lambda: stored_probes.append_new(probes),
    )
    report.upsert_changed(_build_run_report(pending, tries))


def _replace_recovery_symbols(
    warehouse: Warehouse, runs: DataFrame, symbols: DataFrame
) -> None:
    """Replace the stored recovery symbols for the given runs with ``symbols``."""
    recovery_table = warehouse.table(layout.RECOVERY_SYMBOLS)
    if recovery_table.periods:
        symbols = checkpointed(symbols)
        existing = recovery_table.matching(runs, ["run_id"])
        recovery_table.withdraw(
            checkpointed(existing.join(symbols, [*TASK_KEY, "symbol"], "left_anti"))
        )
    recovery_table.append_new(symbols)


def _get_heartbeats(probes: DataFrame) -> DataFrame:
    """Derive each run's ``heartbeat`` status from its first probe. Degraded runs still execute."""
    first_probes = first_per_key(probes, ["run_id"], ["probed_at", "probe_id"])
    heartbeat = F.when(F.col("http_status") == 200, "healthy").otherwise("degraded")
    return first_probes.select("run_id", heartbeat.alias("heartbeat"))


def _get_tries_until_success(queued: DataFrame, results: DataFrame) -> DataFrame:
    """Return each task's tries through its first success. Invalid ones have no results and fail."""
    request_outcomes = results.groupBy("request_id").agg(
        F.bool_and("success").alias("passed")
    )
    first_success = F.min(F.when(F.col("passed"), F.col("try_number"))).over(
        Window.partitionBy(TASK_KEY)
    )
    return (
        queued.join(request_outcomes, "request_id", "left")
        .withColumns(
            {"first_pass": first_success, "task_failed": first_success.isNull()}
        )
        .filter("task_failed OR try_number <= first_pass")
    )


def _get_symbols_to_recover(tries: DataFrame, results: DataFrame) -> DataFrame:
    """Return the symbols of failed tasks that did not succeed in the last try including them."""
    is_failed = ~F.col("success").eqNullSafe(True)
    return (
        explode_symbols(tries.filter("task_failed"))
        .filter("symbol IS NOT NULL")
        .join(results.select(*CALL_KEYS, "success"), CALL_KEYS, "left")
        .groupBy(*TASK_KEY, "symbol")
        .agg(F.max(F.struct("try_number", is_failed.alias("failed"))).alias("last_try"))
        .filter("last_try.failed")
    )


def _build_run_report(pending: DataFrame, tries: DataFrame) -> DataFrame:
    """Build one summary row per pending run, counting each task by its first try."""
    run_cols = ["run_id", "heartbeat"]
    is_first_try = F.col("try_number") == 1
    return (
        tries.select(*run_cols, "try_number", "task_failed")
        .unionByName(pending.select(run_cols), allowMissingColumns=True)
        .groupBy(run_cols)
        .agg(
            F.count_if(is_first_try).alias("tasks"),
            F.count_if(is_first_try & F.col("task_failed")).alias("failed_tasks"),
            F.count("try_number").alias("tries"),
        )
        .withColumn(
            "needs_recovery", F.expr("failed_tasks > 0 OR heartbeat = 'missing'")
        )
    )
