"""Recovery: generate new ingest requests for failed symbols.

Each recovery request is written as JSON Lines with one row per symbol, so its size is unbounded.
It has a negative ID, to avoid collisions with submitted requests, and references what it recovers.

Requests are partitioned as ``batch=N/reach=M``. ``reach`` is a watermark that increases over time.
Each partition is labelled with its maximum, so lookups of earlier requests prune nearly all of them.
"""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapemill import feeds, schemas
from tapemill.ingest.attempts import CALL_KEYS, get_attempts_within_limit
from tapemill.ingest.requests import explode_symbols, with_reject_reason
from tapemill.monitoring.incidents import open_failures
from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import running_totals
from tapemill.operators.ranking import number_rows
from tapemill.plans.concurrency import run_concurrently
from tapemill.plans.ingest import quarantine_invalid_requests
from tapemill.plans.schedule import TASK_KEY, read_run_inputs, union_stored_rows
from tapemill.sources import layout
from tapemill.sources.files import FileSystem
from tapemill.sources.inbox import discover_new_deliveries
from tapemill.sources.landing import LandingZone, write_json_lines
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse

_CAUSE_SCHEMA = (
    "recovers_request_id bigint, recovers_run_id bigint, recovers_failures string"
)
_IDS_PER_MILLISECOND = 2**20


def request_recovery(
    log: DataFrame, requests_path: str, submitted_at: datetime
) -> DataFrame:
    """Write one recovery request per data type with open failures and return the failed symbols.

    A data type is skipped if a request in ``requests_path`` already covers exactly those failures.
    """
    failures = checkpointed(open_failures(log))
    digest = F.concat_ws(
        ":", "data_type", F.hex(F.bit_xor(F.xxhash64("symbol", "last_failed_at")))
    )
    watermark = F.max(F.unix_micros("last_failed_at")).alias("reach")
    causes = failures.groupBy("data_type").agg(
        digest.alias("recovers_failures"), watermark
    )
    symbols = join_lookup(
        failures.select("data_type", "pos", "symbol"), causes, ["data_type"]
    )
    _write_requests(symbols, "recovers_failures", requests_path, submitted_at)
    return failures


def recover_tasks(
    requests: LandingZone,
    responses: LandingZone,
    probes: LandingZone,
    warehouse: Warehouse,
    requests_path: str,
    submitted_at: datetime,
) -> DataFrame:
    """Write one recovery request for the failed symbols in each failed task's last valid try.

    A manual request is its own task, and all calls in a run without a probe count as failed. The
    new request inherits the try's data type and interval. Only tasks with newly landed input are
    processed, and each try is recovered at most once. Returns the rows of all task recovery
    requests in ``requests_path``.
    """
    FileSystem(warehouse.spark, requests_path).make_folder(requests_path)
    job = f"recover to {requests_path}"
    for zones in discover_new_deliveries(warehouse, job, requests, responses, probes):
        symbols = _update_failed_task_symbols(
            warehouse, *read_run_inputs(warehouse, *zones)
        )
        symbols = checkpointed(
            symbols.withColumn("reach", F.col("recovers_request_id"))
        )
        _write_requests(symbols, "recovers_request_id", requests_path, submitted_at)
    recovery_requests = read_recovery_requests(warehouse.spark, requests_path)
    return recovery_requests.filter("recovers_request_id IS NOT NULL").selectExpr(
        "recovers_request_id AS request_id",
        "recovers_run_id AS run_id",
        *("data_type", "bar_interval", "symbol", "pos AS new_pos"),
    )


def read_recovery_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    """Read all recovery request rows under ``requests_path``."""
    schema = f"{schemas.LANDED_REQUESTS}, {_CAUSE_SCHEMA}, reach bigint"
    return LandingZone(requests_path, "json").read(spark, schema)


def _write_requests(
    symbols: DataFrame, cause_col: str, path: str, submitted_at: datetime
) -> None:
    """Write a request for each new ``cause_col`` value, committing them with one atomic rename."""
    fs = FileSystem(symbols.sparkSession, path)
    fs.make_folder(path)
    min_watermark, max_watermark = symbols.agg(F.min("reach"), F.max("reach")).first()
    existing = read_recovery_requests(symbols.sparkSession, path).filter(
        F.col("reach") >= min_watermark
    )
    causes = (
        symbols.select(cause_col)
        .distinct()
        .join(existing.select(cause_col).distinct(), cause_col, "anti")
    )
    causes, num_requests = number_rows(causes, [cause_col], "request_id")
    if not num_requests:
        return
    # A batch ID is the last millisecond of its request ID range; the next batch starts after it.
    batch_ids = [
        name.partition("=")[2]
        for name in fs.names_in(path)
        if name.startswith("batch=")
    ]
    start_ms = max(
        [
            int(submitted_at.timestamp() * 1000),
            *(int(end_ms) + 1 for end_ms in batch_ids),
        ]
    )
    batch_id = start_ms + (num_requests - 1) // _IDS_PER_MILLISECOND
    causes = causes.withColumn(
        "request_id", -start_ms * _IDS_PER_MILLISECOND - F.col("request_id")
    )
    requests = join_lookup(symbols, causes, [cause_col]).withColumn(
        "submitted_at", F.lit(submitted_at)
    )
    staging_path = f"{path}/_draft-{uuid4().hex}"
    write_json_lines(requests.drop("reach"), f"{staging_path}/reach={max_watermark}")
    fs.move(staging_path, f"{path}/batch={batch_id}")


def _update_failed_task_symbols(
    warehouse: Warehouse, requests: DataFrame, responses: DataFrame, probes: DataFrame
) -> DataFrame:
    """Store the new input and return the symbols to recover for the affected tasks."""
    specs = (
        layout.KNOWN_REQUESTS,
        layout.RUN_REQUESTS,
        layout.RUN_PROBES,
        layout.ANSWERED_CALLS,
    )
    requests_by_id, requests_by_run, stored_probes, stored_ok_calls = map(
        warehouse.table, specs
    )
    new_ok_calls = get_attempts_within_limit(responses).filter("outcome = 'ok'")
    new_ok_calls = checkpointed(new_ok_calls.select(CALL_KEYS).distinct())
    affected_requests = requests.unionByName(
        requests_by_id.matching(new_ok_calls, ["request_id"])
    )
    runs = affected_requests.select("run_id").union(probes.select("run_id"))
    tries = checkpointed(
        _select_task_tries(union_stored_rows(affected_requests, requests_by_run, runs))
    )
    ok_calls = new_ok_calls.union(
        stored_ok_calls.matching(tries, ["request_id"])
    ).distinct()
    probed_runs = (
        union_stored_rows(probes, stored_probes, runs).select("run_id").distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: requests_by_id.append_new(requests),
        lambda: requests_by_run.append_new(requests.filter("run_id IS NOT NULL")),
        lambda: stored_probes.append_new(probes),
        lambda: stored_ok_calls.append_new(new_ok_calls),
        lambda: quarantine_invalid_requests(warehouse, tries),
    )
    return _get_last_failures(tries, ok_calls, probed_runs)


def _select_task_tries(requests: DataFrame) -> DataFrame:
    """Return the requests within each task's try limit, adding ``task`` and ``try_number``."""
    manual_request_id = F.when(F.col("run_id").isNull(), F.col("request_id")).alias(
        "by_hand"
    )
    try_number = F.dense_rank().over(
        Window.partitionBy("task").orderBy("submitted_at", "request_id")
    )
    tasks = requests.withColumn("task", F.struct(*TASK_KEY, manual_request_id))
    scheduled = tasks.filter("run_id IS NOT NULL").withColumn("try_number", try_number)
    manual = tasks.filter("run_id IS NULL").withColumn("try_number", F.lit(1))
    return scheduled.filter(F.col("try_number") <= feeds.MAX_TASK_TRIES).union(manual)


def _get_last_failures(
    tries: DataFrame, ok_calls: DataFrame, probed_runs: DataFrame
) -> DataFrame:
    valid_tries = with_reject_reason(tries).filter("reject_reason IS NULL")
    valid_tries = join_lookup(
        valid_tries, probed_runs.withColumn("probed", F.lit(True)), ["run_id"], "left"
    )
    calls = explode_symbols(valid_tries).join(
        ok_calls.withColumn("answered", F.lit(True)), CALL_KEYS, "left"
    )
    is_failed = F.expr("answered IS NULL OR (run_id IS NOT NULL AND probed IS NULL)")
    calls = checkpointed(calls.withColumn("failed", is_failed))
    last_request_id = F.max_by("request_id", "try_number").alias("request_id")
    last_tries = (
        calls.groupBy("task", "try_number", "request_id")
        .agg(F.bool_or("failed").alias("failed"))
        .groupBy("task")
        .agg(last_request_id, F.bool_and("failed").alias("failed"))
        .filter("failed")
    )
    interval = F.coalesce("bar_interval", F.lit(feeds.DEFAULT_INTERVAL)).alias(
        "bar_interval"
    )
    symbols = (
        join_lookup(
            calls.filter("failed"), last_tries.select("request_id"), ["request_id"]
        )
        .groupBy("request_id", *TASK_KEY, interval, "symbol")
        .agg(F.min("pos").alias("failed_at"))
    )
    return running_totals(
        symbols, ["request_id"], ["failed_at"], {"place": F.lit(1)}
    ).selectExpr(
        "request_id AS recovers_request_id",
        "run_id AS recovers_run_id",
        *("data_type", "bar_interval", "symbol", "int(place - 1) AS pos"),
    )
