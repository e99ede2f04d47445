"""Failure reports: failed calls and requests, open failures, failure streaks and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.columns import mask_access_keys
from tapemill.functions.times import MINUTE, time_slot, whole_seconds_between
from tapemill.ingest.attempts import CALL_KEYS
from tapemill.monitoring.log import deduplicate_calls
from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import collapse_runs, running_totals

SERIES_KEY = ["data_type", "symbol"]


def failed_calls(log: DataFrame) -> DataFrame:
    """Return the failed calls, with access keys masked in their error text."""
    failed = deduplicate_calls(
        log.filter("NOT success"), "symbol", "data_type", "ingested_at", "error_text"
    )
    return failed.withColumn("error_text", mask_access_keys("error_text"))


def get_request_outcomes(log: DataFrame) -> DataFrame:
    """Aggregate calls to one row per request. A request fails if any of its calls failed."""
    is_failed = ~F.col("success")
    # Safe to collect: this is a subset of the request's own list, which already fit in one row.
    failures = F.sort_array(
        F.collect_list(F.when(is_failed, F.struct("pos", "symbol")))
    )
    failed_symbols = F.when(F.bool_or(is_failed), F.array_join(failures["symbol"], ","))
    return (
        deduplicate_calls(log, "symbol", "success", "records_loaded", "ingested_at")
        .groupBy("request_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_failed).alias("failed_calls"),
            F.bool_and("success").alias("succeeded"),
            F.sum("records_loaded").alias("records_loaded"),
            failed_symbols.alias("failed_symbols"),
            F.max("ingested_at").alias("finished_at"),
        )
    )


def open_failures(log: DataFrame) -> DataFrame:
    """Return symbols with failures not followed by a success, numbered by ``pos`` per data type."""
    last_successes = (
        log.filter("success")
        .groupBy(SERIES_KEY)
        .agg(F.max("ingested_at").alias("succeeded_at"))
    )
    failures = join_lookup(
        log.filter("NOT success"), last_successes, SERIES_KEY, "left"
    )
    unresolved = failures.filter("succeeded_at IS NULL OR ingested_at >= succeeded_at")
    symbols = (
        deduplicate_calls(unresolved, *SERIES_KEY, "ingested_at")
        .groupBy(SERIES_KEY)
        .agg(
            F.count("*").alias("open_failures"),
            F.min("ingested_at").alias("first_failed_at"),
            F.max("ingested_at").alias("last_failed_at"),
        )
    )
    return running_totals(
        symbols, ["data_type"], ["symbol"], {"place": F.lit(1)}
    ).select(
        *SERIES_KEY,
        (F.col("place") - 1).cast("int").alias("pos"),
        "open_failures",
        "first_failed_at",
        "last_failed_at",
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Find runs of consecutive failures per data type and symbol, with their recovery times."""
    calls = deduplicate_calls(log, *SERIES_KEY, "success", "ingested_at")
    runs = collapse_runs(calls, SERIES_KEY, ["ingested_at", *CALL_KEYS], ["success"])
    return runs.filter("NOT success").select(
        *CALL_KEYS,
        *SERIES_KEY,
        F.col("ingested_at").alias("started_at"),
        F.col("run_length").alias("failures"),
        F.col("next_run.ingested_at").alias("recovered_at"),
        whole_seconds_between("ingested_at", "next_run.ingested_at").alias(
            "recovery_seconds"
        ),
    )


def detect_outages(
    probes: DataFrame, log: DataFrame, slot_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Detect outages per component and count the calls logged during each.

    An outage is a run of consecutive time slots in which most probes of a component failed. Probes
    and calls are pre-aggregated per slot, which bounds the row count by the time range and turns
    the range join of calls to outages into an equi-join.
    """
    failure_counts = F.create_map(
        F.lit("provider"),
        F.count_if(~F.col("http_status").eqNullSafe(200)),
        F.lit("warehouse"),
        F.count_if(~F.col("warehouse_connected")),
    )
    down_slots = (
        probes.groupBy(time_slot("probed_at", slot_seconds).alias("slot"))
        .agg(F.count("*").alias("probes"), failure_counts.alias("failures"))
        .select("slot", "probes", F.explode("failures").alias("component", "failed"))
        .filter("2 * failed > probes")
    )
    counts = {
        "calls": F.count("*"),
        "failed_calls": F.count_if(~F.col("success")),
        "unloaded_calls": F.count_if(F.col("success") & (F.col("records_loaded") == 0)),
    }
    calls_per_slot = (
        deduplicate_calls(log, "success", "records_loaded", "ingested_at")
        .groupBy(time_slot("ingested_at", slot_seconds).alias("slot"))
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    row_number = F.row_number().over(Window.partitionBy("component").orderBy("slot"))
    return (
        down_slots.join(calls_per_slot, "slot", "left")
        .fillna(0, list(counts))
        .withColumn("outage", F.col("slot") - row_number)
        .groupBy("component", "outage")
        .agg(
            F.timestamp_seconds(F.min("slot") * slot_seconds).alias("started_at"),
            F.timestamp_seconds((F.max("slot") + 1) * slot_seconds).alias("ended_at"),
            *[F.sum(name).alias(name) for name in ("probes", *counts)],
        )
        .drop("outage")
    )
