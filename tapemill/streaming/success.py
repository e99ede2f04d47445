"""Success and failure counts over 24-hour sliding windows that advance hourly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill import schemas
from tapemill.functions.times import HOUR, time_slot
from tapemill.monitoring.log import deduplicate_calls
from tapemill.monitoring.panels import aggregate_outcomes, outcome_counts
from tapemill.sources import layout
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse
from tapemill.streaming.runner import start_batch_stream

_WINDOW_KEY_COLUMNS = ["window_start", "window_end", "data_type"]
_CALLS_VERSION_KEY = "calls_version"


def start_success_windows(
    log: LandingZone, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each window's metrics as log rows arrive."""
    source = (log, schemas.INGESTION_LOG)
    return start_batch_stream(
        [source], warehouse, "success_windows", every, apply_results
    )


def apply_results(warehouse: Warehouse, log: DataFrame) -> None:
    """Append new calls and merge those not yet counted into the window metrics.

    Each merge commits the version of the calls table it includes, to prevent double counting.
    """
    calls_table = warehouse.table(layout.COUNTED_CALLS)
    windows_table = warehouse.table(layout.SUCCESS_WINDOWS)
    incoming_calls = deduplicate_calls(log, "data_type", "success", "ingested_at")
    calls_table.append_new(
        incoming_calls.withColumn(
            "added_in_version", F.lit(calls_table.version.number + 1)
        )
    )
    last_counted_version = windows_table.version.progress.get(_CALLS_VERSION_KEY, 0)
    uncounted_calls = calls_table.read_since(last_counted_version).filter(
        F.col("added_in_version") > last_counted_version
    )
    windows_table.merge(
        checkpointed(_expand_hourly_counts_to_windows(uncounted_calls)),
        lambda counts: aggregate_outcomes(counts, *_WINDOW_KEY_COLUMNS),
        {_CALLS_VERSION_KEY: calls_table.version.number},
    )


def _expand_hourly_counts_to_windows(calls: DataFrame) -> DataFrame:
    """Expand each hour's counts to its 24 windows. Pre-aggregating avoids replicating every call."""
    hour = F.timestamp_seconds(time_slot("ingested_at", HOUR) * HOUR).alias("hour")
    return (
        calls.groupBy(hour, "data_type")
        .agg(*outcome_counts())
        .withColumn("window", F.window("hour", "24 hours", "1 hour"))
        .selectExpr(
            "*",
            "window.start window_start",
            "window.end window_end",
            "double(NULL) success_rate",
        )
    )
