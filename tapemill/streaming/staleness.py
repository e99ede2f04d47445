"""Staleness alerts for symbols with no recent loads.

The table stores each symbol's *sessions*: runs of loads with gaps below the staleness threshold.
A session with ``stale_at`` set has raised an alert, which ``resumed_at`` closes. Sessions merge
like intervals, so a late load can extend one, start one, or merge two and retract an alert.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill import schemas
from tapemill.functions.times import add_seconds, time_slot
from tapemill.monitoring.panels import STALE_SECONDS
from tapemill.sources import layout
from tapemill.sources.landing import LandingZone
from tapemill.sources.warehouse import Warehouse
from tapemill.streaming.runner import start_batch_stream

_CLOCK_KEY = "clock_micros"


def start_stale_alerts(
    log: LandingZone, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates staleness alerts as log rows arrive."""
    source = (log, schemas.INGESTION_LOG)
    return start_batch_stream([source], warehouse, "stale_alerts", every, apply_loads)


def read_stale_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts raised so far; those without ``resumed_at`` are still open."""
    sessions = warehouse.table(layout.STALE_ALERTS).read()
    return sessions.filter("stale_at IS NOT NULL").drop("first_loaded_at")


def apply_loads(warehouse: Warehouse, log: DataFrame) -> None:
    """Merge a batch's loads into the sessions and advance the event-time clock for all symbols.

    The clock is the latest timestamp in the log, so any row can trigger an inactive symbol's alert.
    Alerts that were closed before the batch's earliest load cannot change and are not read.
    """
    alerts_table = warehouse.table(layout.STALE_ALERTS)
    loaded_at = F.when(F.col("records_loaded") > 0, F.col("ingested_at"))
    previous_clock_micros = F.lit(alerts_table.version.progress.get(_CLOCK_KEY))
    earliest_period, clock_micros = (
        log.withColumn(alerts_table.spec.dated_by, loaded_at)
        .agg(
            F.min(alerts_table.period),
            F.greatest(F.max(F.unix_micros("ingested_at")), previous_clock_micros),
        )
        .first()
    )
    if earliest_period is None:
        return
    # Gaps within a time slot are too short for an alert, so pre-aggregate it into a partial session.
    partial_sessions = (
        log.filter(loaded_at.isNotNull())
        .groupBy("symbol", time_slot("ingested_at", STALE_SECONDS).alias("slot"))
        .agg(
            F.min(loaded_at).alias("first_loaded_at"),
            F.max(loaded_at).alias("last_loaded_at"),
        )
    )
    periods = {period for period in alerts_table.periods if period >= earliest_period}
    combined_sessions = alerts_table.read(periods).unionByName(
        partial_sessions, allowMissingColumns=True
    )
    alerts_table.replace(
        _sessionize_loads(combined_sessions, clock_micros),
        periods,
        {_CLOCK_KEY: clock_micros},
    )


def _sessionize_loads(partial_sessions: DataFrame, clock_micros: int) -> DataFrame:
    symbol_window = Window.partitionBy("symbol").orderBy("first_loaded_at")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_stale_at = add_seconds(
        F.max("last_loaded_at").over(preceding_window), STALE_SECONDS
    )
    stale_at = add_seconds("last_loaded_at", STALE_SECONDS)
    return (
        partial_sessions.withColumn(
            "starts", F.col("first_loaded_at") >= previous_stale_at
        )
        .withColumn("spell", F.count_if("starts").over(symbol_window))
        .groupBy("symbol", "spell")
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
        .withColumn(
            "stale_at", F.when(F.unix_micros(stale_at) <= clock_micros, stale_at)
        )
        .withColumn("resumed_at", F.lead("first_loaded_at").over(symbol_window))
    )
