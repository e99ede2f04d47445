"""Incrementally refresh the health dashboard tables from the ingestion log."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.monitoring import panels
from tapemill.monitoring.history import (
    health_history,
    summarize_symbol_activity,
    ceil_to_tick,
)
from tapemill.plans.concurrency import run_concurrently
from tapemill.sources import layout
from tapemill.sources.scratch import checkpointed
from tapemill.sources.tables import Table
from tapemill.sources.warehouse import Warehouse

PANELS = (layout.FRESHNESS_PANEL, layout.SUCCESS_PANEL, layout.RECENT_PANEL)

_LOG_VERSION = "log_version"


def import_log(warehouse: Warehouse, log: DataFrame) -> None:
    """Import results logged by another system, skipping calls that are already in the log."""
    rows = log.distinct().selectExpr(
        "*", "int(NULL) AS attempt", "string(NULL) AS bronze_table"
    )
    warehouse.table(layout.INGESTION_LOG).append_new(rows)


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Refresh the health history and the three panels from the log, and return the history.

    Ticks are recomputed from the earliest one with inserted, updated or deleted log rows, which
    needs a one-day lookback. The history is committed last, with the log version it reflects, so
    an interrupted refresh is redone on the next run.
    """
    log = warehouse.table(layout.INGESTION_LOG)
    history = warehouse.table(layout.HEALTH_HISTORY)
    changes = log.changed_since(history.version.progress.get(_LOG_VERSION, 0))
    first_tick = changes.agg(ceil_to_tick(F.min("ingested_at"))).first()[0]
    if first_tick is not None:
        _refresh_from_tick(warehouse, log, datetime.fromtimestamp(first_tick, UTC))
    warehouse.publish(layout.HEALTH_HISTORY, *PANELS)
    return history.read()


def _refresh_from_tick(warehouse: Warehouse, log: Table, first_tick: datetime) -> None:
    history = warehouse.table(layout.HEALTH_HISTORY)
    since = first_tick - timedelta(days=1)
    log_df = log.read()
    progress = {_LOG_VERSION: log.version.number}
    recent_log = log_df.filter(F.col("ingested_at") > since)
    is_unaffected = F.col("tick") < first_tick
    activity = _refresh_symbol_activity(
        warehouse.table(layout.FRESHNESS_PANEL).read(), log_df, recent_log, since
    )
    recomputed_ticks = checkpointed(
        health_history(recent_log, activity).filter(~is_unaffected)
    )

    all_ticks = (
        history.read()
        .filter(is_unaffected)
        .union(recomputed_ticks)
        .orderBy(F.desc("tick"))
    )
    latest_tick = all_ticks.selectExpr(
        "unix_seconds(tick)", "successes + failures"
    ).first()
    epoch_seconds, last_day_count = latest_tick or (0, 0)
    as_of = datetime.fromtimestamp(epoch_seconds, UTC)
    last_day_log = log_df.filter(F.col("ingested_at") > as_of - timedelta(days=1))
    panel_dfs = (
        panels.with_freshness(activity, as_of),
        panels.success_rates(log_df, as_of),
        panels.get_latest_results(
            last_day_log if last_day_count >= panels.RECENT_RESULTS_LIMIT else log_df
        ),
    )
    refresh_steps = [
        partial(table.replace, panel_df, progress=progress)
        for table, panel_df in zip(map(warehouse.table, PANELS), panel_dfs)
        if table.version.progress != progress
    ]
    run_concurrently(warehouse.spark, *refresh_steps)
    periods = {period for period in history.periods if period >= f"{first_tick:%Y-%m}"}
    history.replace(
        history.read(periods).filter(is_unaffected).union(recomputed_ticks),
        periods,
        progress,
    )


def _refresh_symbol_activity(
    stored: DataFrame, log: DataFrame, recent_log: DataFrame, since: datetime
) -> DataFrame:
    """Merge each symbol's stored activity up to ``since`` with its later activity from the log."""
    timestamp_cols = ["first_seen_at", "last_loaded_at"]
    baseline = stored.select(
        "symbol",
        *[
            F.when(F.col(name) <= since, F.col(name)).alias(name)
            for name in timestamp_cols
        ],
        (F.col("last_loaded_at") > since).alias("had_recent_load"),
    )
    merged = checkpointed(
        _merge_symbol_activity(baseline, summarize_symbol_activity(recent_log))
    )
    # Scan the full log for a symbol's last load only if all of its recent loads were deleted.
    if not merged.filter("had_recent_load AND last_loaded_at IS NULL").isEmpty():
        merged = checkpointed(
            _merge_symbol_activity(merged, summarize_symbol_activity(log))
        )
    return merged.filter("first_seen_at IS NOT NULL").select("symbol", *timestamp_cols)


def _merge_symbol_activity(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        existing.unionByName(updates, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.bool_or("had_recent_load").alias("had_recent_load"),
        )
    )
