"""Incrementally update bars, their summaries and daily crypto records, writing only changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.analytics.crypto import get_latest_daily_records
from tapemill.functions.columns import first_matching_label
from tapemill.marts.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    SYMBOL_DAY_KEY,
    current_bars,
    with_trade_date,
)
from tapemill.marts.summary import daily_summary
from tapemill.operators.constraints import require_key
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import latest_per_key
from tapemill.sources import layout
from tapemill.sources.inbox import (
    discover_new_deliveries,
    read_landed,
    drop_corrupt_records,
)
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import checkpointed
from tapemill.sources.tables import Progress, Table
from tapemill.sources.warehouse import Warehouse
from tapemill.staging.crypto import stage_daily_entries

_SUMMARISED_VERSION = "bars_version"


def audit_summary(summary: DataFrame) -> None:
    """Raise ``DataQualityError`` unless symbol and date uniquely identify each row."""
    require_key(summary, SYMBOL_DAY_KEY, "the daily summary")


def initialize_bars(bars: Table, staged_bars: DataFrame) -> None:
    """Overwrite the bar table with the latest version of each bar, as the baseline for later merges."""
    bars.replace(
        _with_merge_action(
            latest_per_key(staged_bars, BAR_KEY).withColumn(
                "start", F.struct(*BAR_VALUE_COLUMNS)
            )
        )
    )


def deduplicate_for_merge(
    bars: Table, staged_bars: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the latest row per bar and ``extra_keys``, checkpointed for the merge and other readers.

    An empty table has no bars to join against, so in that case the rows are clustered by day up front.
    """
    latest = latest_per_key(staged_bars, [*BAR_KEY, *extra_keys])
    return checkpointed(latest if bars.periods else bars.gathered(latest))


def merge_bars(
    bars: Table,
    staged_bars: DataFrame,
    progress: Progress | None = None,
    prepared: bool = False,
) -> None:
    """Upsert bars, replacing stored ones only with versions from newer documents.

    ``merge_action`` compares each bar with the table's baseline rather than the previous merge: it
    was ``inserted`` since, or its values are ``revised`` or ``unchanged``. Set ``prepared`` if the
    input comes from ``deduplicate_for_merge``, to avoid repeating that work.
    """
    updates = _filter_newer_records(
        staged_bars if prepared else latest_per_key(staged_bars, BAR_KEY),
        bars,
        BAR_KEY,
        prepared,
    )
    stored_values = F.struct(
        *[F.col("stored")[name].alias(name) for name in BAR_VALUE_COLUMNS]
    )
    is_unchanged = F.col("stored.merge_action") == "unchanged"
    baseline = F.when(is_unchanged, stored_values).otherwise(
        F.col("stored.start_figures")
    )
    labelled = _with_merge_action(updates.withColumn("start", baseline))
    bars.upsert(labelled, progress, gathered=prepared and not bars.periods)


def _with_merge_action(bars: DataFrame) -> DataFrame:
    """Label each bar by comparing it with its baseline values in ``start`` (null for a new bar)."""
    baseline = F.col("start")
    actions = {
        "inserted": baseline.isNull(),
        "revised": F.struct(*BAR_VALUE_COLUMNS) != baseline,
    }
    return bars.withColumns(
        {
            "merge_action": first_matching_label(actions, "unchanged"),
            "start_figures": F.when(actions["revised"], baseline),
        }
    )


def _filter_newer_records(
    incoming: DataFrame, table: Table, key: Sequence[str], prepared: bool = False
) -> DataFrame:
    """Drop stale and replayed records, and return the rest with the ``stored`` row each replaces."""
    incoming = checkpointed(incoming) if table.periods and not prepared else incoming
    stored = table.matching(incoming).select(*key, F.struct("*").alias("stored"))
    is_newer = (
        "stored IS NULL OR (ingested_at, raw_id) > (stored.ingested_at, stored.raw_id)"
    )
    return incoming.join(stored, list(key), "left").filter(is_newer)


def upsert_coin_days(
    warehouse: Warehouse, documents: DataFrame, progress: Progress | None = None
) -> None:
    """Upsert the crypto documents' complete entries; older documents never overwrite newer ones."""
    table = warehouse.table(layout.CRYPTO_DAILY)
    table.upsert(
        _filter_newer_records(
            get_latest_daily_records(stage_daily_entries(documents)),
            table,
            SYMBOL_DAY_KEY,
        ),
        progress,
    )


def refresh_merged_days(
    warehouse: Warehouse, merged_bars: DataFrame | None = None
) -> None:
    """Refresh the current summary for the symbol-days changed by merges since the last refresh.

    A revision can lower a day's high, so affected days are fully recomputed from their bars. A caller
    that still has all bars merged since then can pass them as ``merged_bars`` to avoid rereading them.
    """
    bars = warehouse.table(layout.BARS)
    summary = warehouse.table(layout.CURRENT_SUMMARY)
    summarised_version = summary.version.progress.get(_SUMMARISED_VERSION, 0)
    if summarised_version == bars.version.number:
        return
    affected_bars = (
        bars.read_since(summarised_version) if merged_bars is None else merged_bars
    )
    if summarised_version:
        by_day = with_trade_date(affected_bars).groupBy(SYMBOL_DAY_KEY)
        affected_days = checkpointed(by_day.agg(F.min("ts").alias("ts")))
        affected_bars = bars.read(
            bars.periods_touched(affected_days),
            lambda df: _filter_to_days(df, affected_days),
        )
    updates = checkpointed(daily_summary(affected_bars))
    audit_summary(updates)
    summary.upsert(updates, {_SUMMARISED_VERSION: bars.version.number})


def initialize_summary(landing_zone: LandingZone, warehouse: Warehouse) -> None:
    """Build the initial summary from the staged bars landed so far, with ``refreshed`` set to false."""
    _apply_staged_bars(landing_zone, warehouse, refreshed=False)


def refresh_summary(landing_zone: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Recompute the symbol-days affected by newly landed staged bars, and return the summary.

    New data is detected by file rather than by ingestion time, so late-arriving bars are included.
    Recomputing a day also needs its older bars, so processed files must stay in the landing zone.
    """
    _apply_staged_bars(landing_zone, warehouse, refreshed=True)
    return warehouse.table(layout.REFRESHED_SUMMARY).read()


def _apply_staged_bars(
    landing_zone: LandingZone, warehouse: Warehouse, refreshed: bool
) -> None:
    for (new_files,) in discover_new_deliveries(
        warehouse, "refresh-summary", landing_zone
    ):
        incoming = read_landed(warehouse, new_files, schemas.STAGED_BARS)
        affected_days = checkpointed(
            with_trade_date(incoming).select(SYMBOL_DAY_KEY).distinct()
        )
        date_range = affected_days.agg(
            F.min("trade_date"), F.date_add(F.max("trade_date"), 1)
        ).first()
        start, end = (F.lit(day).cast("timestamp_ntz") for day in date_range)
        all_bars = drop_corrupt_records(
            landing_zone.read(warehouse.spark, schemas.STAGED_BARS, keep_torn=True)
        )
        affected_bars = _filter_to_days(
            all_bars.filter((F.col("ts") >= start) & (F.col("ts") < end)), affected_days
        )
        updates = daily_summary(current_bars(affected_bars)).withColumn(
            "refreshed", F.lit(refreshed)
        )
        warehouse.table(layout.REFRESHED_SUMMARY).upsert_changed(updates)


def _filter_to_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    filtered = join_lookup(
        with_trade_date(bars), days.select(SYMBOL_DAY_KEY), SYMBOL_DAY_KEY, "left_semi"
    )
    return filtered.select(bars.columns)
