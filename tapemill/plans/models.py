"""Build the typed tables from bronze, either as a full refresh or incrementally."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.ingest.results import build_results_from_responses
from tapemill.marts.assets import (
    ASSET_DAY_KEY,
    build_asset_daily,
    with_company_profiles,
)
from tapemill.marts.bars import BAR_KEY
from tapemill.marts.summary import daily_summary_with_duplicates
from tapemill.operators.constraints import (
    find_column_violations,
    require_key,
    require_no_violations,
)
from tapemill.plans.bronze import has_changed_since, read_unstaged_documents
from tapemill.plans.concurrency import run_concurrently
from tapemill.plans.incremental import (
    audit_summary,
    merge_bars,
    deduplicate_for_merge,
    refresh_merged_days,
    upsert_coin_days,
)
from tapemill.plans.ingest import read_responses
from tapemill.plans.profiles import upsert_profiles
from tapemill.plans.recording import record_results
from tapemill.sources import layout
from tapemill.sources.dataset import repartition_small_scan
from tapemill.sources.inbox import discover_new_deliveries
from tapemill.sources.landing import LandingZone, filter_feed_files
from tapemill.sources.scratch import checkpointed
from tapemill.sources.tables import Progress, TableSpec
from tapemill.sources.warehouse import Warehouse
from tapemill.staging.intraday import validate_entries, explode_parse_errors
from tapemill.staging.overview import stage_profiles
from tapemill.staging.view import build_staged_bars_query


def staging_view_name(warehouse: Warehouse) -> str:
    """Return the qualified name of the warehouse's staged bars view."""
    return f"{warehouse.prefix}{layout.STAGED_BARS.namespace}.stg_intraday"


def publish_staging_view(warehouse: Warehouse) -> None:
    """Publish the intraday bronze table and a catalog view of typed bars that reflects new loads."""
    warehouse.publish(layout.RAW_INTRADAY)
    warehouse.create_namespaces(layout.STAGED_BARS.namespace)
    query = build_staged_bars_query(warehouse.catalog_name(layout.RAW_INTRADAY))
    warehouse.define_view(staging_view_name(warehouse), query)


def build_models(
    warehouse: Warehouse, strict: bool = False, store_staging: bool = False
) -> DataFrame:
    """Publish bronze and the staging view, and rebuild the summary without deduplicating bars.

    Entries missing a symbol or timestamp are quarantined; with ``strict``, any unparseable key or
    value fails the build instead. With ``store_staging`` the bars are also materialized as a table,
    so readers can skip parsing. Each document is parsed once. The new summary replaces the old one
    only after passing its audit, and the stored table is returned.
    """
    entries = validate_entries(
        repartition_small_scan(warehouse.table(layout.RAW_INTRADAY).read())
    )
    entries = checkpointed(entries) if strict or store_staging else entries
    if strict:
        require_no_violations(
            explode_parse_errors(entries), "intraday entries are faulty"
        )
    if store_staging:
        warehouse.table(layout.STAGED_BARS).replace(entries.dropna(subset=BAR_KEY))
        warehouse.publish(layout.STAGED_BARS)
    run_concurrently(
        warehouse.spark,
        lambda: _rebuild_summary(warehouse, entries),
        lambda: publish_staging_view(warehouse),
    )
    warehouse.publish(layout.MARKET_SUMMARY)
    return warehouse.table(layout.MARKET_SUMMARY).read()


def _rebuild_summary(warehouse: Warehouse, entries: DataFrame) -> None:
    """Rebuild the summary and rejects in one aggregation by grouping each invalid entry separately."""
    summary_table, rejects_table = map(
        warehouse.table, (layout.MARKET_SUMMARY, layout.REJECTED_ENTRIES)
    )
    reject_key = F.when(
        F.expr("symbol IS NULL OR ts IS NULL"), F.struct("raw_id", "entry_key", "ts")
    )
    daily = checkpointed(
        daily_summary_with_duplicates(
            entries.withColumn("failing", reject_key), "failing"
        )
    )
    rejected = daily.filter("failing IS NOT NULL").select("symbol", "failing.*")
    run_concurrently(
        warehouse.spark,
        lambda: summary_table.replace(
            daily.filter("failing IS NULL"), audit=audit_summary
        ),
        lambda: rejects_table.replace(
            find_column_violations(rejected, not_null=BAR_KEY)
        ),
    )


def build_cross_asset(
    warehouse: Warehouse, intraday: DataFrame, crypto: DataFrame, overviews: DataFrame
) -> DataFrame:
    """Rebuild the daily equity and crypto mart from three bronze tables, and return it.

    Invalid entries are quarantined, and the mart is published only if its key is non-null and unique.
    """
    mart, rejects_table = map(
        warehouse.table, (layout.CROSS_ASSET_DAILY, layout.CROSS_ASSET_REJECTS)
    )
    daily = checkpointed(build_asset_daily(intraday, crypto))
    enriched = with_company_profiles(
        daily.filter("rejected IS NULL"), stage_profiles(overviews)
    )
    audit = partial(require_key, key=ASSET_DAY_KEY, table_name=mart.spec.name)
    run_concurrently(
        warehouse.spark,
        lambda: mart.replace(enriched, audit=audit),
        lambda: rejects_table.replace(
            daily.filter("rejected IS NOT NULL").select("rejected.*")
        ),
    )
    warehouse.publish(layout.CROSS_ASSET_DAILY)
    return mart.read()


def landing_to_summary(landing_path: str, warehouse: Warehouse) -> DataFrame:
    """Load new JSON Lines files into bronze, update the bars, and return the refreshed summary.

    Each stage processes only what the upstream stage has written since its last run.
    """
    for (new_files,) in discover_new_deliveries(
        warehouse, "update-summary", LandingZone(landing_path, "json")
    ):
        responses = read_responses(
            warehouse, filter_feed_files(new_files, feeds.INTRADAY)
        )
        responses = responses.filter(F.col("data_type") == feeds.INTRADAY.data_type)
        record_results(warehouse, build_results_from_responses(responses), responses)
    update_bars(warehouse)
    warehouse.publish(layout.CURRENT_SUMMARY)
    return warehouse.table(layout.CURRENT_SUMMARY).read()


def update_models(warehouse: Warehouse) -> None:
    """Apply new bronze documents to the bars, their summary, the daily crypto table and the profiles.

    Each table commits the last bronze version it processed, and reads only what was written
    since. A failure in one feed does not block the others.
    """
    run_concurrently(
        warehouse.spark,
        lambda: update_bars(warehouse),
        lambda: _process_new_documents(
            warehouse, layout.RAW_CRYPTO, layout.CRYPTO_DAILY, upsert_coin_days
        ),
        lambda: update_profiles(warehouse),
    )


def update_profiles(warehouse: Warehouse) -> None:
    """Upsert company profiles from new overview documents."""
    _process_new_documents(
        warehouse, layout.RAW_OVERVIEW, layout.COMPANY_PROFILES, upsert_profiles
    )


def update_bars(warehouse: Warehouse) -> None:
    """Quarantine parse errors in new intraday documents, merge their bars and refresh the summary."""
    was_empty = not warehouse.table(layout.BARS).periods
    incoming = _process_new_documents(
        warehouse, layout.RAW_INTRADAY, layout.BARS, _merge_documents
    )
    # If the table was empty, every incoming bar was inserted, so there is no need to read them back.
    refresh_merged_days(warehouse, incoming if was_empty else None)


def _process_new_documents(
    warehouse: Warehouse,
    source: TableSpec,
    target: TableSpec,
    process_batch: Callable[[Warehouse, DataFrame, Progress], DataFrame | None],
) -> DataFrame | None:
    """Call ``process_batch`` with the target's unprocessed documents and the watermarks to commit.

    Return its result, or None if the target is up to date.
    """
    source_table = warehouse.table(source)
    progress = warehouse.table(target).version.progress
    if not has_changed_since(source_table, progress):
        return None
    return process_batch(warehouse, *read_unstaged_documents(source_table, progress))


def _merge_documents(
    warehouse: Warehouse, documents: DataFrame, progress: Progress
) -> DataFrame:
    """Quarantine the documents' parse errors, then merge and return the latest version of each bar."""
    bars = warehouse.table(layout.BARS)
    entries = deduplicate_for_merge(
        bars, _append_reject_rows(validate_entries(documents)), "faulty"
    )
    invalid = entries.filter("faulty IS NOT NULL").select(
        "raw_id", "symbol", "faulty.*"
    )
    warehouse.table(layout.INTRADAY_QUARANTINE).append_new(
        explode_parse_errors(invalid)
    )
    incoming = entries.filter("faulty IS NULL AND ts IS NOT NULL").drop("faulty")
    merge_bars(bars, incoming, progress, prepared=True)
    return incoming


def _append_reject_rows(entries: DataFrame) -> DataFrame:
    """Emit one bar row per entry, plus a reject row with ``faulty`` set if it has parse errors.

    ``faulty`` is unique even for duplicate entries, so deduplication never drops a reject row.
    """
    has_error = F.array_max("faults").isNotNull()
    error_details = F.struct(
        F.monotonically_increasing_id().alias("place"), "entry_key", "faults"
    )
    reject_key = F.explode_outer(F.when(has_error, F.array(F.lit(None), error_details)))
    return entries.withColumn("faulty", reject_key).drop("entry_key", "faults")
