"""Batch job entry points. Each reads a dataset and writes to a new warehouse on shared storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.ingest.attempts import CALL_KEYS
from tapemill.marts.bars import SYMBOL_DAY_KEY
from tapemill.plans import (
    archive,
    bronze,
    catalog,
    dashboard,
    incremental,
    ingest,
    models,
    profiles,
    recovery,
    schedule,
)
from tapemill.quality.payloads import build_inventory
from tapemill.sources import layout
from tapemill.sources.arrivals import with_delivery_number
from tapemill.sources.dataset import (
    read_bronze,
    read_for_parsing,
    read_table,
    repartition_small_scan,
    table_path,
)
from tapemill.sources.landing import LandingZone, land_responses
from tapemill.sources.scratch import new_scratch_path
from tapemill.sources.warehouse import Warehouse
from tapemill.staging.intraday import stage_bars

REFRESH_FROM = datetime(2026, 3, 5, tzinfo=UTC)
PUBLISHED_BEFORE = datetime(2026, 3, 17, tzinfo=UTC)


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the requests, load their documents into bronze and log one result per symbol."""
    inputs = _get_landing_zones(data_dir, "ingest_requests", "provider_responses")
    return ingest.ingest_requests(*inputs, Warehouse.scratch(spark)).select(
        *CALL_KEYS,
        "symbol",
        "data_type",
        "success",
        "records_loaded",
        "ingested_at",
        "error_text",
    )


def load_bronze_tables(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Load the responses into existing bronze tables, replay the load, and return an inventory."""
    warehouse = Warehouse.scratch(spark)
    bronze.import_documents(warehouse, read_bronze(spark, data_dir))
    for _ in range(num_loads):
        ingest.load_responses(
            *_get_landing_zones(data_dir, "provider_responses"), warehouse
        )
    return build_inventory(bronze.read_stored_documents(warehouse))


def scheduled_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute every scheduled run: heartbeat, three tasks with retries, and recovery."""
    inputs = _get_landing_zones(
        data_dir, "ingest_requests", "provider_responses", "health_probes"
    )
    return schedule.carry_out_runs(*inputs, Warehouse.scratch(spark))


def recovery_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recovery requests for symbols that failed and have not succeeded since."""
    log = read_table(spark, data_dir, "ingestion_log")
    return recovery.request_recovery(
        log, new_scratch_path(spark, "requests"), datetime.now(UTC)
    )


def recover_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recovery requests for the failed symbols of failed tasks, preserving their intervals."""
    inputs = _get_landing_zones(
        data_dir, "ingest_requests", "provider_responses", "health_probes"
    )
    outputs = Warehouse.scratch(spark), new_scratch_path(spark, "requests")
    return recovery.recover_tasks(*inputs, *outputs, datetime.now(UTC))


def build_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and publish the staging view and the daily summary of every fetched copy."""
    warehouse = Warehouse.scratch(spark)
    catalog.import_intraday(warehouse, read_table(spark, data_dir, "raw_intraday"))
    return models.build_models(warehouse)


def publish_warehouse_catalog(
    spark: SparkSession, data_dir: str, published_before: datetime = PUBLISHED_BEFORE
) -> DataFrame:
    """Publish a warehouse, add data, and report what another session sees before and after a rebuild."""
    documents = read_table(spark, data_dir, "raw_intraday")
    scratch_warehouse = Warehouse.scratch(spark)
    is_before_cutoff = F.col("ingested_at") < published_before
    name = scratch_warehouse.prefix.removesuffix("_")
    warehouse = catalog.publish_warehouse(
        spark, name, scratch_warehouse.root, documents.filter(is_before_cutoff)
    )
    catalog.import_intraday(warehouse, documents.filter(~is_before_cutoff))

    reader_session = spark.newSession()
    snapshot_dir = new_scratch_path(spark, "seen")
    catalog.publication_lag(reader_session, warehouse).write.parquet(
        f"{snapshot_dir}/before"
    )
    models.build_models(warehouse)
    catalog.read_published_counts(
        reader_session, warehouse, "rebuilt_bars"
    ).write.parquet(f"{snapshot_dir}/after")
    before, after = (
        spark.read.parquet(f"{snapshot_dir}/{phase}") for phase in ("before", "after")
    )
    return before.join(after, SYMBOL_DAY_KEY, "left")


def build_cross_asset_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily equity and crypto mart, with close, traded value, name and sector."""
    documents = [read_for_parsing(spark, data_dir, name) for name in layout.BRONZE]
    return models.build_cross_asset(Warehouse.scratch(spark), *documents)


def refresh_health_dashboard(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Refresh the health panels after each log batch, and return their five-minute history."""
    warehouse = Warehouse.scratch(spark)
    log = with_delivery_number(
        read_table(spark, data_dir, "ingestion_log"), "ingested_at", num_batches
    )
    for batch in range(num_batches):
        dashboard.import_log(warehouse, log.filter(F.col("delivery") == batch))
        dashboard.refresh_dashboard(warehouse)
    return warehouse.table(layout.HEALTH_HISTORY).read()


def landing_to_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Go from landed responses through bronze and de-duplicated bars to the daily summary."""
    landing_path = new_scratch_path(spark, "landing")
    land_responses(
        read_for_parsing(spark, data_dir, "provider_responses"), landing_path
    )
    return models.landing_to_summary(landing_path, Warehouse.scratch(spark))


def merge_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the bar table from the staged bars, then upsert the bars parsed from bronze."""
    bars = Warehouse.scratch(spark).table(layout.BARS)
    incremental.initialize_bars(bars, read_table(spark, data_dir, "staged_bars"))
    incremental.merge_bars(
        bars, stage_bars(read_for_parsing(spark, data_dir, "raw_intraday"))
    )
    return bars.read().drop("start_figures")


def refresh_summary_incremental(
    spark: SparkSession, data_dir: str, refresh_from: datetime = REFRESH_FROM
) -> DataFrame:
    """Build the summary as of ``refresh_from``, then recompute only the days affected by later rows."""
    warehouse = Warehouse.scratch(spark)
    landing_zone = LandingZone(new_scratch_path(spark, "landing"))
    staged_bars = read_table(spark, data_dir, "staged_bars")
    staged_bars.filter(F.col("ingested_at") < refresh_from).write.parquet(
        landing_zone.path
    )
    incremental.initialize_summary(landing_zone, warehouse)
    staged_bars.filter(F.col("ingested_at") >= refresh_from).write.parquet(
        landing_zone.path, mode="append"
    )
    return incremental.refresh_summary(landing_zone, warehouse)


def upsert_company_profiles(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the overview documents, in batches, into a table of current company profiles."""
    warehouse = Warehouse.scratch(spark)
    documents = with_delivery_number(
        read_table(spark, data_dir, "raw_overview"), "ingested_at", num_batches
    )
    for batch in range(num_batches):
        profiles.upsert_profiles(
            warehouse,
            repartition_small_scan(documents.filter(F.col("delivery") == batch)),
        )
    return warehouse.table(layout.COMPANY_PROFILES).read()


def fundamentals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each company's name, listing, classification and earnings."""
    documents = read_for_parsing(spark, data_dir, "raw_overview")
    return profiles.rebuild_history(Warehouse.scratch(spark), documents)


def archive_bronze_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the bronze documents that differ from their previous version, and list the archive."""
    path = new_scratch_path(spark, "archive")
    archive.write_archive(read_bronze(spark, data_dir), path)
    return archive.read_archive(spark, path).select(
        "table_name", "id", "symbol", "ingested_at_iso", "last_seen_at", "documents"
    )


def _get_landing_zones(data_dir: str, *table_names: str) -> list[LandingZone]:
    return [LandingZone(table_path(data_dir, name)) for name in table_names]
