"""Maintain the company fundamentals tables: current profiles and their history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.analytics.fundamentals import build_profile_history
from tapemill.feeds import OVERVIEW_NUMBER_KEYS, OVERVIEW_TEXT_KEYS
from tapemill.sources import layout
from tapemill.sources.tables import Progress
from tapemill.sources.warehouse import Warehouse
from tapemill.staging.overview import stage_profiles


def upsert_profiles(
    warehouse: Warehouse, documents: DataFrame, progress: Progress | None = None
) -> DataFrame:
    """Upsert a batch of overview documents into the current profiles table, and return it.

    Each symbol keeps its latest profile in full, so batches can arrive out of order or be replayed.
    """
    profiles = warehouse.table(layout.COMPANY_PROFILES)
    incoming = stage_profiles(documents).withColumn(
        "first_seen_at", F.col("ingested_at")
    )
    profiles.merge(incoming, _get_latest_profiles, progress)
    return profiles.read()


def rebuild_history(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Rebuild the fundamentals history from all overview documents, and return it."""
    table = warehouse.table(layout.FUNDAMENTALS_HISTORY)
    table.replace(build_profile_history(stage_profiles(documents)))
    return table.read()


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("ingested_at", "raw_id", *OVERVIEW_TEXT_KEYS, *OVERVIEW_NUMBER_KEYS)
    )
    return (
        profiles.groupBy("symbol")
        .agg(latest.alias("newest"), F.min("first_seen_at").alias("first_seen_at"))
        .select("symbol", "newest.*", "first_seen_at")
    )
