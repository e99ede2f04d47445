"""Queries that flatten and parse a dataset's bronze documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.feeds import BAR_KEYS
from tapemill.sources import layout
from tapemill.sources.dataset import read_for_parsing
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse
from tapemill.staging import crypto, intraday, overview


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw one-minute entry, flagging which of its five fields the provider sent."""
    entries = intraday.extract_bar_entries(
        read_for_parsing(spark, data_dir, "raw_intraday")
    )
    presence_flags = [
        F.col("fields")[key].isNotNull().alias(f"has_{name}")
        for name, key in BAR_KEYS.items()
    ]
    return entries.select("raw_id", "symbol", "entry_key", "ts", *presence_flags)


def stage_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed one-minute bars, keeping duplicates across fetches."""
    return intraday.stage_bars(read_for_parsing(spark, data_dir, "raw_intraday"))


def stage_intraday_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bars for all five intervals, labelled by interval."""
    return intraday.stage_intervals(read_for_parsing(spark, data_dir, "raw_intraday"))


def stage_crypto_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed daily crypto rows and write incomplete entries to a quarantine table."""
    documents = read_for_parsing(spark, data_dir, "raw_crypto_daily")
    entries = checkpointed(crypto.parse_entries(documents))
    quarantine_table = Warehouse.scratch(spark).table(layout.CRYPTO_QUARANTINE)
    quarantine_table.replace(crypto.filter_incomplete_entries(entries))
    return crypto.filter_complete_entries(entries)


def stage_crypto_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed daily crypto rows in dollars and euros, labelled by quote currency."""
    return crypto.stage_quotes(read_for_parsing(spark, data_dir, "raw_crypto_daily"))


def stage_company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract eleven typed fundamentals from each company overview."""
    return overview.stage_profiles(read_for_parsing(spark, data_dir, "raw_overview"))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable intraday keys and values, and return the stored rows."""
    quarantine_table = Warehouse.scratch(spark).table(layout.INTRADAY_QUARANTINE)
    quarantine_table.replace(
        intraday.find_parse_errors(read_for_parsing(spark, data_dir, "raw_intraday"))
    )
    return quarantine_table.read().drop("offending_text")
