"""Publish a warehouse to the catalog and check what is visible to other sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions.columns import first_matching_label
from tapemill.marts.bars import SYMBOL_DAY_KEY, with_trade_date
from tapemill.plans.bronze import import_documents
from tapemill.plans.models import build_models, staging_view_name
from tapemill.sources import layout
from tapemill.sources.warehouse import Warehouse


def publish_warehouse(
    spark: SparkSession, name: str, location: str, documents: DataFrame | None = None
) -> Warehouse:
    """Publish ``NAME_raw.raw_intraday``, plus its staging view and summary in ``NAME_transformed``.

    Any intraday ``documents`` missing from bronze are imported first. The entries last as long as
    the session's catalog, so with a metastore they outlive the application.
    """
    warehouse = Warehouse(spark, location, f"{name}_")
    if documents is not None:
        import_intraday(warehouse, documents)
    build_models(warehouse)
    return warehouse


def import_intraday(warehouse: Warehouse, documents: DataFrame) -> None:
    """Import new intraday documents. The view reflects them immediately; the summary does not."""
    import_documents(
        warehouse, documents.withColumn("table_name", F.lit(layout.RAW_INTRADAY.name))
    )


def read_published_counts(
    spark: SparkSession, warehouse: Warehouse, output_col: str
) -> DataFrame:
    """Return the summary's bar count per symbol and date as ``output_col``, as seen by ``spark``."""
    summary_name = warehouse.catalog_name(layout.MARKET_SUMMARY)
    spark.catalog.refreshTable(summary_name)
    return spark.table(summary_name).select(
        *SYMBOL_DAY_KEY, F.col("record_count").alias(output_col)
    )


def publication_lag(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report whether the published summary is current for each symbol and date in the staging view."""
    by_day = with_trade_date(spark.table(staging_view_name(warehouse))).groupBy(
        SYMBOL_DAY_KEY
    )
    published_count = F.col("published_bars")
    statuses = {
        "unpublished": published_count == 0,
        "current": published_count == F.col("view_bars"),
    }
    return (
        by_day.agg(
            F.count("*").alias("view_bars"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .join(
            read_published_counts(spark, warehouse, "published_bars"),
            SYMBOL_DAY_KEY,
            "left",
        )
        .fillna({"published_bars": 0})
        .withColumn("status", first_matching_label(statuses, otherwise="stale"))
    )
