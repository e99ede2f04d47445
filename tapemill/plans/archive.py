"""A bronze archive that stores a document only when it differs from the symbol's previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions.times import iso_text
from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import collapse_runs
from tapemill.sources.landing import LandingZone, write_json_lines

ARCHIVE_SCHEMA = """
    id bigint, symbol string, ingested_at_iso string, last_seen_at timestamp, documents bigint,
    raw_data string, table_name string
"""


def write_archive(documents: DataFrame, path: str) -> None:
    """Write the first document of each run of consecutive duplicates to a new directory.

    The output is partitioned by ``table_name``. Documents are compared by their SHA-256, so only
    digests are sorted.
    """
    digests = documents.withColumn("digest", F.unhex(F.sha2("raw_data", 256))).drop(
        "raw_data"
    )
    runs = collapse_runs(
        digests, ["table_name", "symbol"], ["ingested_at", "id"], ["digest"]
    )
    run_stats = runs.selectExpr(
        "table_name", "id", "run_end last_seen_at", "run_length documents"
    )
    deduplicated = join_lookup(documents, run_stats, ["table_name", "id"])
    archive_df = deduplicated.withColumn(
        "ingested_at_iso", iso_text("ingested_at")
    ).drop("ingested_at")
    write_json_lines(archive_df, path, folders_by="table_name")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived documents, each with its occurrence count and last-seen timestamp."""
    return LandingZone(path, "json").read(spark, ARCHIVE_SCHEMA)
