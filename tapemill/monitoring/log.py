"""Views of the ingestion log shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.times import MICROS_PER_SECOND, micros_between
from tapemill.ingest.attempts import CALL_KEYS


def deduplicate_calls(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call, selecting only the call keys and ``columns`` to limit shuffle size."""
    return log.select(*CALL_KEYS, *columns).distinct()


def timed_loads(log: DataFrame, *columns: str) -> DataFrame:
    """Return the calls that loaded a document and have a valid start time, with their latency."""
    loads = log.filter("records_loaded > 0 AND requested_at <= ingested_at")
    loads = loads.withColumn(
        "latency_micros", micros_between("requested_at", "ingested_at")
    )
    return deduplicate_calls(
        loads, *columns, "ingested_at", "latency_micros"
    ).withColumn("latency_seconds", F.col("latency_micros") / MICROS_PER_SECOND)
