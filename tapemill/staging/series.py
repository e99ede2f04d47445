"""Flatten a document's time series into one row per entry."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.documents import parse_series


def explode_series(
    documents: DataFrame, series_key: str, field_keys: Iterable[str]
) -> DataFrame:
    """Explode each document's series into one row per entry, with ``entry_key`` and string ``fields``.

    Documents without the series produce no rows.
    """
    series = parse_series(F.col("raw_data"), series_key, field_keys)
    return documents.select(
        F.col("id").alias("raw_id"),
        "symbol",
        "ingested_at",
        F.explode(series).alias("entry_key", "fields"),
    )
