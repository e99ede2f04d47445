"""Parse company overview documents into typed fundamentals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.feeds import OVERVIEW_NUMBER_KEYS, OVERVIEW_SYMBOL_KEY, OVERVIEW_TEXT_KEYS
from tapemill.functions.columns import evaluate_once
from tapemill.functions.documents import as_string, parse_members
from tapemill.functions.numbers import to_double


def stage_profiles(documents: DataFrame) -> DataFrame:
    """Return one profile per document that contains a ``symbol``; any other field may be null.

    The symbol comes from the document's payload and may differ from ``requested_symbol``.
    """
    keys = [
        OVERVIEW_SYMBOL_KEY,
        *OVERVIEW_TEXT_KEYS.values(),
        *OVERVIEW_NUMBER_KEYS.values(),
    ]
    members = F.col("members")
    text_columns = [
        as_string(members[key]).alias(name) for name, key in OVERVIEW_TEXT_KEYS.items()
    ]
    numeric_columns = [
        to_double(members[key].cast("string")).alias(name)
        for name, key in OVERVIEW_NUMBER_KEYS.items()
    ]
    return (
        documents.withColumn(
            "members", evaluate_once(parse_members(F.col("raw_data"), keys))
        )
        .select(
            F.col("id").alias("raw_id"),
            F.col("symbol").alias("requested_symbol"),
            as_string(members[OVERVIEW_SYMBOL_KEY]).alias("symbol"),
            *text_columns,
            *numeric_columns,
            "ingested_at",
        )
        .filter("symbol IS NOT NULL")
    )
