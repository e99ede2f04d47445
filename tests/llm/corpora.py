"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th he in er an re ed nd ing ly wh sh ble".split(),
    "de": "sch ung ein ver keit ach ü ö ß tz lich be ge".split(),
    "fr": "eau é è ou ai oi ment ç eux que ier elle ê".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "É é İ \x00 𝔸 中文",
    "a\x0bb\x0cc\x1cd\x85e",
]


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate ``n_words`` random words from the syllables of ``lang``."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions from ``(doc_id, text[, lang[, source]])``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own columns, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("clash") for name in [*column_names.split(), "odd.name"]}
    )
