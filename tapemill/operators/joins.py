"""Join a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.sources.scratch import checkpointed

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 2_000_000
MAX_HOT_KEYS = 10_000

_BYTES_PER_VALUE = 16


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join to a flat-schema ``lookup`` with few rows per key.

    The lookup is broadcast if its estimated size is small, which avoids shuffling ``rows``.
    Otherwise the hottest keys are salted in proportion to their row counts, and only their lookup
    rows are replicated. A hot key left unsalted holds at most 1 / ``MAX_HOT_KEYS`` of the rows.
    """
    lookup, on = checkpointed(lookup), list(on)
    lookup_bytes = _estimate_size_in_bytes(lookup)
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        # limit(0) tells Spark the lookup is empty, so it skips scanning rows that cannot match.
        return rows.join(
            F.broadcast(lookup if lookup_bytes else lookup.limit(0)), on, how
        )

    salt_counts = rows.groupBy(on).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    top_keys = (
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(checkpointed(top_keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Salting by input partition also distributes identical rows.
    salted = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_lookup = lookup.join(hot_keys, on, "left").withColumn("_salt", all_salts)
    return salted.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt", "_salts"
    )


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of the rows, which cannot be inferred from their Parquet size."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_VALUE * len(
        rows.columns
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
