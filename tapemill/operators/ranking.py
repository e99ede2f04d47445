"""Top-N selection, ranking and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.operators.ordered import running_totals
from tapemill.sources.scratch import checkpointed

_IDS_PER_PARTITION = 2**33


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task emits
    at most ``n`` rows per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by ``ingested_at``, breaking ties by highest ``raw_id``."""
    return first_per_key(df, keys, [F.desc("ingested_at"), F.desc("raw_id")])


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and value, with its count (``ties``), ``rank`` and the key's ``size``.

    Ties are counted before the shuffle, so a very frequent value does not cause skew.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
    )
    return running_totals(counts, keys, [value_col], {"rows": F.col("ties")}).select(
        *counts.columns,
        (F.col("rows") - F.col("ties") + 1).alias("rank"),
        F.col("rows_overall").alias("size"),
    )


def exact_medians(ranks: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each key's exact ``median`` from the output of ``value_ranks``.

    Spark's built-in median would hold all of a key's values in one task's memory.
    """
    middle_values = ranks.filter("size / 2 BETWEEN rank - 1 AND rank - 1 + ties")
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def number_rows(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 0 in the given order, and return them with the row count.

    Rows are sorted into range partitions in parallel and checkpointed, which pins each row's
    partition and position even if tasks are retried. Only one count per partition is collected.
    """
    indexed = checkpointed(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                index_col: F.monotonically_increasing_id() % _IDS_PER_PARTITION,
            }
        )
    )
    row_counts = dict(indexed.groupBy("_range").count().collect())
    partition_ids = range(max(row_counts, default=0) + 1)
    offsets = list(
        accumulate((row_counts.get(index, 0) for index in partition_ids), initial=0)
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return (
        indexed.withColumn(index_col, F.col(index_col) + offset).drop("_range"),
        offsets[-1],
    )
