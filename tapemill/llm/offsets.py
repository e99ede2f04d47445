"""Distributed prefix sums."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.sources.scratch import checkpointed


def with_offset(df: DataFrame, order_by: Sequence[str], weight: Column) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of the integer ``weight`` sorted by ``order_by``.

    Rows are range-partitioned, checkpointed to the shared directory and summed within each
    partition in parallel. One total per partition is collected to compute the starting offsets.
    Nulls sort last. Sampling the range boundaries scans ``df`` an extra time, so checkpoint it
    first if it is expensive to compute.
    """
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    temp_columns = {"_range": F.spark_partition_id(), "_weight": weight.cast("long")}
    partitioned = checkpointed(
        df.repartitionByRange(*sort_keys).withColumns(temp_columns)
    )
    totals = dict(partitioned.groupBy("_range").sum("_weight").collect())
    partition_ids = range(max(totals, default=0))
    base_offsets = list(
        accumulate((totals.get(i, 0) for i in partition_ids), initial=0)
    )
    base_offset = F.from_json(F.lit(str(base_offsets)), "array<bigint>")[
        F.col("_range")
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = base_offset + F.sum("_weight").over(window) - F.col("_weight")
    return partitioned.withColumn("offset", offset).drop(*temp_columns)
