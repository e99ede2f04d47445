"""Hot-key detection, so that skew handling applies only to the affected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HOT_ROWS = 10_000
_BUCKETS_PER_TASK = 8


def split_off_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into regular-key rows and hot-key rows (``None`` if there are no hot keys).

    No regular key has more rows than an average shuffle partition or ``MIN_HOT_ROWS``, whichever is
    larger. Rows are counted per hash bucket, a few per task, so the count reads only the key
    columns and shuffles very little. Keys that share a bucket with a hot key are treated as hot.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), num_partitions * _BUCKETS_PER_TASK)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = max(sum(bucket_sizes.values()) / num_partitions, MIN_HOT_ROWS)
    if hot_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]:
        return rows.filter(~bucket.isin(hot_buckets)), rows.filter(
            bucket.isin(hot_buckets)
        )
    return rows, None
