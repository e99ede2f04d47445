"""Clusters of symbols that trade at similar times of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions.times import minute_of_day
from tapemill.marts.bars import SYMBOL_DAY_KEY
from tapemill.sources.scratch import checkpointed

SHARE_COLUMNS = ["early_share", "middle_share", "late_share"]
MIDDLE_FROM_MINUTE = 10 * 60 + 30
LATE_FROM_MINUTE = 15 * 60
_SYMBOLS_PER_TASK = 50_000


def compute_session_shares(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """The shares of volume that each symbol trades early, mid-day and late."""
    minute = minute_of_day("ts")
    volume = F.col("volume").cast("double")
    part = (minute >= MIDDLE_FROM_MINUTE).cast("int") + (
        minute >= LATE_FROM_MINUTE
    ).cast("int")
    parts = [
        F.sum(F.when(part == i, volume).otherwise(0)).alias(n)
        for i, n in enumerate(SHARE_COLUMNS)
    ]
    return (
        bars.filter("volume > 0")
        .groupBy(SYMBOL_DAY_KEY)
        .agg(F.sum(volume).alias("volume"), *parts)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            *[(F.sum(n) / F.sum("volume")).alias(n) for n in SHARE_COLUMNS],
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def cluster(shares: DataFrame, clusters: int = 4, seed: int = 1) -> DataFrame:
    """Add a k-means ``cluster_id``, numbered from 0 in the order of each cluster's least symbol.

    K-means draws its first centres partition by partition. The rows are therefore laid out by
    symbol alone, which makes the result independent of the files and of the cluster's size.
    """
    shares = checkpointed(shares)
    symbols = shares.count()
    if not symbols:
        return shares.withColumn("cluster_id", F.lit(0))
    points = checkpointed(
        shares.repartition(symbols // _SYMBOLS_PER_TASK + 1, "symbol")
        .sortWithinPartitions("symbol")
        .withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    )
    model = KMeans(k=clusters, seed=seed, maxIter=100, solver="row").fit(points)
    assigned = model.transform(points)
    least_symbols = dict(assigned.groupBy("prediction").agg(F.min("symbol")).collect())
    in_order = F.lit(sorted(least_symbols, key=least_symbols.get))
    cluster_id = (F.array_position(in_order, F.col("prediction")) - 1).cast("int")
    return assigned.select("symbol", *SHARE_COLUMNS, cluster_id.alias("cluster_id"))
