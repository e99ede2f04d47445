"""Peer ranking and grouping of symbols by daily return correlation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.analytics.returns import MIN_RETURNS, build_return_series
from tapemill.operators.components import connected_components
from tapemill.operators.correlation import (
    BLOCK_SIZE,
    build_correlation_forest,
    nearest_peers,
)
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import latest_per_key
from tapemill.sources.scratch import checkpointed


def find_industry_peers(
    returns: DataFrame,
    profiles: DataFrame,
    num_peers: int = 5,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each company's most correlated peers within its latest reported industry."""
    industries = latest_per_key(profiles.filter("industry IS NOT NULL"), ["symbol"])
    cohorts = industries.select("symbol", F.col("industry").alias("cohort"))
    series = checkpointed(
        build_return_series(returns, min_days).join(cohorts, "symbol")
    )
    return nearest_peers(series, num_peers, min_days, block_size).select(
        "symbol",
        "peer",
        "place",
        F.col("cohort").alias("industry"),
        "common_days",
        "correlation",
    )


def find_correlated_groups(
    returns: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find connected components of highly correlated symbols, labeled by their minimum symbol."""
    series = checkpointed(
        build_return_series(returns, min_days).withColumn("cohort", F.lit("market"))
    )
    forest = checkpointed(
        build_correlation_forest(series, threshold, min_days, block_size)
    )
    roots = connected_components(forest, "symbol", "leader").withColumnRenamed(
        "node", "symbol"
    )
    members = (
        series.select("symbol", F.col("symbol").alias("root"), F.lit(0).alias("links"))
        .unionByName(forest.select("symbol", "links"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(F.min("root").alias("group_symbol"), F.sum("links").alias("links"))
    )
    sizes = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        F.count("*").alias("others")
    )
    group_size = (F.coalesce("others", F.lit(0)) + 1).alias("group_size")
    return join_lookup(members, sizes, ["group_symbol"], "left").select(
        "symbol", "group_symbol", group_size, "links"
    )
