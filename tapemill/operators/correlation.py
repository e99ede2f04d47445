"""Exact correlation search over many daily series, without materialising a row per pair.

Each pair is correlated over its own common days, so only pairs with identical days can be pruned
in advance. A cohort's series are split into fixed-size blocks, and each pair of blocks forms a
tile, which one task correlates by matrix multiplication. A tile emits a few rows per series rather
than one per pair. A skewed cohort that holds most of the series just produces more tiles.

``series`` has one row per ``symbol``, with its ``cohort`` and the arrays ``days`` and ``returns``.
It is read more than once.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import running_totals
from tapemill.operators.ranking import top_per_key
from tapemill.sources.scratch import checkpointed

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SIZE = 1024

# Correlations equal to this many decimal places are ties; further digits are floating-point noise.
_DECIMAL_PLACES = 10
# A variance below this fraction of its sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4
# Tolerance for rounding error in angles, in radians.
_ANGLE_MARGIN = 1e-3


def nearest_peers(
    series: DataFrame, num_peers: int, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Rank each symbol's most correlated peers in its cohort as ``place``; break ties by peer."""

    def find_top_peers_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        symbols, correlations, common_days = _correlate_tile(tile, min_days)
        scores = np.nan_to_num(correlations.round(_DECIMAL_PLACES), nan=-np.inf)
        row_idx = np.arange(len(symbols))
        peer_frames = []
        for _ in range(num_peers):
            peer_idx = scores.argmax(axis=1)
            peer_data = {
                "cohort": tile["cohort"].iloc[0],
                "symbol": symbols,
                "peer": symbols[peer_idx],
                "common_days": common_days[row_idx, peer_idx],
                "correlation": correlations[row_idx, peer_idx],
                "score": scores[row_idx, peer_idx],
            }
            peer_frames.append(pd.DataFrame(peer_data)[peer_data["score"] > -np.inf])
            scores[row_idx, peer_idx] = -np.inf
        return pd.concat(peer_frames)

    candidates = _group_by_tile(
        _replicate_to_hash_blocks(series, block_size)
    ).applyInPandas(
        find_top_peers_in_tile,
        """cohort string, symbol string, peer string, common_days bigint, correlation double,
        score double""",
    )
    ranked = top_per_key(
        candidates, ["symbol"], [F.desc("score"), "peer"], num_peers, "place"
    )
    return ranked.drop("score")


def build_correlation_forest(
    series: DataFrame, threshold: float, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build a sparse version of the graph linking symbols correlated at or above the threshold.

    Each tile emits one row per linked ``symbol``: ``links``, its degree in the tile, and
    ``leader``, the minimum symbol of its component in the tile. These edges have the same
    connected components as the full graph.
    """

    def build_tile_forest(tile: pd.DataFrame) -> pd.DataFrame:
        symbols, correlations, _ = _correlate_tile(tile, min_days)
        adjacency = correlations.round(_DECIMAL_PLACES) >= threshold
        degrees = adjacency.sum(axis=1)
        forest = {
            "symbol": symbols,
            "leader": symbols[_find_component_roots(adjacency)],
            "links": degrees,
        }
        return pd.DataFrame(forest)[degrees > 0]

    return _group_by_tile(
        _replicate_to_candidate_blocks(series, threshold, block_size)
    ).applyInPandas(build_tile_forest, "symbol string, leader string, links bigint")


def _replicate_to_hash_blocks(series: DataFrame, block_size: int) -> DataFrame:
    """Hash each series to a ``block`` and replicate it to every block (``other``) in its cohort."""
    block_counts = series.groupBy("cohort").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        join_lookup(series, block_counts, ["cohort"])
        .withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )


def _replicate_to_candidate_blocks(
    series: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Replicate like ``_replicate_to_hash_blocks``, pruning blocks that cannot meet the threshold.

    Over identical days, a correlation is the cosine of an angle, and the angle between two series
    is at least the difference of their angles to the market (triangle inequality). Series are
    therefore assigned to blocks in order of their days and market angle.
    """
    order_by = ["days", "angle", "symbol"]
    totals = {"place": F.lit(1)}
    ranked = running_totals(_with_market_angle(series), ["cohort"], order_by, totals)
    ranked = checkpointed(
        ranked.withColumn("block", F.expr(f"(place - 1) DIV {block_size}"))
    )
    is_uniform = F.expr("min(days) = max(days) AND count(angle) = count(*)")
    block_bounds = ranked.groupBy("cohort", F.col("block").alias("other")).agg(
        F.when(is_uniform, F.md5(F.min("days").cast("string"))).alias("calendar"),
        F.min("angle").alias("least"),
        F.max("angle").alias("most"),
    )
    target_blocks = F.explode(
        F.sequence(F.lit(0), F.expr(f"(place_overall - 1) DIV {block_size}"))
    )
    angle_gap = F.greatest(
        F.col("least") - F.col("angle"), F.col("angle") - F.col("most")
    )
    same_days = F.col("calendar") == F.md5(F.col("days").cast("string"))
    can_prune = same_days & (angle_gap > math.acos(threshold) + _ANGLE_MARGIN)
    replicated = join_lookup(
        ranked.withColumn("other", target_blocks), block_bounds, ["cohort", "other"]
    )
    return replicated.where(~can_prune.eqNullSafe(True))


def _with_market_angle(series: DataFrame) -> DataFrame:
    """Add each series' ``angle`` to the mean of all series; null if either is nearly constant."""
    daily_returns = series.select("symbol", F.inline(F.arrays_zip("days", "returns")))
    market = daily_returns.groupBy("days").agg(F.avg("returns").alias("market"))
    varies = [
        F.var_pop(x) > _CANCELLATION_THRESHOLD * F.avg(F.col(x) ** 2)
        for x in ("returns", "market")
    ]
    stddev_product = F.stddev_pop("returns") * F.stddev_pop("market")
    angle = F.acos(F.try_divide(F.covar_pop("returns", "market"), stddev_product))
    by_symbol = join_lookup(daily_returns, market, ["days"]).groupBy("symbol")
    angle = F.when(varies[0] & varies[1] & ~F.isnan(angle), angle).alias("angle")
    return series.join(by_symbol.agg(angle), "symbol", "left")


def _group_by_tile(replicated: DataFrame) -> GroupedData:
    return (
        replicated.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("cohort", "low", "high", "block", "symbol", "days", "returns")
        .groupBy("cohort", "low", "high")
    )


def _correlate_tile(
    tile: pd.DataFrame, min_days: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's sorted symbols and square matrices of correlations and common-day counts.

    A correlation is NaN if it is undefined or the pair belongs to another tile.
    """
    tile = tile.sort_values("symbol")
    size = len(tile)
    days, col_idx = np.unique(
        np.concatenate(tile["days"].to_numpy()), return_inverse=True
    )
    returns = np.full((size, len(days)), np.nan)
    row_idx = np.repeat(np.arange(size), tile["days"].map(len))
    returns[row_idx, col_idx] = np.concatenate(tile["returns"].to_numpy())

    low_idx = np.flatnonzero(tile["block"] == tile["low"])
    high_idx = np.flatnonzero(tile["block"] == tile["high"])
    submatrices = _pearson(returns[low_idx], returns[high_idx], min_days)
    matrices = np.full((size, size), np.nan), np.zeros((size, size), np.int32)
    for matrix, submatrix in zip(matrices, submatrices):
        matrix[np.ix_(low_idx, high_idx)] = submatrix
        matrix[np.ix_(high_idx, low_idx)] = submatrix.T
    np.fill_diagonal(matrices[0], np.nan)
    return tile["symbol"].to_numpy(), *matrices


def _pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return correlations and common-day counts for all left/right row pairs; NaN means missing."""
    x, y = (
        np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (left, right)
    )
    has_x, has_y = (np.isfinite(m).astype(float) for m in (left, right))
    count = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / count
        sq_dev_y = sum_sq_y - sum_y**2 / count
        correlations = (x @ y.T - sum_x * sum_y / count) / np.sqrt(sq_dev_x * sq_dev_y)

    has_min_days = count >= min_days
    unstable = (sq_dev_x <= _CANCELLATION_THRESHOLD * sum_sq_x) | (
        sq_dev_y <= _CANCELLATION_THRESHOLD * sum_sq_y
    )
    unstable &= has_min_days
    for row in np.flatnonzero(unstable.any(axis=1)):
        correlations[row, unstable[row]] = _stable_pearson(
            left[row], right[unstable[row]]
        )
    return np.where(has_min_days, correlations.clip(-1, 1), np.nan), count


def _stable_pearson(left_row: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
    """Correlate each pair centred on its common days; NaN if either side is constant on them."""
    common_mask = np.isfinite(left_row) & np.isfinite(right_rows)
    masked = [np.where(common_mask, side, np.nan) for side in (left_row, right_rows)]
    varies_x, varies_y = (
        np.nanmax(side, axis=1) > np.nanmin(side, axis=1) for side in masked
    )
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in masked
    )
    norm_product = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return (x * y).sum(axis=1) / np.where(varies_x & varies_y, norm_product, np.nan)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
