"""Exact Jaccard similarity links between the shingle sets in candidate buckets of any size.

Each task compares one bounded-size *tile* and returns a spanning forest, not every matching pair.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm.shingles import find_component_roots
from tapemill.operators.components import connected_components
from tapemill.operators.joins import join_lookup
from tapemill.sources.scratch import checkpointed


class TaskLimits(NamedTuple):
    """Per-task work limits. They affect how links are computed, not the result."""

    # Inverted lists of up to this many sets are scanned in one row; longer ones become buckets.
    short_list: int = 16
    # Large buckets are compared in tiles of two blocks, each of about this many sets and shingles.
    block_sets: int = 256
    block_shingles: int = 2**18


def find_links_in_buckets(
    buckets: DataFrame, sets: DataFrame, percent: int, limits: TaskLimits
) -> DataFrame:
    """Return ``node, root`` edges between document ids that preserve the connected components.

    ``buckets`` has columns ``venue`` (the bucket id), ``set`` and ``size``; ``sets`` has
    ``set, doc_id, shingles``. The first pass compares every block of an oversized bucket with
    block 0, which connects a cluster of near-duplicates. In the second pass, only the sets outside
    their bucket's largest component need to be compared with all the others.
    """
    buckets = checkpointed(buckets)
    block_counts = (
        buckets.groupBy("venue")
        .agg(_block_count(limits).alias("blocks"))
        .filter("blocks > 2")
    )
    members = join_lookup(buckets, block_counts, ["venue"], "left")
    block = _block_id("blocks")
    tiles = F.when(block == 0, _index_range("blocks", 1)).otherwise(
        F.array(F.coalesce(block, F.lit(0)))
    )
    links = checkpointed(
        _compare(members.withColumn("tile", F.explode(tiles)), sets, percent)
    )
    oversized = members.filter("blocks IS NOT NULL").drop("blocks")
    if oversized.isEmpty():
        return links

    links = connected_components(links, "node", "root")
    oversized = oversized.join(sets.select("set", F.col("doc_id").alias("node")), "set")
    oversized = oversized.join(links, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return links.union(
        _compare(_build_remaining_tiles(checkpointed(oversized), limits), sets, percent)
    )


def _build_remaining_tiles(members: DataFrame, limits: TaskLimits) -> DataFrame:
    """Build tiles pairing each set outside a bucket's largest component with the whole bucket."""
    component_sizes = members.groupBy("venue", "root").count()
    largest = component_sizes.groupBy("venue").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    members = join_lookup(members, largest, ["venue"])
    is_outlier = F.col("root") != F.col("main")
    block_counts = members.groupBy("venue").agg(
        _block_count(limits, is_outlier).alias("strays"),
        _block_count(limits, ~is_outlier).alias("others"),
    )
    block_counts = block_counts.filter("strays > 0").withColumn(
        "blocks", F.col("strays") + F.col("others")
    )
    block = F.when(is_outlier, _block_id("strays")).otherwise(
        F.col("strays") + _block_id("others")
    )
    tiles = F.transform(
        F.when(is_outlier, _index_range("blocks")).otherwise(_index_range("strays")),
        lambda other: F.least(block, other) * F.col("blocks")
        + F.greatest(block, other),
    )
    return join_lookup(members, block_counts, ["venue"]).withColumn(
        "tile", F.explode(tiles)
    )


def _block_count(limits: TaskLimits, condition: Column | None = None) -> Column:
    weight = F.greatest(
        F.col("size") / limits.block_shingles, F.lit(1 / limits.block_sets)
    )
    weight = F.least(weight, F.lit(1.0))
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight).otherwise(0))
    )


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("set"), count)


def _index_range(count: str, start: int = 0) -> Column:
    return F.sequence(F.lit(start), F.col(count) - 1)


def _compare(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        nodes = tile["doc_id"].to_numpy()
        roots = nodes[
            find_component_roots(
                pc.list_flatten(tile["shingles"]).to_numpy(), sizes, percent
            )
        ]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    tiled_sets = join_lookup(sets, seats.select("venue", "tile", "set"), ["set"])
    tiles = tiled_sets.select("venue", "tile", "doc_id", "shingles").groupBy(
        "venue", "tile"
    )
    return tiles.applyInArrow(build_spanning_forest, "node long, root long")
