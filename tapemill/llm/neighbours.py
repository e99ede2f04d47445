"""Approximate nearest neighbour search by inner product, using several shifted Hilbert curves.

Rows and queries are ranked along each curve by a range sort. Each query is scored exactly against
the rows in a window around its position, and the top results from all windows are merged. The
required window radius depends on how much structure the vectors have, so it is estimated from the
data: a few probe queries are searched by brute force, and the smallest radius that achieves the
target recall on them is used.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tapemill.llm.batches import list_array
from tapemill.llm.hilbert import Curves, curve_keys, fit_curves
from tapemill.llm.offsets import with_offset
from tapemill.operators.joins import join_lookup
from tapemill.sources.dataset import empty_dataframe
from tapemill.sources.scratch import checkpointed

_MATCH_SCHEMA = "query long, vec_id long, score double"
_QUERY_BATCH_SIZE = 128


class SearchConfig(NamedTuple):
    """Configuration for a nearest neighbour search."""

    curves: int = 12
    # Target recall, and the number of probe queries used to measure it.
    recall: float = 0.96
    probes: int = 200
    # Number of rows sampled to centre and scale the curves.
    sample_rows: int = 4096
    # Minimum window radius and curve segment size, in rows. A task holds one segment.
    min_reach: int = 64
    segment_rows: int = 16384
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, how: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id. The score is
    the double-precision inner product, and ties go to the smaller id. If there are ``k`` or fewer
    candidates, all are returned. Identical queries are searched once, and only the first ``k + 1``
    ids of identical rows are candidates, so a very common vector does not cause skew.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros, or that have
    a null or non-finite component. Shorter vectors are zero-padded. Rows are deduplicated, and an
    id with several vectors gets its highest score. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    rows = _filter_valid_vectors(rows)
    queries = _filter_valid_vectors(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    vector_stats = rows.union(queries).agg(F.max(F.size("vector")), F.max(norm))
    size, max_norm = vector_stats.first()
    sample = (
        rows.orderBy(F.xxhash64("vec_id", "digest")).limit(how.sample_rows).toArrow()
    )
    if not sample:
        return empty_dataframe(
            rows.sparkSession, "query_id long, rank int, vec_id long, score double"
        )

    points = _build_points(rows, queries, k)
    places = _compute_curve_positions(
        points,
        fit_curves(_to_matrix(sample, size), max_norm, how.curves, how.seed),
        size,
    )
    radius = max(
        _reach_for_recall(points, places, size, k + 1, how), how.min_reach, k + 1
    )

    def search(segment: pa.Table) -> pa.Table:
        return _search_segment(segment, size, k + 1, radius)

    matches = _group_by_segment(points, places, radius, how).applyInArrow(
        search, _MATCH_SCHEMA
    )
    neighbours = F.collect_list(F.struct("vec_id", "score")).alias("answers")
    query_results = (
        _merge_top_k(matches, "query", k + 1).groupBy("query").agg(neighbours)
    )
    query_results = query_results.join(
        points.select(F.col("point").alias("query"), "digest"), "query"
    )
    query_ids = queries.select(F.col("vec_id").alias("query_id"), "digest")
    matches = query_ids.join(query_results, "digest").select(
        "query_id", F.inline("answers")
    )
    top_k = _merge_top_k(matches.filter("vec_id != query_id"), "query_id", k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid = vectors.filter(is_finite & F.exists(vector, lambda x: x != 0)).dropna(
        subset="vec_id"
    )
    digest = F.concat_ws(":", F.xxhash64(vector), F.xxhash64(F.lit(1), vector)).alias(
        "digest"
    )
    return valid.select(F.col("vec_id").cast("long"), vector.alias("vector"), digest)


def _build_points(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union the deduplicated queries and candidate rows, assigning each a unique ``point`` id."""
    duplicate_rank = F.dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    rows = (
        rows.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    rows = rows.dropDuplicates(["digest", "vec_id"]).withColumn(
        "is_query", F.lit(False)
    )
    queries = (
        queries.dropDuplicates(["digest"])
        .drop("vec_id")
        .withColumn("is_query", F.lit(True))
    )
    points = rows.unionByName(queries, allowMissingColumns=True)
    return checkpointed(points.withColumn("point", F.monotonically_increasing_id()))


def _compute_curve_positions(points: DataFrame, curves: Curves, size: int) -> DataFrame:
    """Compute each point's position (``place``) on each ``curve``.

    A position is the number of preceding non-query rows, accumulated across all curves.
    """

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        matrix = _to_matrix({"vector": vectors}, size)
        keys = curve_keys(curves, matrix, is_query.to_numpy(zero_copy_only=False))
        return list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    keys = F.posexplode(compute_keys("vector", "is_query")).alias("curve", "key")
    tiebreaker = F.xxhash64("digest", "vec_id").alias("tie")
    keyed = checkpointed(points.select("point", "is_query", tiebreaker, keys))
    ranked = with_offset(
        keyed, ["curve", "key", "tie"], (~F.col("is_query")).cast("int")
    )
    return checkpointed(
        ranked.select("point", "is_query", "curve", F.col("offset").alias("place"))
    )


def _reach_for_recall(
    points: DataFrame, places: DataFrame, size: int, k: int, how: SearchConfig
) -> int:
    """Return the window radius needed to achieve the target ``recall`` on the probe queries."""
    probes = (
        points.filter("is_query")
        .orderBy(F.xxhash64("digest"))
        .limit(how.probes)
        .toArrow()
    )
    probe_ids = probes["point"].to_numpy()
    probe_vectors = _to_matrix(probes, size)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            vectors = _to_matrix(batch, size)
            query_idx, row_idx, scores = _select_top_k(
                probe_vectors, vectors, probe_vectors @ vectors.T, k
            )
            top_k = batch.select(["point", "vec_id"]).take(row_idx)
            yield top_k.append_column("query", probe_ids[query_idx]).append_column(
                "score", scores
            )

    schema = "point long, vec_id long, query long, score double"
    scored = points.filter("NOT is_query").mapInArrow(search_brute_force, schema)
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ground_truth = (
        scored.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query", "point")
    )
    probe_positions = places.filter(F.col("point").isin(probe_ids.tolist())).select(
        "point", "curve", "place"
    )
    # Both broadcasts are bounded, at probes * k and probes * curves rows respectively.
    distances = (
        places.join(F.broadcast(ground_truth), "point")
        .join(
            F.broadcast(probe_positions.toDF("query", "curve", "origin")),
            ["query", "curve"],
        )
        .groupBy("query", "point")
        .agg(F.min(F.abs(F.col("place") - F.col("origin"))).alias("distance"))
        .toArrow()["distance"]
    )
    return (
        int(np.quantile(distances, how.recall, method="higher"))
        if len(distances)
        else 0
    )


def _group_by_segment(
    points: DataFrame, places: DataFrame, radius: int, how: SearchConfig
) -> GroupedData:
    """Group each segment's rows with the queries whose windows overlap it.

    Segments with many queries are salted to bound the group size.
    """
    margin = F.when(F.col("is_query"), radius).otherwise(0)
    segment_bounds = (
        F.floor((F.col("place") + sign * margin) / how.segment_rows) for sign in (-1, 1)
    )
    assignments = places.withColumn("segment", F.explode(F.sequence(*segment_bounds)))
    skewed_segments = assignments.filter("is_query").groupBy("curve", "segment")
    skewed_segments = skewed_segments.agg(
        F.ceil(F.count("*") / how.segment_rows).alias("shares")
    ).filter("shares > 1")
    num_salts = F.coalesce("shares", F.lit(1))
    query_salt = F.array(F.pmod(F.xxhash64("point"), num_salts))
    salts = F.when(F.col("is_query"), query_salt).otherwise(
        F.sequence(F.lit(0), num_salts - 1)
    )
    assignments = join_lookup(
        assignments, skewed_segments, ["curve", "segment"], "left"
    )
    assignments = assignments.withColumn("share", F.explode(salts)).drop("shares")
    segment_vectors = assignments.join(
        points.select("point", "vec_id", "vector"), "point"
    )
    return segment_vectors.groupBy("curve", "segment", "share")


def _search_segment(segment: pa.Table, size: int, k: int, radius: int) -> pa.Table:
    rows = segment.filter(pc.invert(segment["is_query"])).sort_by("vec_id")
    queries = segment.filter(segment["is_query"]).sort_by("place")
    vectors = _to_matrix(rows, size)
    positions = rows["place"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    matches = [(ids[:0], ids[:0], np.zeros(0))]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_matrix(batch, size)
        query_positions = batch["place"].to_numpy()[:, None]
        candidates = np.flatnonzero(
            (positions >= query_positions[0] - radius)
            & (positions <= query_positions[-1] + radius)
        )
        scores = query_vectors @ vectors[candidates].T
        scores[
            (positions[candidates] < query_positions - radius)
            | (positions[candidates] > query_positions + radius)
        ] = -np.inf
        query_idx, row_idx, top_scores = _select_top_k(
            query_vectors, vectors[candidates], scores, k
        )
        matches.append(
            (batch["point"].to_numpy()[query_idx], ids[candidates[row_idx]], top_scores)
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query", "vec_id", "score"]
    )


def _select_top_k(
    query_vectors: np.ndarray, vectors: np.ndarray, approx_scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query indices, row indices and scores of each query's top ``k`` rows.

    Ties go to earlier rows. Rounding in a matrix product depends on how it is blocked, so
    ``approx_scores`` is only used to shortlist candidates. Their scores are then recomputed one
    component at a time, so that a pair gets the same score in every task.
    """
    threshold = np.finfo(float).min
    if len(vectors) > k:
        kth_score = np.partition(approx_scores, -k, axis=1)[:, -k, None]
        threshold = np.maximum(kth_score - 1e-9 * np.abs(kth_score), threshold)
    query_idx, row_idx = np.nonzero(approx_scores >= threshold)
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(query_vectors.T, vectors.T):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort([row_idx, -scores, query_idx])
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k], scores[top_k]


def _merge_top_k(matches: DataFrame, query_col: str, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), "vec_id")
    )
    deduplicated = matches.groupBy(query_col, "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_matrix(table: pa.Table | pa.RecordBatch | dict, size: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), size))
    matrix[np.arange(size) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
