"""An exact Jaccard self-join on word shingles, using a size-aware heavy-light join.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). A
set's *slack* is the maximum number of its shingles that a matching set can lack. Under any global
shingle order, two matching sets therefore share two of their first ``slack + 2`` shingles, their
*prefixes*. Small sets are joined on the two-shingle subsets of their prefixes, and large sets by
counting overlaps in posting lists. A cost model chooses the boundary between small and large.

Candidate sets are grouped into buckets (the ``venue`` column), each keyed by one member's set id,
and verified exactly within each bucket. Most posting lists of a near-duplicate cluster map to the
same bucket, so each set is shuffled only a few times.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm.batches import rebatch_by_bytes, list_array, sanitize_text
from tapemill.llm.shingles import build_shingle_sets
from tapemill.llm.venues import TaskLimits, find_links_in_buckets
from tapemill.operators.components import connected_components
from tapemill.operators.joins import join_lookup
from tapemill.sources.scratch import checkpointed

_BATCH_BYTES = 2 * 2**20
_MAX_SMALL_PREFIX = 64


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if their
    sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``. No link is
    missed at any size, barring collisions of the 64-bit shingle hashes. Runtime is linear in the
    size of a cluster of duplicates or linked near-duplicates. Only a large group of documents just
    below the threshold costs more, and that work is split into fixed-size tiles.

    The output has one row per input row. Rows that share an id count as one document, which can
    link through any of its texts. Rows with a null id are not matched and get a null component.
    Null or empty text has no shingles or links, and long text is never truncated. Other columns
    are ignored. Empty input produces empty output.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    members = checkpointed(_map_shingle_sets(texts, width, _digests, "digest string"))
    distinct = members.filter("doc_id IS NOT NULL AND size > 0").groupBy(
        "digest", "size"
    )
    distinct = checkpointed(
        distinct.agg(F.min("doc_id").alias("node"), F.expr("count(*) copies"))
    )

    candidates = join_lookup(
        texts, _find_candidate_docs(texts, distinct, width, percent), ["doc_id"], "semi"
    )
    sets = _map_shingle_sets(
        candidates, width, _full_shingle_sets, "shingles array<long>"
    )
    sets = checkpointed(sets.withColumn("set", F.monotonically_increasing_id()))
    buckets = _assign_candidate_buckets(
        _build_prefixes(sets, percent, limits.short_list), percent, limits.short_list
    )
    return _assign_components(
        members, distinct, find_links_in_buckets(buckets, sets, percent, limits)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_components`` group, with all its columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id are
    always kept.
    """
    groups = jaccard_components(docs, width, percent).groupBy("doc_id")
    groups = groups.agg(
        F.expr("bool_and(doc_id = component_id) AS stays"), F.expr("count(*) AS n")
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long"))
    rows = join_lookup(rows, groups.filter("NOT stays OR n > 1"), ["doc_id"], "left")
    max_text_doc = F.max_by("doc", F.coalesce("doc.text", F.lit(""))).alias("doc")
    deduplicated = rows.filter("stays").groupBy("doc_id").agg(max_text_doc)
    return (
        rows.filter("stays IS NULL")
        .select("doc.*")
        .unionByName(deduplicated.select("doc.*"))
    )


def size_boundary(prefixes: DataFrame, short_list: int) -> int:
    """Return the largest set size to treat as small, chosen to minimise the estimated cost.

    Cost is measured in shuffled rows. A small set shuffles each subset of its prefix twice. A large
    set shuffles each prefix shingle once and is then paired with half of that shingle's posting
    list, whose length is capped at ``short_list``.
    """
    is_long = F.col("sets") > 0
    prefix_stats = (
        prefixes.filter(F.size("prefix") <= _MAX_SMALL_PREFIX)
        .select("size", F.size("prefix").alias("length"), F.inline("prefix"))
        .groupBy("length")
        .agg(
            F.max("size"),
            F.count_if(is_long),
            F.count_if(~is_long),
            F.approx_count_distinct(F.when(~is_long, F.col("shingle"))),
        )
    )
    savings, best = 0.0, (0.0, 0)
    for length, size, long_postings, short_postings, n_short_lists in sorted(
        prefix_stats.collect()
    ):
        n_pairs = (
            long_postings * short_list + short_postings**2 / max(n_short_lists, 1)
        ) / 2
        n_postings = long_postings + short_postings
        savings += n_postings + n_pairs - n_postings * (length - 1)
        best = max(best, (savings, size))
    return best[1]


def _map_shingle_sets(
    texts: DataFrame, width: int, map_fn: Callable, columns: str
) -> DataFrame:
    """Return each text's ``doc_id``, shingle set ``size`` and the columns built by ``map_fn``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            shingles, bounds = build_shingle_sets(batch["text"], width)
            base_columns = {"doc_id": batch["doc_id"], "size": np.diff(bounds)}
            yield pa.record_batch(base_columns | map_fn(shingles, bounds))

    return texts.mapInArrow(shingle_batches, f"doc_id long, size long, {columns}")


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> dict:
    return {
        "digest": [
            xxhash.xxh3_128_hexdigest(row) for row in np.split(shingles, bounds[1:-1])
        ]
    }


def _sample_shingles(share: float, shingles: np.ndarray, bounds: np.ndarray) -> dict:
    """Return each set's digest and its shingles within a fixed ``share`` of the hash space."""
    sample_indices = np.flatnonzero(shingles & 0xFFFF < share * 2**16)
    probes = list_array(
        shingles[sample_indices], np.searchsorted(sample_indices, bounds)
    )
    return _digests(shingles, bounds) | {"probes": probes}


def _full_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> dict:
    return {"shingles": list_array(shingles, bounds)}


def _max_unshared_shingles(percent: int) -> Column:
    return F.expr(f"size * {100 - percent} DIV 100")


def _find_candidate_docs(
    texts: DataFrame, distinct: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the minimum ``doc_id`` of each distinct set that could match a different set.

    A set cannot match if the number of shingles unique to it exceeds its slack. Sampling a
    fraction of shingles slightly above the slack fraction is enough to prune most documents.
    """
    set_hash = F.xxhash64("digest").alias("owner")
    sample_fn = partial(_sample_shingles, (110 - percent) / 100)
    unique_postings = (
        _map_shingle_sets(texts, width, sample_fn, "digest string, probes array<long>")
        .select(set_hash, F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .select("owner")
    )
    # Below this size, even one extra shingle drops the similarity under the threshold.
    slack = F.when(
        F.col("size") * (100 - percent) >= percent, _max_unshared_shingles(percent)
    ).otherwise(-1)
    slack_by_set = distinct.select(set_hash, "node", slack.alias("slack"))
    may_link = F.expr("count_if(node IS NULL) <= max(slack) OR count(node) > 1")
    grouped = unique_postings.unionByName(
        slack_by_set, allowMissingColumns=True
    ).groupBy("owner")
    candidate_sets = grouped.agg(may_link.alias("may_link")).filter("may_link")
    return (
        slack_by_set.join(candidate_sets, "owner")
        .selectExpr("node AS doc_id")
        .distinct()
    )


def _build_prefixes(sets: DataFrame, percent: int, short_list: int) -> DataFrame:
    """Build each set's ``prefix`` of ``(sets, shingle)`` entries, with frequent shingles last.

    ``sets`` is the posting list length if that exceeds ``short_list``. It is 0 for all other
    shingles, which keeps most of them out of the lookup table.
    """

    def prune_before_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(
                [(name, "ascending") for name in ("set", "sets", "shingle")]
            )
            set_ids = batch["set"].to_numpy()
            sizes = batch["size"].to_numpy()
            positions = np.arange(len(batch)) - np.searchsorted(set_ids, set_ids)
            yield batch.filter(positions < sizes * (100 - percent) // 100 + 2)

    postings = sets.select("set", "size", F.explode("shingles").alias("shingle"))
    freqs = postings.groupBy("shingle").agg(F.count("*").alias("sets"))
    with_freqs = join_lookup(
        postings, freqs.filter(F.col("sets") > short_list), ["shingle"], "left"
    )
    pruned = with_freqs.fillna({"sets": 0}).mapInArrow(
        prune_before_shuffle, with_freqs.schema
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("sets", "shingle")))
    prefix = F.slice(
        sorted_shingles, 1, (_max_unshared_shingles(percent) + 2).cast("int")
    )
    return checkpointed(pruned.groupBy("set", "size").agg(prefix.alias("prefix")))


def _assign_candidate_buckets(
    prefixes: DataFrame, percent: int, short_list: int
) -> DataFrame:
    """Return ``venue, set, size`` rows such that any two matching sets share a bucket.

    Two small sets are joined on their first two common shingles. Other pairs are joined on the
    second one if its posting list is long, and are otherwise found by scanning the short lists.
    """
    boundary = size_boundary(prefixes, short_list)
    subsets = F.expr(
        """flatten(transform(prefix, (second, place) -> transform(slice(prefix, 1, place),
            first -> named_struct('key', xxhash64(first.shingle, second.shingle), 'place', place)
        )))"""
    )
    subset_keys = prefixes.filter(F.col("size") <= boundary).select(
        "set", "size", F.inline(subsets)
    )
    # The posting lists also include small sets that are big enough to match a large set.
    indexed_sets = prefixes.filter(100 * F.col("size") >= percent * (boundary + 1))
    postings = indexed_sets.select(
        "set", "size", F.posexplode("prefix").alias("place", "entry")
    )
    postings = postings.selectExpr(
        "set", "size", "entry.shingle AS key", "place", "entry.sets"
    )
    long_postings = postings.filter("sets > 0 AND place > 0").drop("sets")
    buckets = _bucket_by_key(subset_keys.unionByName(long_postings), percent)
    return buckets.union(
        _scan_short_posting_lists(postings.filter("sets = 0"), percent)
    ).distinct()


def _bucket_by_key(keyed_sets: DataFrame, percent: int) -> DataFrame:
    """Assign all sets that share a key, however many, to the bucket of their minimum set id.

    Applies a positional filter: all but one of the shingles before a set's ``place`` are not shared
    with its candidates for this key. The set is dropped if that count, together with the smallest
    such count of any candidate, rules out a match. This prunes large groups of documents that only
    share a long passage.
    """
    key_stats = keyed_sets.groupBy("key").agg(
        F.min("set").alias("venue"),
        F.max("set").alias("last"),
        F.min("place").alias("least"),
    )
    positional_filter = f"100 * (size - place + 1) >= {percent} * (size + least - 1)"
    assignments = join_lookup(
        keyed_sets, key_stats.filter("venue < last").drop("last"), ["key"]
    )
    return assignments.filter(positional_filter).select("venue", "set", "size")


def _scan_short_posting_lists(postings: DataFrame, percent: int) -> DataFrame:
    """Bucket pairs of sets that pass the size filter and share at least two short posting lists."""
    members = F.sort_array(F.collect_list(F.struct("set", "size")))
    posting_lists = (
        postings.repartition("key").groupBy("key").agg(members.alias("list"))
    )
    candidates = F.expr(
        "filter(list, other -> other.set > one.set"
        f" AND 100 * least(one.size, other.size) >= {percent} * greatest(one.size, other.size))"
    )
    return (
        posting_lists.filter("size(list) > 1")
        .select("list", F.explode("list").alias("one"))
        .select(
            F.col("list")[0]["set"].alias("venue"),
            "one",
            F.explode(candidates).alias("other"),
        )
        .groupBy("one", "other")
        .agg(F.min("venue").alias("venue"), F.count("*").alias("meetings"))
        .filter("meetings >= 2")
        .select("venue", F.inline(F.array("one", "other")))
    )


def _assign_components(
    members: DataFrame, distinct: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each row its connected component.

    Exact duplicates inherit the component of their minimum id and are left out of the graph,
    unless a repeated id connects different texts.
    """
    duplicate_sets = distinct.filter("copies > 1").select("digest", "node")
    members = join_lookup(members, duplicate_sets, ["digest"], "left")
    members = checkpointed(
        members.selectExpr("doc_id", "size", "coalesce(node, doc_id) AS node")
    )
    id_stats = members.groupBy("doc_id").agg(
        F.min("node").alias("root"), F.count("*").alias("rows")
    )
    members = join_lookup(members, id_stats.filter("rows > 1"), ["doc_id"], "left")
    same_id_edges = members.filter("node != root").select("node", "root")
    roots = connected_components(links.unionByName(same_id_edges), "node", "root")
    members = members.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, node) AS node"
    )
    return join_lookup(members, roots, ["node"], "left").select(
        "doc_id",
        "n_shingles",
        F.expr("nvl2(doc_id, coalesce(root, node), NULL) AS component_id"),
    )
