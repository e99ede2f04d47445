"""Weighted mixing of data sources, with an exact word budget for each source."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.llm.offsets import with_offset
from tapemill.operators.joins import join_lookup
from tapemill.sources.scratch import checkpointed

# Adds ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_WHITESPACE = r"\x20\x09-\x0D"


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0."""
    weight = F.lit(0.0)
    for source, share in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(share)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.lit(list(map(float, weights)))[
            (F.col("offset") % len(weights)).cast("int")
        ]
        indexed = with_offset(sources, ["source"], F.lit(1))
        return indexed.withColumn("weight", weight).drop("offset")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    A fraction ``share`` of the total word count is allocated to the sources by weight. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. A
    source's budget is its target rounded to the nearest word. The budget is filled with as many
    full epochs as fit, then with documents in hash order up to an exact word cutoff. A range sort
    of narrow rows finds the cutoff, so a large source spans many tasks and no text is shuffled.

    Returns ``doc_id, source, size, source_size, target, taken``, plus the columns ``mix_documents``
    needs: ``draw`` (sampling hash), ``epochs`` (full epochs) and ``extra`` (partial-epoch words).
    All rows count, including duplicates and rows with a null id. Identical rows are
    interchangeable, so results are deterministic. Null is treated as a separate source. Null or
    empty texts have size 0, and long texts are counted in full. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"[^{_WHITESPACE}]+")), F.lit(0)
    ).cast("long")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _source_key(),
        _sampling_hash(seed),
        word_count.alias("size"),
    )
    # A unique row id lets range partitioning split large groups of identical rows.
    doc_sizes = checkpointed(
        doc_sizes.withColumn("row", F.monotonically_increasing_id())
    )
    doc_offsets = checkpointed(
        with_offset(doc_sizes, ["key", "draw", "doc_id", "row"], F.col("size"))
    )
    sources = doc_offsets.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
    )
    sources = _with_targets(checkpointed(weight_fn(sources)), share, max_epochs)
    docs_with_targets = join_lookup(
        doc_offsets, sources.drop("source", "weight"), ["key"]
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining_budget = budget % epoch_size - (F.col("offset") - F.col("source_offset"))
    epochs = F.call_function("div", budget, epoch_size)
    extra_words = F.least(F.greatest(remaining_budget, F.lit(0)), "size")
    return docs_with_targets.select(
        *("doc_id", "source", "size", "source_size", "target"),
        (epochs * F.col("size") + extra_words).alias("taken"),
        "draw",
        epochs.alias("epochs"),
        extra_words.alias("extra"),
    )


def mix_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by ``plan_mix``, emitting each document once per use with all columns.

    Only the document that exhausts a source's budget is truncated, at a word boundary. Documents
    with no words are dropped. The plan is first aggregated to one cutoff per source, so it can be
    joined to the texts without a shuffle.
    """
    plan = plan_mix(docs, weight_fn, share, max_epochs, seed)
    plan = plan.select(_source_key(), "draw", "epochs", "extra", "size")
    cutoff_hash = F.max(F.when(F.col("extra") > 0, F.col("draw")))
    cutoffs = plan.groupBy("key").agg(
        F.max("epochs").alias("epochs"), cutoff_hash.alias("cut")
    )
    non_blank_docs = docs.filter(F.col("text").rlike(f"[^{_WHITESPACE}]"))
    keyed_docs = non_blank_docs.select(
        F.struct("*").alias("doc"), _source_key(), _sampling_hash(seed)
    )
    keyed_docs = join_lookup(keyed_docs, cutoffs, ["key"])

    num_copies = F.col("epochs") + F.when(F.col("draw") < F.col("cut"), 1).otherwise(0)
    full_docs = keyed_docs.select(
        "doc", F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
    ).select("doc")

    cutoff_plan = join_lookup(plan, cutoffs.drop("epochs"), ["key"]).filter(
        "draw = cut AND extra > 0"
    )
    cutoff_docs = (
        keyed_docs.filter("draw = cut").groupBy("key").agg(F.first("doc").alias("doc"))
    )
    prefix_pattern = F.format_string(
        f"^(?:[{_WHITESPACE}]*+[^{_WHITESPACE}]++){{%d}}+", "extra"
    )
    truncated_text = F.when(
        F.col("extra") < F.col("size"), F.regexp_substr("doc.text", prefix_pattern)
    )
    truncated_doc = F.col("doc").withField(
        "text", F.coalesce(truncated_text, "doc.text")
    )
    truncated_docs = cutoff_plan.join(cutoff_docs, "key").select(
        truncated_doc.alias("doc")
    )
    return full_docs.unionByName(truncated_docs).select("doc.*")


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining_budget = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(level * weight, cap.cast("double"))
            )
        level = next_level
