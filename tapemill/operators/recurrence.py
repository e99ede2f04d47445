"""Exponentially decaying sums, ``y[n] = decay * y[n-1] + x[n]``, over histories of any length.

The recurrence is linear, so it can be parallelised. Within a chunk, ``y`` is a running sum of
rescaled inputs plus the chunk's decayed initial value. All chunks are summed in parallel, and
each key's sequential scan processes only one row per chunk. History is never truncated.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Inputs are scaled by 1 / decay**step; chunk length is capped to keep that factor below this limit.
_GREATEST_SCALE = 1e200


def decaying_sums(
    df: DataFrame,
    key: str,
    period_col: str,
    position_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """Replace each column named in ``decays`` with its decaying sum over the key's rows.

    Rows are ordered by ``period_col``, then ``position_col``, the 1-based row number in the period.
    Each decay factor must be strictly between 0 and 1. ``df`` is read twice.
    """
    chunk_size = max(
        1, int(math.log(_GREATEST_SCALE) / -math.log(min(decays.values())))
    )
    index = F.col(position_col) - 1
    step = F.col("_step")
    scaled = df.withColumns(
        {"_chunk": F.floor(index / chunk_size), "_step": index % chunk_size}
    )
    scaled = scaled.withColumns(
        {name: F.col(name) / F.pow(decay, step) for name, decay in decays.items()}
    )
    chunks = scaled.groupBy(key, period_col, "_chunk").agg(
        F.count("*").alias("_length"),
        *[
            (F.sum(name) * F.pow(decay, F.max(step))).alias(name)
            for name, decay in decays.items()
        ],
    )
    running_window = (
        Window.partitionBy(key, period_col, "_chunk")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    initial_state = F.element_at("_starts", F.col("_chunk"))
    decayed_sums = {
        name: (initial_state[name] * decay + F.sum(name).over(running_window))
        * F.pow(decay, step)
        for name, decay in decays.items()
    }
    initial_sums = _chunk_initial_sums(chunks, key, period_col, decays)
    return (
        scaled.join(initial_sums, [key, period_col], "left")
        .withColumns(decayed_sums)
        .select(df.columns)
    )


def _chunk_initial_sums(
    chunks: DataFrame, key: str, period_col: str, decays: Mapping[str, float]
) -> DataFrame:
    """Return a map from each chunk to its initial sums, per key and period.

    The list of chunks collected per key is bounded by the date range.
    """

    def append_next_state(states: Column, chunk: Column) -> Column:
        state = F.element_at(states, -1)
        next_state = [
            (state[name] * F.pow(decay, chunk["_length"]) + chunk[name]).alias(name)
            for name, decay in decays.items()
        ]
        return F.array_append(states, F.struct(*next_state))

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct(period_col, "_chunk", "_length", *decays))
    )
    zero = F.array(F.struct(*[F.lit(0.0).alias(name) for name in decays]))
    states = F.slice(
        F.aggregate("_chunks", zero, append_next_state), 1, F.size("_chunks")
    )
    return (
        chunks.groupBy(key)
        .agg(sorted_chunks.alias("_chunks"))
        .select(key, F.inline(F.arrays_zip("_chunks", states.alias("_start"))))
        .select(
            key,
            f"_chunks.{period_col}",
            F.struct("_chunks._chunk", "_start").alias("_entry"),
        )
        .groupBy(key, period_col)
        .agg(F.map_from_entries(F.collect_list("_entry")).alias("_starts"))
    )
