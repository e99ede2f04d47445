"""Skew-resistant window calculations that avoid processing a whole key in one task.

A window partitioned by symbol sends a hot symbol's entire history to one executor. These
operators split each key into slices, process the slices in parallel, and combine them using
one or two summary rows per slice. Results don't depend on the slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.functions.columns import any_of
from tapemill.functions.times import MICROS_PER_SECOND, time_slot
from tapemill.operators.skew import split_off_hot_keys
from tapemill.sources.scratch import checkpointed


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running totals, including the current row and its ties, and ``NAME_overall`` per key.

    Keys and summed values must not be null.
    """
    sliced = _assign_range_slices(df, keys, order_by)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *keys,
            "_slice",
            *[
                F.coalesce(F.sum(name).over(preceding_slices), F.lit(0)).alias(name)
                for name in totals
            ],
            *[F.sum(name).over(all_slices).alias(f"{name}_overall") for name in totals],
        )
    )
    running_sums = {
        name: F.col(name) + F.sum(value).over(slice_window)
        for name, value in totals.items()
    }
    joined = _repartition_by_slice(sliced, keys).join(offsets, [*keys, "_slice"])
    return joined.withColumns(running_sums).drop("_slice")


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    window_seconds: int,
    totals: Mapping[str, Column],
    may_burst: bool = True,
) -> DataFrame:
    """Add per-key totals over the ``window_seconds`` up to each row, with both bounds inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, each
    window-length period starts from the previous period's total, adds its own rows as they arrive
    and subtracts earlier rows as they expire. Sum integers to keep the result exact.

    A period that a burst makes too large for one task is sliced further. If the number of rows per
    period is bounded, set ``may_burst`` to False to skip hot-period detection.
    """
    is_expiry = F.col("_expires")
    period_keys = [*keys, "_period"]
    ttl_micros = window_seconds * MICROS_PER_SECOND + 1
    df = checkpointed(df) if may_burst else df
    events = df.withColumn("_expires", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_period": time_slot(timestamp_col, window_seconds) + is_expiry,
            "_at": F.unix_micros(timestamp_col) + is_expiry * ttl_micros,
        }
    )
    carryover = {name: value * is_expiry for name, value in totals.items()}
    deltas = {name: value * (1 - 2 * is_expiry) for name, value in totals.items()}
    running_window = Window.partitionBy(period_keys).orderBy("_at")
    period_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trailing_sums = {
        name: F.sum(carryover[name]).over(period_window)
        + F.sum(deltas[name]).over(running_window)
        for name in totals
    }
    regular_events, hot_events = (
        split_off_hot_keys(events, period_keys) if may_burst else (events, None)
    )
    result = (
        regular_events.repartition(*period_keys)
        .withColumns(trailing_sums)
        .filter(is_expiry == 0)
    )
    if hot_events is not None:
        result = result.unionByName(
            _trailing_totals_for_hot_periods(hot_events, period_keys, carryover, deltas)
        )
    return result.drop("_expires", "_period", "_at")


def _trailing_totals_for_hot_periods(
    events: DataFrame,
    period_keys: Sequence[str],
    carryover: Mapping[str, Column],
    deltas: Mapping[str, Column],
) -> DataFrame:
    """Compute trailing totals for arrival events in periods that are too large for one task.

    Each arrival becomes two rows: one updates the total, and one reads it after all updates with
    the same timestamp. Update order within a timestamp therefore doesn't matter, and even rows
    that share a timestamp can be split across tasks.
    """
    exploded = events.withColumn(
        "_reads", F.explode(F.sequence(F.lit(0), 1 - F.col("_expires")))
    )
    is_update = 1 - F.col("_reads")
    totals = {f"{name}_carried": value * is_update for name, value in carryover.items()}
    totals |= {f"{name}_change": value * is_update for name, value in deltas.items()}
    cumulative = running_totals(
        exploded, period_keys, ["_at", "_reads", F.xxhash64(*events.columns)], totals
    )
    trailing_sums = [
        F.expr(f"{name}_carried_overall + {name}_change AS {name}") for name in deltas
    ]
    return cumulative.filter("_reads = 1").select(*events.columns, *trailing_sums)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``compare_cols`` (null-safe) into one row.

    ``order_by`` must be unique within a key. The result has each run's first row, plus:

    - ``run_length``: the number of rows;
    - ``run_end``: the first ``order_by`` column of the last row;
    - ``next_run``: the first row of the following run as a struct, null after the last run.
    """
    value_cols = [name for name in df.columns if name not in keys]
    single_row_runs = _repartition_by_slice(
        _assign_range_slices(df, keys, order_by), keys
    ).withColumns(
        {
            "_first": F.struct(*value_cols),
            "run_length": F.lit(1),
            "next_run": F.lit(None).cast(df.select(value_cols).schema),
        }
    )
    slice_runs = checkpointed(
        _merge_run_segments(
            single_row_runs, [*keys, "_slice"], order_by, compare_cols
        ).drop("_slice")
    )
    at_boundary = F.col("_opens_partition") | F.col("next_run").isNull()
    runs = slice_runs.filter(~at_boundary).unionByName(
        _merge_run_segments(
            slice_runs.filter(at_boundary), keys, order_by, compare_cols
        )
    )
    run_end = F.col(order_by[0]).alias("run_end")
    return runs.select(*keys, "_first.*", "run_length", run_end, "next_run")


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number roughly equal range partitions as ``_slice``; the checkpoint pins their boundaries."""
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpointed(partitioned.withColumn("_slice", F.spark_partition_id()))


def _repartition_by_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key and slice. Spark would otherwise reuse an existing partitioning by key."""
    return df.repartition(*keys, "_slice")


def _merge_run_segments(
    segments: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Merge each segment with the next if their values match and its run has no known end."""
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_next_run = F.col("next_run").isNotNull()
    next_segment = F.col("_following")
    differs_from_next = any_of(
        ~F.col(name).eqNullSafe(next_segment[name]) for name in compare_cols
    )
    run_start = F.struct(
        "_first", (F.col("_rows") - F.col("run_length")).alias("rows_before")
    )
    window_cols = {
        "_following": F.lead("_first").over(ordered_window),
        "_rows": F.sum("run_length").over(running_window),
    }
    run_cols = {
        "_first": F.col("_start._first"),
        "run_length": F.col("_rows") - F.col("_start.rows_before"),
        "next_run": F.coalesce("next_run", next_segment),
        "_opens_partition": F.col("_start.rows_before") == 0,
    }
    return (
        segments.withColumns(window_cols)
        .withColumn("_ends", has_next_run | next_segment.isNull() | differs_from_next)
        .withColumn(
            "_start", F.when(F.lag("_ends", 1, True).over(ordered_window), run_start)
        )
        .withColumn("_start", F.last("_start", ignorenulls=True).over(running_window))
        .filter("_ends")
        .withColumns(run_cols)
        .select(*partition_cols, *order_by, *compare_cols, *run_cols)
    )
