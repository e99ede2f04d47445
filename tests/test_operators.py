"""Test the partitioned operators against plain Python references on data skewed to one hot key."""

import statistics
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapemill.operators import correlation, joins, ordered, ranking, skew
from tapemill.operators.components import connected_components
from tapemill.operators.recurrence import decaying_sums
from tapemill.session import shuffle_partitions
from tests.compare import assert_rows_equal

KEYS = ["hot"] * 6 + ["warm", "warm", ""]


@pytest.fixture(params=[1, 8, 100])
def sliced(request, uncoalesced):
    """Yield the Spark session with 1, 8 or 100 shuffle partitions."""
    with shuffle_partitions(uncoalesced, request.param):
        yield uncoalesced


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def random_rows(spark, values, value_type: str, count: int = 300):
    rng = Random(3)
    rows = [
        (rng.choice(KEYS), rng.randint(-50, 50), n, rng.choice(values))
        for n in range(count)
    ]
    rows.append(("lonely", 0, count, values[0]))
    schema = f"key string, time bigint, id bigint, value {value_type}"
    return sorted(rows, key=lambda row: row[:3]), spark.createDataFrame(
        rows, schema
    ).coalesce(2)


def test_running_totals_include_ties(sliced):
    rows, df = random_rows(sliced, [-2, 0, 5], "bigint")
    totals_df = ordered.running_totals(df, ["key"], ["time"], {"total": F.col("value")})
    expected = [
        (
            row_id,
            sum(row[3] for row in rows if row[0] == key and row[1] <= time),
            sum(row[3] for row in rows if row[0] == key),
        )
        for key, time, row_id, _ in rows
    ]
    assert_rows_equal(totals_df.select("id", "total", "total_overall"), expected)


@pytest.mark.parametrize("seconds", [1, 7, 1000])
def test_trailing_totals_include_both_window_bounds(spark, seconds):
    rows, df = random_rows(spark, [-2, 0, 5], "bigint")
    timestamped_df = df.withColumn("time", F.timestamp_seconds("time"))
    totals_df = ordered.trailing_totals(
        timestamped_df, ["key"], "time", seconds, {"total": F.col("value")}
    )
    expected = [
        (
            row_id,
            sum(
                row[3]
                for row in rows
                if row[0] == key and 0 <= time - row[1] <= seconds
            ),
        )
        for key, time, row_id, _ in rows
    ]
    assert_rows_equal(totals_df.select("id", "total"), expected)


@pytest.mark.parametrize("seconds", [30, 1000])
def test_trailing_totals_match_with_and_without_skew_handling(
    uncoalesced, monkeypatch, seconds
):
    _, df = random_rows(uncoalesced, [-2, 0, 5], "bigint")
    timestamped_df = df.withColumn("time", F.timestamp_seconds("time"))
    args = (
        timestamped_df,
        ["key"],
        "time",
        seconds,
        {"total": F.col("value"), "rows": F.lit(1)},
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    baseline_df = ordered.trailing_totals(*args, may_burst=False)
    assert_rows_equal(ordered.trailing_totals(*args), baseline_df)


def test_burst_at_single_timestamp_is_split_across_partitions(uncoalesced):
    df = uncoalesced.range(40_000).selectExpr(
        "id", "timestamp_seconds(least(id, 10)) AS time"
    )
    with shuffle_partitions(uncoalesced, 40):
        totals_df = ordered.trailing_totals(df, [], "time", 5, {"n": F.lit(1)})
        assert get_max_partition_size(totals_df) < 10_000
        assert_rows_equal(
            totals_df.filter("id >= 10").groupBy("n").count(), [(39_995, 39_990)]
        )


def test_runs_collapse_across_partition_boundaries(sliced):
    rows, df = random_rows(sliced, ["a"] * 5 + [None] * 3 + ["b"], "string")
    collapsed_df = ordered.collapse_runs(df, ["key"], ["time", "id"], ["value"])
    runs = [list(run) for _, run in groupby(rows, lambda row: (row[0], row[3]))]
    expected = [
        (
            *run[0],
            len(run),
            run[-1][1],
            next_run[0][2] if next_run and next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip(runs, [*runs[1:], None])
    ]
    assert_rows_equal(
        collapsed_df.withColumn("next_run", F.col("next_run.id")), expected
    )


def test_trailing_totals_redistribute_input_already_partitioned_by_key(uncoalesced):
    df = uncoalesced.range(1000).selectExpr(
        "id div 1000 key", "timestamp_seconds(id) time"
    )
    totals_df = ordered.trailing_totals(
        df.repartition("key"), ["key"], "time", 5, {"n": F.lit(1)}
    )
    assert get_max_partition_size(totals_df) < 250


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_join_salts_hot_key(uncoalesced, monkeypatch, how):
    df = uncoalesced.range(3000, numPartitions=30).selectExpr(
        "IF(id < 2700, 0, id) AS key"
    )
    lookup_df = uncoalesced.range(0, 3000, 2).selectExpr(
        "id AS key", "string(id) AS value"
    )
    assert_rows_equal(
        joins.join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    salted_df = joins.join_lookup(df, lookup_df, ["key"], how)
    assert_rows_equal(salted_df, df.join(lookup_df, "key", how))
    assert get_max_partition_size(salted_df) < 1000


def test_ranks_and_medians_handle_extreme_magnitudes(sliced):
    values = [
        -1e300,
        -1.5,
        -1.49,
        -5e-324,
        0.0,
        5e-324,
        1e-9,
        1.0,
        1.01,
        1.02,
        7.0,
        1e300,
    ]
    rows, df = random_rows(sliced, values, "double", count=61)
    values_by_key = {
        key: [row[3] for row in group]
        for key, group in groupby(rows, lambda row: row[0])
    }
    ranked_df = ranking.value_ranks(df, ["key"], "value")
    expected_ranks = [
        (
            row_id,
            1 + sum(other < value for other in values_by_key[key]),
            len(values_by_key[key]),
        )
        for key, _, row_id, value in rows
    ]
    assert_rows_equal(
        df.join(ranked_df, ["key", "value"]).select("id", "rank", "size"),
        expected_ranks,
    )
    expected_medians = [
        (key, statistics.median(group)) for key, group in values_by_key.items()
    ]
    assert_rows_equal(
        ranking.exact_medians(ranked_df, ["key"], "value"), expected_medians
    )


def test_row_numbers_are_consecutive_across_partitions(uncoalesced):
    rows, df = random_rows(uncoalesced, [0], "int")
    numbered_df, row_count = ranking.number_rows(df, ["key", "time", "id"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert row_count == len(rows)
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(rows)]
    )


def test_decaying_sums_carry_across_chunks_and_periods(spark):
    rng = Random(5)
    decays = {"fast": 0.001, "slow": 0.999}
    rows, expected = [], []
    for key, lengths in {"hot": [400, 1, 67, 66], "cold": [1]}.items():
        fast = slow = 0.0
        for period, length in enumerate(lengths):
            for position in range(1, length + 1):
                value = rng.choice([0.0, 1e-4, 3.0, 1e13])
                fast = decays["fast"] * fast + value
                slow = decays["slow"] * slow + value
                rows.append((key, period, position, value, value))
                expected.append((key, period, position, fast, slow))
    schema = "key string, period int, position int, fast double, slow double"
    df = spark.createDataFrame(rows, schema).coalesce(2)
    assert_rows_equal(decaying_sums(df, "key", "period", "position", decays), expected)


def test_connected_components_handle_long_chain_and_star_graph(spark):
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, node) for node in range(200, 299)],
        (500, 500),
    ]
    edges_df = spark.createDataFrame(edges, "a int, b int").coalesce(2)
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert_rows_equal(connected_components(edges_df, "a", "b"), expected)


@pytest.fixture(scope="module")
def series_and_pairs(spark):
    """Return gapped, duplicate and near-constant series with their pairwise correlations."""
    rng = np.random.default_rng(4)
    factor = rng.normal(size=30)
    series = {
        f"S{n:02}": {
            day: factor[day] + rng.normal() * n / 12 for day in range(n % 7, 30 - n % 5)
        }
        for n in range(1, 24)
    }
    series |= {f"twin{n}": series["S01"] for n in range(7)}
    series["flat"] = dict.fromkeys(range(30), 0.1)
    series["flat but once"] = series["flat"] | {0: 9.0}
    series["faint but once"] = {day: 1e-7 * factor[day] for day in range(30)} | {0: 9.0}
    pair_stats = {}
    for left, right in combinations(series, 2):
        days = sorted(series[left].keys() & series[right].keys())
        samples = [[series[name][day] for day in days] for name in (left, right)]
        if len(days) >= 22 and all(len(set(sample)) > 1 for sample in samples):
            pair_stats[left, right] = pair_stats[right, left] = (
                len(days),
                statistics.correlation(*samples),
            )
    rows = [
        (name, "all", list(s), [float(r) for r in s.values()])
        for name, s in series.items()
    ]
    schema = "symbol string, cohort string, days array<int>, returns array<double>"
    return spark.createDataFrame(rows, schema).coalesce(2), pair_stats


@pytest.mark.parametrize("block_size", [3, 1000])
def test_nearest_peers_are_independent_of_block_size(series_and_pairs, block_size):
    series_df, pair_stats = series_and_pairs
    sorted_pairs = sorted(
        pair_stats, key=lambda pair: (pair[0], -round(pair_stats[pair][1], 10), pair[1])
    )
    expected = [
        (*pair, rank, *pair_stats[pair])
        for _, group in groupby(sorted_pairs, lambda pair: pair[0])
        for rank, pair in zip(range(1, 5), group)
    ]
    peers_df = correlation.nearest_peers(series_df, 4, 22, block_size)
    assert_rows_equal(
        peers_df.select("symbol", "peer", "place", "common_days", "correlation"),
        expected,
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_forest_reports_same_degrees_and_components_as_full_graph(
    spark, series_and_pairs, block_size
):
    series_df, pair_stats = series_and_pairs
    edges = [pair for pair, (_, corr) in pair_stats.items() if corr >= 0.85]
    edges_df = spark.createDataFrame(edges, "symbol string, peer string").coalesce(1)
    forest_df = correlation.build_correlation_forest(series_df, 0.85, 22, block_size)
    assert_rows_equal(
        forest_df.groupBy("symbol").sum("links"), edges_df.groupBy("symbol").count()
    )
    assert_rows_equal(
        connected_components(forest_df, "symbol", "leader"),
        connected_components(edges_df, "symbol", "peer"),
    )


def test_aligned_series_prune_blocks_that_cannot_reach_correlation_threshold(spark):
    rng = np.random.default_rng(4)
    returns = np.linspace(-3, 4, 60)[:, None] * rng.normal(size=30) + rng.normal(
        size=(60, 30)
    )
    rows = [
        (f"S{n:02}", "all", list(range(30)), values.tolist())
        for n, values in enumerate(returns)
    ]
    schema = "symbol string, cohort string, days array<int>, returns array<double>"
    series_df = spark.createDataFrame(rows, schema).coalesce(1)
    assert (
        correlation._replicate_to_candidate_blocks(series_df, 0.8, 6).count()
        < 0.6 * 60 * 10
    )

    degrees = (np.corrcoef(returns) >= 0.8).sum(axis=1) - 1
    actual_df = (
        correlation.build_correlation_forest(series_df, 0.8, 20, 6)
        .groupBy("symbol")
        .sum("links")
    )
    assert_rows_equal(
        actual_df, [(row[0], degree) for row, degree in zip(rows, degrees) if degree]
    )
