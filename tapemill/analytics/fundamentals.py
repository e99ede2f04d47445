"""Company fundamentals history, point-in-time valuations and sector metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapemill.feeds import OVERVIEW_TEXT_KEYS
from tapemill.marts.bars import SYMBOL_DAY_KEY
from tapemill.operators.asof import asof_join
from tapemill.operators.joins import join_lookup
from tapemill.operators.ordered import collapse_runs, running_totals
from tapemill.operators.ranking import latest_per_key, exact_medians, value_ranks
from tapemill.sources.scratch import checkpointed

TRACKED_COLUMNS = [*OVERVIEW_TEXT_KEYS, "eps"]


def join_profile_as_of(
    daily_records: DataFrame, profiles: DataFrame, *columns: str
) -> DataFrame:
    """Add ``raw_id`` and ``columns`` from the symbol's latest profile before ``trade_date``."""
    versions = profiles.select("symbol", "raw_id", "ingested_at", *columns)
    return asof_join(daily_records, versions, "symbol", "trade_date").drop(
        "ingested_at"
    )


def build_profile_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's name, listing, classification and EPS."""
    deduplicated = latest_per_key(profiles, ["symbol", "ingested_at"])
    deduplicated = deduplicated.select("symbol", "ingested_at", *TRACKED_COLUMNS)
    versions = collapse_runs(deduplicated, ["symbol"], ["ingested_at"], TRACKED_COLUMNS)
    return running_totals(
        versions, ["symbol"], ["ingested_at"], {"version": F.lit(1)}
    ).select(
        "symbol",
        F.col("version").cast("int"),
        *TRACKED_COLUMNS,
        F.col("ingested_at").alias("valid_from"),
        F.col("next_run.ingested_at").alias("valid_to"),
        F.col("run_length").alias("documents"),
    )


def compute_valuations(closes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each close's P/E ratio and 52-week range position from data known before that day."""
    close = F.col("close_price").cast("double")
    eps = F.col("eps")
    low = F.col("fifty_two_week_low")
    high = F.col("fifty_two_week_high")
    enriched = join_profile_as_of(
        closes,
        profiles,
        "eps",
        "market_cap",
        "fifty_two_week_low",
        "fifty_two_week_high",
    )
    return enriched.select(
        *SYMBOL_DAY_KEY,
        "close_price",
        F.col("raw_id").alias("profile_id"),
        "eps",
        "market_cap",
        F.when(eps > 0, close / eps).alias("price_to_earnings"),
        F.when(high > low, (close - low) / (high - low)).alias("range_position"),
    )


def compute_sector_index(
    returns: DataFrame, profiles: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute each sector's daily return and index level, weighted by point-in-time market cap."""
    daily_return = F.col("daily_return")
    weight = F.col("market_cap")
    running_window = Window.partitionBy("sector").orderBy("trade_date")
    return (
        join_profile_as_of(returns, profiles, "sector", "market_cap")
        .filter("sector IS NOT NULL AND market_cap > 0")
        .groupBy("sector", "trade_date")
        .agg(
            F.count("*").alias("members"),
            F.count_if(daily_return > 0).alias("advancers"),
            (F.sum(daily_return * weight) / F.sum(weight)).alias("sector_return"),
        )
        .withColumn(
            "index_level",
            base_level * F.product(1 + F.col("sector_return")).over(running_window),
        )
    )


def rank_valuations(profiles: DataFrame) -> DataFrame:
    """Rank each company's latest P/E ratio in its sector and compare it to the sector median."""
    companies = checkpointed(
        latest_per_key(profiles, ["symbol"])
        .filter("sector IS NOT NULL AND pe_ratio > 0")
        .select("symbol", "sector", "pe_ratio")
    )
    ranks = value_ranks(companies, ["sector"], "pe_ratio")
    sector_stats = join_lookup(
        ranks, exact_medians(ranks, ["sector"], "pe_ratio"), ["sector"]
    )
    return join_lookup(companies, sector_stats, ["sector", "pe_ratio"]).select(
        *companies.columns,
        F.col("rank").cast("int").alias("pe_rank"),
        F.col("size").alias("sector_size"),
        F.col("median").alias("sector_median"),
        (F.col("pe_ratio") / F.col("median")).alias("relative_pe"),
    )
