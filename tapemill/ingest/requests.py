"""Validate ingest requests and expand them into provider calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.columns import first_matching_label, lookup


def normalize_requests(landed_df: DataFrame) -> DataFrame:
    """Normalize landed requests so each row has a ``symbols`` array starting at ``first_pos``."""
    single_symbol = F.when(F.col("pos").isNotNull(), F.array("symbol"))
    columns = {
        "symbols": F.coalesce("symbols", single_symbol),
        "first_pos": F.coalesce("pos", F.lit(0)),
    }
    return landed_df.withColumns(columns).drop("pos", "symbol")


def with_reject_reason(requests: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failed validation rule, or null for a valid request."""
    interval = F.col("bar_interval")
    is_known_type = F.col("data_type").isin(*feeds.DATA_TYPES)
    reject_rules = {
        "no_symbols": F.col("symbols").isNull() | (F.array_size("symbols") == 0),
        "null_symbol": F.exists("symbols", F.isnull),
        "bad_data_type": ~is_known_type.eqNullSafe(True),
        "bad_interval": interval.isNotNull() & ~interval.isin(*feeds.INTERVAL_MINUTES),
    }
    return requests.withColumn("reject_reason", first_matching_label(reject_rules))


def build_validation_report(requests: DataFrame) -> DataFrame:
    """Return each request's validation result, effective bar interval and symbol count."""
    return with_reject_reason(requests).select(
        "request_id",
        F.col("reject_reason").isNull().alias("is_valid"),
        "reject_reason",
        F.coalesce("bar_interval", F.lit(feeds.DEFAULT_INTERVAL)).alias("bar_interval"),
        F.coalesce(F.array_size("symbols"), F.lit(0)).alias("symbol_count"),
    )


def explode_symbols(requests: DataFrame) -> DataFrame:
    """Explode each request, valid or not, into one row per ``symbol`` with its position ``pos``."""
    exploded_df = requests.select(
        "*", F.posexplode("symbols").alias("pos", "symbol")
    ).drop("symbols")
    if "first_pos" in requests.columns:
        return exploded_df.withColumn("pos", F.col("first_pos") + F.col("pos")).drop(
            "first_pos"
        )
    return exploded_df


def build_provider_calls(
    requests: DataFrame, market: str = feeds.DEFAULT_MARKET
) -> DataFrame:
    """Expand valid requests into calls with the parameters required by each data type."""
    data_type = F.col("data_type")
    is_intraday = data_type == feeds.INTRADAY.data_type
    interval = F.coalesce("bar_interval", F.lit(feeds.DEFAULT_INTERVAL))
    provider_functions = {
        feed.data_type: feed.provider_function for feed in feeds.FEEDS
    }
    valid_df = (
        with_reject_reason(requests)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )
    return explode_symbols(valid_df).withColumns(
        {
            "provider_function": lookup(data_type, provider_functions),
            "bar_interval": F.when(is_intraday, interval),
            "output_size": F.when(is_intraday, feeds.OUTPUT_SIZE),
            "market": F.when(data_type == feeds.CRYPTO.data_type, market),
        }
    )
