"""Audits of the bronze tables. ``documents`` is their union, with a ``table_name`` column."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.columns import evaluate_once, first_matching_label, lookup
from tapemill.functions.documents import (
    as_string,
    json_type,
    get_member,
    object_keys,
    parse_object,
)
from tapemill.functions.times import utc_date

_EXPECTED_KEYS = {
    feeds.INTRADAY.bronze_table: feeds.intraday_series_key(feeds.DEFAULT_INTERVAL),
    feeds.CRYPTO.bronze_table: feeds.CRYPTO_SERIES_KEY,
    feeds.OVERVIEW.bronze_table: feeds.OVERVIEW_SYMBOL_KEY,
}


def classify_payloads(documents: DataFrame) -> DataFrame:
    """Classify each payload's ``shape`` (usable, or why it stages no rows) and extract its symbol."""
    table_name = F.col("table_name")
    members = F.col("members")
    metadata = members[feeds.METADATA_KEY]
    expected_member = members[lookup(table_name, _EXPECTED_KEYS)]
    document_symbol = as_string(
        F.when(
            table_name == feeds.INTRADAY.bronze_table,
            get_member(metadata, feeds.INTRADAY_SYMBOL_KEY),
        )
        .when(
            table_name == feeds.CRYPTO.bronze_table,
            get_member(metadata, feeds.CRYPTO_SYMBOL_KEY),
        )
        .otherwise(expected_member)
    )
    has_entries = F.size(expected_member.try_cast("map<string, struct<>>")) > 0
    is_overview = table_name == feeds.OVERVIEW.bronze_table
    shape_rules = {
        "not_object": members.isNull(),
        "empty": F.size(members) == 0,
        "usable": F.when(is_overview, document_symbol.isNotNull()).otherwise(
            has_entries
        ),
        "no_data": expected_member.isNotNull(),
        "other_series": F.exists(F.map_keys(members), _is_series_key),
    }
    return documents.withColumn(
        "members", evaluate_once(parse_object(F.col("raw_data")))
    ).select(
        "table_name",
        "id",
        "symbol",
        first_matching_label(shape_rules, otherwise="message").alias("shape"),
        document_symbol.alias("document_symbol"),
        (document_symbol == F.col("symbol")).alias("symbol_matches"),
    )


def build_key_catalogue(documents: DataFrame) -> DataFrame:
    """Profile the keys and JSON types found at the top level of documents and in series entries.

    Members are pre-aggregated per document in the task that parses it, so only counts are shuffled.
    """
    key_name = F.col("key_name")
    value = F.col("value")
    entries = F.map_values(value.try_cast("map<string, map<string, variant>>"))
    # Wrap each top-level member in a single-key map, then append its entries if it is a series.
    objects = F.concat(
        F.array(F.create_map(key_name, value)),
        F.coalesce(F.when(_is_series_key(key_name), entries), F.array()),
    )
    top_level = parse_object(F.col("raw_data"))
    document_cols = ["table_name", "id", "ingested_at"]
    key_level = (
        F.when(F.col("place") == 0, "document").otherwise("entry").alias("key_level")
    )
    return (
        documents.select(
            *document_cols, F.explode(top_level).alias("key_name", "value")
        )
        .select(*document_cols, F.posexplode(objects).alias("place", "members"))
        .select(
            *document_cols, key_level, F.explode("members").alias("key_name", "value")
        )
        .groupBy(
            *document_cols, "key_level", "key_name", json_type(value).alias("json_type")
        )
        .count()
        .groupBy("table_name", "key_level", "key_name", "json_type")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("documents"),
            F.min("ingested_at").alias("first_seen_at"),
            F.max("ingested_at").alias("last_seen_at"),
        )
    )


def build_inventory(documents: DataFrame) -> DataFrame:
    """Summarize bronze documents per table, symbol and UTC ingestion date."""
    key_count = F.coalesce(F.array_size(object_keys(F.col("raw_data"))), F.lit(0))
    return (
        documents.withColumn("keys", key_count)
        .groupBy("table_name", "symbol", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("id").alias("distinct_ids"),
            F.sum("keys").alias("top_level_keys"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def reconcile(
    log: DataFrame, documents: DataFrame, complete_from: datetime
) -> DataFrame:
    """Compare logged and stored counts per data type, symbol and UTC date since ``complete_from``."""
    is_in_range = F.col("ingested_at") >= complete_from
    data_type_by_table = {feed.bronze_table: feed.data_type for feed in feeds.FEEDS}
    calls = log.select(
        "request_id", "pos", "data_type", "symbol", "ingested_at", "records_loaded"
    )
    stored = documents.select(
        lookup(F.col("table_name"), data_type_by_table).alias("data_type"),
        "symbol",
        "ingested_at",
        F.lit(True).alias("is_stored"),
    )
    mismatch_rules = {
        "missing": F.col("stored") < F.col("logged"),
        "extra": F.col("stored") > F.col("logged"),
    }
    return (
        calls.distinct()
        .unionByName(stored, allowMissingColumns=True)
        .filter(is_in_range)
        .groupBy("data_type", "symbol", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.coalesce(F.sum("records_loaded"), F.lit(0)).alias("logged"),
            F.count("is_stored").alias("stored"),
        )
        .withColumn("verdict", first_matching_label(mismatch_rules, otherwise="match"))
    )


def _is_series_key(key: Column) -> Column:
    return key.startswith(feeds.SERIES_KEY_PREFIX)
