"""Warehouse table definitions.

``raw`` holds documents as fetched, ``transformed`` holds the typed tables derived from them, and
``ops`` holds the jobs' operational metadata.
"""

from dataclasses import replace

from tapemill import feeds, schemas
from tapemill.sources.tables import TableSpec

_CALL_KEY = ("request_id", "pos")
_PROFILE_STRING_FIELDS = ", ".join(
    f"{name} string" for name in feeds.OVERVIEW_TEXT_KEYS
)
_PROFILE_NUMERIC_FIELDS = ", ".join(
    f"{name} double" for name in feeds.OVERVIEW_NUMBER_KEYS
)
_CRYPTO_NUMERIC_FIELDS = ", ".join(f"{name} double" for name in feeds.CRYPTO_KEYS)
_REQUEST_PARTS_SCHEMA = f"{schemas.INGEST_REQUESTS}, first_pos int"
_SUMMARY_SCHEMA = f"""
    symbol string, trade_date date, {schemas.PRICES}, total_volume bigint, vwap decimal(18,4),
    record_count bigint
"""

# Each document references the attempt that fetched it, unless it was imported from another system.
BRONZE = {
    feed.bronze_table: TableSpec(
        "raw",
        feed.bronze_table,
        f"{schemas.BRONZE}, request_id bigint, pos int, attempt int",
        key=(*_CALL_KEY, "attempt", "ingested_at"),
        dated_by="ingested_at",
        period="week",
    )
    for feed in feeds.FEEDS
}
RAW_INTRADAY = BRONZE[feeds.INTRADAY.bronze_table]
RAW_CRYPTO = BRONZE[feeds.CRYPTO.bronze_table]
RAW_OVERVIEW = BRONZE[feeds.OVERVIEW.bronze_table]
REJECTED_DOCUMENTS = replace(RAW_INTRADAY, namespace="ops", name="rejected_documents")
DOCUMENT_TABLES = {**BRONZE, REJECTED_DOCUMENTS.name: REJECTED_DOCUMENTS}

STAGED_BARS = TableSpec(
    "transformed",
    "staged_bars",
    schemas.STAGED_BARS,
    key=("raw_id", "ts"),
    dated_by="ts",
)
DISTINCT_BARS = replace(STAGED_BARS, name="distinct_bars", key=("symbol", "ts"))

# A revised bar retains the OHLCV values from the table's initial load in ``start_figures``.
BARS = TableSpec(
    "transformed",
    "bars",
    f"""symbol string, ts timestamp_ntz, {schemas.PRICES}, volume bigint, ingested_at timestamp,
    raw_id bigint, merge_action string, start_figures struct<{schemas.PRICES}, volume bigint>""",
    key=("symbol", "ts"),
    dated_by="ts",
    layered=True,
    clustered=True,
)

# Fully refreshed from bronze, without deduplicating bars that were fetched more than once.
MARKET_SUMMARY = TableSpec(
    "transformed",
    "fct_market_summary",
    _SUMMARY_SCHEMA,
    key=("symbol", "trade_date"),
    dated_by="trade_date",
    period="month",
    rebuilt=True,
)

# Both summarize deduplicated bars: one is derived from the bars table, the other from staged bars.
CURRENT_SUMMARY = replace(
    MARKET_SUMMARY, name="current_market_summary", rebuilt=False, layered=True
)
REFRESHED_SUMMARY = replace(
    CURRENT_SUMMARY,
    name="refreshed_market_summary",
    schema=f"{_SUMMARY_SCHEMA}, refreshed boolean",
)

CRYPTO_DAILY = TableSpec(
    "transformed",
    "crypto_daily",
    f"symbol string, trade_date date, {_CRYPTO_NUMERIC_FIELDS}, raw_id bigint, ingested_at timestamp",
    key=("symbol", "trade_date"),
    dated_by="trade_date",
    period="year",
    layered=True,
)

CROSS_ASSET_DAILY = TableSpec(
    "transformed",
    "fct_cross_asset_daily",
    """asset_class string, symbol string, trade_date date, close_price double,
    traded_value double, name string, sector string""",
    key=("asset_class", "symbol", "trade_date"),
    dated_by="trade_date",
    period="year",
    rebuilt=True,
)

COMPANY_PROFILES = TableSpec(
    "transformed",
    "company_profiles",
    f"""symbol string, {_PROFILE_STRING_FIELDS}, {_PROFILE_NUMERIC_FIELDS}, raw_id bigint, ingested_at timestamp,
    first_seen_at timestamp""",
    key=("symbol",),
)

FUNDAMENTALS_HISTORY = TableSpec(
    "transformed",
    "fundamentals_history",
    f"""symbol string, version int, {_PROFILE_STRING_FIELDS}, eps double, valid_from timestamp,
    valid_to timestamp, documents bigint""",
    key=("symbol", "version"),
)

DAILY_COVERAGE = TableSpec(
    "transformed",
    "daily_coverage",
    "trade_date date, fetched_rows bigint, symbol_sketch binary, bar_sketch binary",
    key=("trade_date",),
    dated_by="trade_date",
    period="year",
)

RANGE_BREAKOUTS = TableSpec(
    "transformed",
    "range_breakouts",
    """symbol string, trade_date date, side string, bound double, first_ts timestamp_ntz,
    extreme_close decimal(18,4)""",
    key=("symbol", "trade_date", "side"),
    dated_by="trade_date",
    period="month",
)

INGESTION_LOG = TableSpec(
    "ops",
    "ingestion_log",
    f"{schemas.INGESTION_LOG}, attempt int, bronze_table string",
    key=_CALL_KEY,
    ranged=True,
)

APPLIED_FILES = TableSpec(
    "ops",
    "applied_files",
    "job string, path string, length bigint, modified_at timestamp",
    key=("job", "path", "length", "modified_at"),
    dated_by="modified_at",
    period="year",
)

CORRUPT_RECORDS = TableSpec(
    "ops", "torn_lines", "file string, line string", key=("file", "line")
)

# Responses that arrived before their call was due, e.g. before its request or its run's heartbeat.
PENDING_RESPONSES = TableSpec(
    "ops",
    "waiting_responses",
    schemas.PROVIDER_RESPONSES,
    key=(*_CALL_KEY, "attempt"),
    ranged=True,
)

RUN_REQUESTS = TableSpec(
    "ops",
    "run_requests",
    _REQUEST_PARTS_SCHEMA,
    key=("run_id", "request_id", "first_pos"),
    ranged=True,
)
RUN_PROBES = TableSpec(
    "ops", "run_probes", schemas.HEALTH_PROBES, key=("run_id", "probe_id"), ranged=True
)
KNOWN_REQUESTS = replace(
    RUN_REQUESTS, name="known_requests", key=("request_id", "first_pos")
)
ANSWERED_CALLS = TableSpec(
    "ops", "answered_calls", "request_id bigint, pos int", key=_CALL_KEY, ranged=True
)

REJECTED_REQUESTS = TableSpec(
    "ops",
    "rejected_requests",
    f"{schemas.INGEST_REQUESTS}, reject_reason string",
    key=("request_id",),
    ranged=True,
)

SCHEDULED_RUNS = TableSpec(
    "ops",
    "scheduled_runs",
    """run_id bigint, heartbeat string, tasks bigint, failed_tasks bigint, tries bigint,
    needs_recovery boolean""",
    key=("run_id",),
    ranged=True,
    layered=True,
)

RECOVERY_SYMBOLS = TableSpec(
    "ops",
    "recovery_symbols",
    "run_id bigint, data_type string, symbol string",
    key=("run_id", "data_type", "symbol"),
    ranged=True,
)

INTRADAY_QUARANTINE = TableSpec(
    "ops",
    "intraday_quarantine",
    """raw_id bigint, symbol string, entry_key string, field_name string, reason string,
    offending_text string""",
    key=("raw_id", "entry_key", "field_name"),
    ranged=True,
)

REJECTED_ENTRIES = TableSpec(
    "ops",
    "rejected_entries",
    "raw_id bigint, entry_key string, column_name string, rule_name string",
    key=("raw_id", "entry_key", "column_name"),
)

CROSS_ASSET_REJECTS = TableSpec(
    "ops",
    "cross_asset_rejects",
    "table_name string, raw_id bigint, entry_key string, reason string",
    key=("table_name", "raw_id", "entry_key"),
)

CRYPTO_QUARANTINE = TableSpec(
    "ops",
    "crypto_quarantine",
    "raw_id bigint, symbol string, entry_key string, missing_fields array<string>",
    key=("raw_id", "entry_key"),
)

COUNTED_CALLS = TableSpec(
    "ops",
    "counted_calls",
    """request_id bigint, pos int, data_type string, success boolean, ingested_at timestamp,
    added_in_version int""",
    key=_CALL_KEY,
    ranged=True,
)

# 24 rows per data type per day, regardless of call volume.
SUCCESS_WINDOWS = TableSpec(
    "ops",
    "success_windows",
    """window_start timestamp, window_end timestamp, data_type string, successes bigint,
    failures bigint, success_rate double""",
    key=("window_start", "data_type"),
    dated_by="window_start",
    period="month",
)

STALE_ALERTS = TableSpec(
    "ops",
    "stale_alerts",
    """symbol string, first_loaded_at timestamp, last_loaded_at timestamp, stale_at timestamp,
    resumed_at timestamp""",
    key=("symbol", "last_loaded_at"),
    dated_by="resumed_at",
    period="week",
)

CALL_EVENTS = TableSpec(
    "ops",
    "call_events",
    "request_id bigint, pos int, attempt int, happened_at timestamp",
    key=(*_CALL_KEY, "attempt"),
    ranged=True,
)

REQUEST_DEADLINES = TableSpec(
    "ops",
    "request_deadlines",
    "request_id bigint, calls int, answered int, on_time boolean, completed_at timestamp",
    key=("request_id",),
    ranged=True,
    layered=True,
)

HEALTH_HISTORY = TableSpec(
    "ops",
    "health_history",
    """tick timestamp, mean_latency_seconds double, successes bigint, failures bigint,
    green_symbols bigint, yellow_symbols bigint, red_symbols bigint""",
    key=("tick",),
    dated_by="tick",
    period="month",
)

FRESHNESS_PANEL = TableSpec(
    "ops",
    "freshness_panel",
    """symbol string, first_seen_at timestamp, last_loaded_at timestamp, stale_seconds bigint,
    freshness string""",
    key=("symbol",),
    rebuilt=True,
)

SUCCESS_PANEL = TableSpec(
    "ops",
    "success_panel",
    "data_type string, is_total boolean, successes bigint, failures bigint, success_rate double",
    key=("data_type", "is_total"),
    rebuilt=True,
)

RECENT_PANEL = TableSpec(
    "ops",
    "recent_panel",
    """recency int, request_id bigint, pos int, symbol string, data_type string, success boolean,
    records_loaded bigint, ingested_at timestamp""",
    key=("recency",),
    rebuilt=True,
)

ALL_TABLES = (
    *DOCUMENT_TABLES.values(),
    STAGED_BARS,
    DISTINCT_BARS,
    BARS,
    MARKET_SUMMARY,
    CURRENT_SUMMARY,
    REFRESHED_SUMMARY,
    CRYPTO_DAILY,
    CROSS_ASSET_DAILY,
    COMPANY_PROFILES,
    FUNDAMENTALS_HISTORY,
    DAILY_COVERAGE,
    RANGE_BREAKOUTS,
    INGESTION_LOG,
    APPLIED_FILES,
    CORRUPT_RECORDS,
    PENDING_RESPONSES,
    RUN_REQUESTS,
    RUN_PROBES,
    KNOWN_REQUESTS,
    ANSWERED_CALLS,
    REJECTED_REQUESTS,
    SCHEDULED_RUNS,
    RECOVERY_SYMBOLS,
    INTRADAY_QUARANTINE,
    REJECTED_ENTRIES,
    CROSS_ASSET_REJECTS,
    CRYPTO_QUARANTINE,
    COUNTED_CALLS,
    SUCCESS_WINDOWS,
    STALE_ALERTS,
    CALL_EVENTS,
    REQUEST_DEADLINES,
    HEALTH_HISTORY,
    FRESHNESS_PANEL,
    SUCCESS_PANEL,
    RECENT_PANEL,
)
