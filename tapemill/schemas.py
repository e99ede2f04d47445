"""Explicit schemas for the input tables. This library never uses schema inference.

``timestamp`` columns are instants whose dates are interpreted in UTC. ``timestamp_ntz`` columns
hold exchange local time. The two types are never compared with each other.
"""

INGEST_REQUESTS = """
    request_id bigint, run_id bigint, symbols array<string>, data_type string,
    bar_interval string, submitted_at timestamp
"""

# A request too large for one row lands as one row per symbol, using pos and symbol for its list.
LANDED_REQUESTS = f"{INGEST_REQUESTS}, pos int, symbol string"

PROVIDER_RESPONSES = """
    request_id bigint, pos int, attempt int, symbol string, data_type string,
    bar_interval string, market string, http_status int, body string, error_text string,
    requested_at timestamp, finished_at timestamp
"""

BRONZE = "id bigint, symbol string, raw_data string, ingested_at timestamp"

PRICES = """
    open_price decimal(18,4), high_price decimal(18,4), low_price decimal(18,4),
    close_price decimal(18,4)
"""

STAGED_BARS = f"""
    raw_id bigint, symbol string, ts timestamp_ntz, {PRICES}, volume bigint, ingested_at timestamp
"""

INGESTION_LOG = """
    request_id bigint, pos int, run_id bigint, symbol string, data_type string,
    records_loaded bigint, success boolean, error_text string, requested_at timestamp,
    ingested_at timestamp
"""

HEALTH_PROBES = """
    probe_id bigint, run_id bigint, probed_at timestamp, http_status int,
    warehouse_connected boolean
"""

REQUEST_FETCHERS = "request_id bigint, fetcher_id bigint"

BY_TABLE = {
    "ingest_requests": INGEST_REQUESTS,
    "provider_responses": PROVIDER_RESPONSES,
    "raw_intraday": BRONZE,
    "raw_crypto_daily": BRONZE,
    "raw_overview": BRONZE,
    "staged_bars": STAGED_BARS,
    "ingestion_log": INGESTION_LOG,
    "health_probes": HEALTH_PROBES,
    "request_fetchers": REQUEST_FETCHERS,
}
