"""Test row builders. Each supplies defaults so that tests only specify the relevant values."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapemill import feeds, schemas
from tapemill.sources.landing import LandingZone

START = datetime(2026, 3, 17, 12, tzinfo=UTC)
MARKET_OPEN = datetime(2026, 3, 16, 9, 30)
THROTTLE_BODY = '{"Note": "slow down"}'

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def market_time(minutes: float, days: int = 0) -> datetime:
    """Return the timezone-naive timestamp ``minutes`` and ``days`` after ``MARKET_OPEN``."""
    return MARKET_OPEN + timedelta(days=days, minutes=minutes)


def price(value) -> Decimal | None:
    """Convert a number or numeric string to a Decimal with scale 4, preserving None."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def bar(ts, close=10, volume=100, **overrides) -> dict:
    """Build a staged bar whose OHLC prices all default to ``close``."""
    prices = {name: price(overrides.pop(name, close)) for name in feeds.BAR_PRICE_KEYS}
    row = {
        "raw_id": 1,
        "symbol": "AAA",
        "ts": ts,
        "volume": volume,
        "ingested_at": START,
    }
    return row | prices | overrides


def entry(close="10", volume="100") -> dict:
    """Build one entry of an intraday time series."""
    return dict.fromkeys(feeds.BAR_PRICE_KEYS.values(), close) | {"5. volume": volume}


def series(entries, interval="1min") -> dict:
    """Build an intraday time series payload."""
    return {feeds.intraday_series_key(interval): entries}


def document(raw_id, content, **overrides) -> dict:
    """Build a bronze row, serializing ``content`` to JSON unless it is already a string."""
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "id": raw_id,
        "symbol": "AAA",
        "raw_data": text,
        "ingested_at": START,
    } | overrides


def make_request(request_id, symbols, **overrides) -> dict:
    """Build a request for intraday bars."""
    row = {"request_id": request_id, "symbols": symbols, "data_type": "intraday"}
    return row | {"submitted_at": START} | overrides


def make_response(request_id, attempt=1, body="{}", **overrides) -> dict:
    """Build a 200 response for a one-second call made ``10 * attempt`` seconds after ``START``."""
    row = {"request_id": request_id, "pos": 0, "attempt": attempt, "symbol": "AAA"}
    timestamps = {"requested_at": at(10 * attempt), "finished_at": at(10 * attempt + 1)}
    return (
        row
        | {"data_type": "intraday", "http_status": 200, "body": body}
        | timestamps
        | overrides
    )


def result(request_id, end_seconds, success=True, **overrides) -> dict:
    """Build a log row for a one-second call that ended ``end_seconds`` after ``START``."""
    row = {"request_id": request_id, "pos": 0, "symbol": "AAA", "data_type": "intraday"}
    timestamps = {"requested_at": at(end_seconds - 1), "ingested_at": at(end_seconds)}
    return (
        row
        | {"success": success, "records_loaded": int(success)}
        | timestamps
        | overrides
    )


def make_probe(probe_id, seconds=0, **overrides) -> dict:
    """Build a health probe row that reports both the provider and the warehouse as up."""
    row = {"probe_id": probe_id, "probed_at": at(seconds), "http_status": 200}
    return row | {"warehouse_connected": True} | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from ``rows`` using the schema of the input table ``name``."""
    fields = [
        field.split() for field in " ".join(schemas.BY_TABLE[name].split()).split(", ")
    ]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.BY_TABLE[name])


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for name in schemas.BY_TABLE:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_files(folder: Path, **tables: list[dict]) -> list[LandingZone]:
    """Add a Parquet file to each non-empty table's landing zone and return all the zones."""
    for name, rows in tables.items():
        (folder / name).mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(name, rows), folder / name / f"{uuid4().hex}.parquet"
            )
    return [LandingZone(str(folder / name)) for name in tables]
