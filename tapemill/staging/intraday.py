"""Parse intraday documents into typed bars."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill import feeds
from tapemill.functions.columns import any_of, evaluate_once
from tapemill.functions.documents import parse_all_series
from tapemill.functions.numbers import is_numeric, to_price, to_volume
from tapemill.functions.times import parse_bar_time
from tapemill.operators.constraints import require_no_violations
from tapemill.staging.series import explode_series


def extract_bar_entries(
    documents: DataFrame,
    interval: str = feeds.DEFAULT_INTERVAL,
    with_fields: bool = True,
) -> DataFrame:
    """Extract every entry of one interval's series. ``ts`` is null if the key is not a valid time."""
    field_keys = feeds.BAR_KEYS.values() if with_fields else ()
    return _with_timestamp(
        explode_series(documents, feeds.intraday_series_key(interval), field_keys)
    )


def stage_bars(
    documents: DataFrame, interval: str = feeds.DEFAULT_INTERVAL, strict: bool = False
) -> DataFrame:
    """Return one row per document and bar for an interval, keeping duplicates across fetches.

    Entries with invalid timestamps are dropped and unparseable values become null;
    ``find_parse_errors`` reports both. With ``strict``, either raises ``DataQualityError`` instead.
    """
    if strict:
        require_no_violations(
            find_parse_errors(documents, interval), "intraday entries are faulty"
        )
    return _select_typed_bars(extract_bar_entries(documents, interval))


def stage_intervals(
    documents: DataFrame, intervals: Iterable[str] = tuple(feeds.INTERVAL_MINUTES)
) -> DataFrame:
    """Parse the bars of several intervals in a single pass, labelled by ``bar_interval``."""
    interval_names = list(intervals)
    series_keys = [feeds.intraday_series_key(name) for name in interval_names]
    series = parse_all_series(F.col("raw_data"), series_keys, feeds.BAR_KEYS.values())
    series_by_interval = F.explode(F.map_from_arrays(F.lit(interval_names), series))
    entries = (
        documents.withColumnRenamed("id", "raw_id")
        .select("*", series_by_interval.alias("bar_interval", "series"))
        .select("*", F.explode("series").alias("entry_key", "fields"))
    )
    return _select_typed_bars(_with_timestamp(entries), "bar_interval")


def find_parse_errors(
    documents: DataFrame, interval: str = feeds.DEFAULT_INTERVAL
) -> DataFrame:
    """Return one row per unparseable key or value, with its ``reason`` and ``offending_text``.

    Missing and null fields are not parse errors.
    """
    return explode_parse_errors(validate_entries(documents, interval))


def validate_entries(
    documents: DataFrame, interval: str = feeds.DEFAULT_INTERVAL
) -> DataFrame:
    """Return each entry's typed values and parse errors (``faults``), for jobs that need both."""
    value_columns = _build_value_columns()
    checks = [
        _build_parse_error("ts", F.col("entry_key"), F.col("ts"), F.lit("bad_time"))
    ]
    for name, key in feeds.BAR_KEYS.items():
        raw_value = F.col("fields")[key]
        reason = F.when(is_numeric(raw_value), "too_large").otherwise("not_numeric")
        checks.append(_build_parse_error(key, raw_value, F.col(name), reason))
    parse_errors = F.when(
        any_of(map(F.isnull, ["ts", *value_columns])), F.array(*checks)
    ).alias("faults")
    typed_entries = extract_bar_entries(documents, interval).withColumns(value_columns)
    return typed_entries.select(
        "raw_id",
        "symbol",
        "ts",
        *value_columns,
        "ingested_at",
        "entry_key",
        parse_errors
    )


def explode_parse_errors(entries: DataFrame) -> DataFrame:
    """Explode the output of ``validate_entries`` into one row per parse error."""
    parse_errors = entries.select("raw_id", "symbol", "entry_key", F.inline("faults"))
    return parse_errors.filter("reason IS NOT NULL")


def _build_parse_error(
    field_name: str, raw_value: Column, parsed_value: Column, reason: Column
) -> Column:
    """Return an error struct if a non-null raw value failed to parse, otherwise null."""
    parse_error = F.struct(
        F.lit(field_name).alias("field_name"),
        reason.alias("reason"),
        raw_value.alias("offending_text"),
    )
    return F.when(raw_value.isNotNull() & parsed_value.isNull(), parse_error)


def _with_timestamp(entries: DataFrame) -> DataFrame:
    return entries.withColumn("ts", evaluate_once(parse_bar_time(F.col("entry_key"))))


def _build_value_columns() -> dict[str, Column]:
    fields = F.col("fields")
    price_columns = {
        name: to_price(fields[key]) for name, key in feeds.BAR_PRICE_KEYS.items()
    }
    return {**price_columns, "volume": to_volume(fields[feeds.BAR_KEYS["volume"]])}


def _select_typed_bars(entries: DataFrame, *label_columns: str) -> DataFrame:
    value_columns = [
        column.alias(name) for name, column in _build_value_columns().items()
    ]
    return entries.filter("ts IS NOT NULL").select(
        "raw_id", *label_columns, "symbol", "ts", *value_columns, "ingested_at"
    )
