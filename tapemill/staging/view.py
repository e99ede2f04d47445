"""Spark SQL definition of the typed one-minute bars, since catalogs only store views as SQL text."""

from tapemill import feeds
from tapemill.functions.documents import (
    MAYBE_LONG_NUMBER,
    QUOTED_NUMBER,
    UP_TO_LONG_NUMBER,
)
from tapemill.functions.numbers import DECIMAL_TEXT, PRICE_TYPE, EPSILON
from tapemill.functions.times import BAR_TIME_TEXT


def build_staged_bars_query(bronze_table: str) -> str:
    """Build the SQL equivalent of ``stage_bars`` for a table's documents with a non-null symbol."""
    series_key = feeds.intraday_series_key(feeds.DEFAULT_INTERVAL)
    fields_ddl = ", ".join(f"`{key}`: string" for key in feeds.BAR_KEYS.values())
    pair_type = f"array<struct<`{series_key}`: map<string, struct<{fields_ddl}>>, _seal: string>>"
    price_exprs = [
        f"{_build_numeric_cast_sql(key, PRICE_TYPE)} AS {name}"
        for name, key in feeds.BAR_PRICE_KEYS.items()
    ]
    volume_expr = _build_numeric_cast_sql(feeds.BAR_KEYS["volume"], "decimal(19,0)")
    # Each explode(array(...)) aliases an expression so that it is evaluated only once per row.
    return f"""
        SELECT id AS raw_id, symbol, ts, {", ".join(price_exprs)},
            try_cast({volume_expr} AS bigint) AS volume, ingested_at
        FROM {bronze_table}
        LATERAL VIEW explode(array(string(xxhash64(raw_data)))) AS seal
        LATERAL VIEW explode(array(concat(
            '[',
            IF(raw_data RLIKE r'{MAYBE_LONG_NUMBER}',
                regexp_replace(raw_data, r'{UP_TO_LONG_NUMBER}', '{QUOTED_NUMBER}'), raw_data),
            ',{{"_seal":"', seal, '"}}]'
        ))) AS sealed
        LATERAL VIEW explode(array(from_json(
            sealed, '{pair_type}',
            map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')
        ))) AS regular
        LATERAL VIEW explode(array(IF(
            get(regular, 1)._seal = seal AND get(regular, 0).`{series_key}` IS NOT NULL,
            regular, try_cast(try_parse_json(sealed) AS {pair_type})
        ))) AS pair
        LATERAL VIEW explode(IF(get(pair, 1)._seal = seal, get(pair, 0).`{series_key}`, NULL))
            AS entry_key, entry
        LATERAL VIEW explode(array(
            IF(entry_key RLIKE r'{BAR_TIME_TEXT}', try_cast(entry_key AS timestamp_ntz), NULL)
        )) AS ts
        WHERE symbol IS NOT NULL AND ts IS NOT NULL
    """


def _build_numeric_cast_sql(key: str, target_type: str) -> str:
    field_expr = f"entry.`{key}`"
    castable_expr = (
        f"IF(abs(try_cast({field_expr} AS double)) < {EPSILON}, '0', {field_expr})"
    )
    return f"try_cast(IF({field_expr} RLIKE r'{DECIMAL_TEXT}', {castable_expr}, NULL) AS {target_type})"
