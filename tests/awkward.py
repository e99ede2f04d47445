"""A small edge-case dataset covering ties, boundaries, nulls, hot keys and malformed JSON.

All data is synthetic, including the access keys and the corrupted documents.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from random import Random

from tapemill import feeds
from tests.rows import (
    THROTTLE_BODY,
    at,
    bar,
    document,
    entry,
    make_probe,
    make_request,
    make_response,
    result,
    series,
)

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
SYMBOLS = [
    "AAA",
    "aaa",
    " AAA",
    "",
    "ÉCU",
    "a|b,c",
    "TENLETTERS",
    "ELEVENCHARS",
    "Ａ",
    "𝔸",
]
TRADED_SYMBOLS = [*SYMBOLS, "TWIN1", "TWIN2", "FLAT", "LATE", "SPLIT"]
DATA_TYPES = [*feeds.DATA_TYPES, "intraday", "intraday", "Intraday", "all", ""]
INVALID_JSON_TEXTS = [
    "",
    "{",
    "<h1>Down</h1>",
    '{"a": 1} oops',
    '{"a": 1},"b": 2',
    "[1]]",
    "{'a': 1}",
]
EDGE_CASE_DOCUMENTS = [
    "{}",
    "null",
    "17",
    '"Note"',
    '[{"Note": 1}]',
    ' {"a": {"Note": 1}, "note": true}\n',
    '{"Error Message": "no such symbol", "_seal": [1]}',
    '{"Time Series (1min)": null, "Symbol": 5, "Meta Data": "none"}',
    '{"Time Series (1min)": {}, "Time Series (Digital Currency Daily)": [1], "Symbol": null}',
    '{"Time Series (1min)": "{\\"2026-03-16 10:00:00\\": {}}", "Meta Data": {"2. Symbol": 1}}',
    '{"Time Series (2min)": {"2026-03-16 10:00:00": {"1. open": [], "x": false}}}',
]
EDGE_CASE_NUMBERS = [
    *[
        "None",
        "-",
        "NaN",
        "Infinity",
        "",
        "1,204.50",
        "1.2B",
        "1.5f",
        "\t7",
        "١٢",
        "1.2.3",
    ],
    *[
        " 12.5 ",
        "+3",
        "-2.5",
        ".5",
        "5.",
        "10.00005",
        "1.25E+1",
        "0",
        "1e-400",
        "1e400",
    ],
    *[
        "99999999999999.99995",
        "9223372036854775808",
        12.5,
        7,
        None,
        True,
        {"amount": 1},
        [1],
    ],
]
MALFORMED_ENTRIES = [None, "halted", "", 5, [], {}, '{"4. close": "1"}']
INVALID_TIMESTAMPS = [
    "latest",
    "",
    "2026-02-30 10:00:00",
    "2026-03-16 24:00:00",
    "2026-3-16 9:30:00",
]
ERROR_MESSAGES = [
    None,
    "",
    "GET /q?apikey=made-up-1&symbol=X failed",
    "line one\n'apikey=made-up-2' and APIKEY=kept, apikey=\tthen apikey=made up",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    requests = _generate_requests(rng)
    return {
        "ingest_requests": requests,
        "provider_responses": _with_duplicates(rng, _generate_responses(rng, requests)),
        "raw_intraday": _generate_bronze_rows(rng, _generate_intraday_json, 70),
        "raw_crypto_daily": _generate_bronze_rows(rng, _generate_crypto_json, 50),
        "raw_overview": _generate_bronze_rows(rng, _generate_overview_json, 260),
        "staged_bars": _with_duplicates(rng, _generate_bars(rng)),
        "ingestion_log": _with_duplicates(rng, _generate_log_rows(rng)),
        "health_probes": _generate_probes(rng),
        "request_fetchers": [
            {
                "request_id": request_id,
                "fetcher_id": rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            }
            for request_id in range(120)
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _corrupt_fields(rng: Random, fields: dict, rate: float) -> dict:
    retained_fields = {
        key: value for key, value in fields.items() if rng.random() > rate / 4
    }
    return {
        key: rng.choice(EDGE_CASE_NUMBERS) if rng.random() < rate else v
        for key, v in retained_fields.items()
    }


def _generate_intraday_json(rng: Random) -> str:
    payload = {"Meta Data": {"2. Symbol": rng.choice(SYMBOLS[:2])}}
    for interval in rng.choice(
        [["1min"], ["1min"], ["1min", "5min"], ["15min", "30min", "60min"]]
    ):
        # The first start time falls in the America/New_York daylight saving gap.
        start = rng.choice([datetime(2026, 3, 8, 2, 50), datetime(2026, 3, 16, 23, 50)])
        timestamps = [
            start + timedelta(seconds=30 * step) for step in rng.sample(range(50), 14)
        ]
        entries = {
            str(ts): _corrupt_fields(
                rng, entry(str(rng.randint(9, 11)), str(rng.randint(0, 3))), 0.1
            )
            for ts in [*timestamps, rng.choice(INVALID_TIMESTAMPS)]
        }
        if rng.random() < 0.4:
            entries[str(rng.choice(timestamps))] = rng.choice(MALFORMED_ENTRIES)
        payload |= series(entries, interval)
    return json.dumps(payload, indent=rng.choice([None, 1]))


def _generate_crypto_json(rng: Random) -> str:
    days = [
        str(date(2025, 12, 25) + timedelta(days=day))
        for day in rng.sample(range(14), 9)
    ]
    values = ["0", "1", "2", "2", "3.5", "4", "4"]
    entries = {
        day: _corrupt_fields(
            rng, {key: rng.choice(values) for key in feeds.CRYPTO_KEYS.values()}, 0.04
        )
        for day in [*days, rng.choice(["latest", "2026-02-30", "2026-01-01 00:00:00"])]
    }
    if rng.random() < 0.3:
        entries[rng.choice(days)] = rng.choice(MALFORMED_ENTRIES)
    metadata = {"2. Digital Currency Code": rng.choice(SYMBOLS[:2])}
    return json.dumps({feeds.CRYPTO_SERIES_KEY: entries, "Meta Data": metadata})


def _generate_overview_json(rng: Random) -> str:
    text_fields = {
        "Symbol": rng.choice(TRADED_SYMBOLS),
        "Name": rng.choice(['Café "A"'] * 8 + [None, 5]),
        "Sector": rng.choice(["Tech"] * 6 + ["tech", "", None]),
        "Industry": rng.choice(["Chips"] * 8 + ["", None]),
    }
    numeric_fields = {
        "MarketCapitalization": rng.choice(["0", "1e9", "2500000000"]),
        "PERatio": rng.choice(["10", "10.0", "12.5", "30", "-1"]),
        "EPS": rng.choice(["1.5", "1.50", "1.5", "1.5", "0", "-0"]),
        "52WeekHigh": rng.choice(["100", "104", "90"]),
        "52WeekLow": rng.choice(["100", "96"]),
    }
    return json.dumps(
        text_fields | _corrupt_fields(rng, numeric_fields, 0.08),
        ensure_ascii=rng.random() < 0.5,
    )


def _generate_bronze_rows(rng: Random, generate_json, count: int) -> list[dict]:
    rows = []
    for text in [
        *[generate_json(rng) for _ in range(count)],
        *EDGE_CASE_DOCUMENTS,
        *INVALID_JSON_TEXTS,
    ]:
        days = rng.choice([0, 0, -1, -rng.randrange(50)])
        micros = rng.choice([0, 0, -1, 120000])
        ingested_at = datetime(2026, 3, 13, tzinfo=UTC) + timedelta(
            days, microseconds=micros
        )
        row = document(
            0, text, symbol=rng.choice(SYMBOLS + ["AAA"] * 8), ingested_at=ingested_at
        )
        rows += [row] * rng.choice([1, 1, 2])
    rows.append(document(0, generate_json(rng) + " and more"))
    return [row | {"id": index - 5} for index, row in enumerate(rows)]


def _generate_bars(rng: Random) -> list[dict]:
    days = [datetime(2026, 1, 26) + timedelta(days=day) for day in range(50)]
    days = [day for day in days if day.weekday() < 5 or day == datetime(2026, 3, 8)]
    minutes = [
        0,
        170,
        569,
        570,
        574.5,
        575,
        576,
        629,
        630,
        700,
        899,
        900,
        959,
        960,
        1430,
        1439.99,
    ]
    prices, rows = dict.fromkeys(TRADED_SYMBOLS, 100.0), []
    for day_index, day in enumerate(days):
        market_return = rng.gauss(0, 0.02)
        for symbol_index, symbol in enumerate(TRADED_SYMBOLS):
            idiosyncratic_return = (
                0 if symbol.startswith("TWIN") else rng.gauss(0, 0.003 * symbol_index)
            )
            prices[symbol] *= (
                1
                if symbol == "FLAT"
                else math.exp(market_return + idiosyncratic_return)
            )
            prices[symbol] /= 3 if (symbol, day_index) == ("SPLIT", 20) else 1
            if (symbol == "LATE" and day_index < 25) or (
                symbol in SYMBOLS and rng.random() < 0.1
            ):
                continue
            for minute in rng.sample(minutes, rng.randint(3, 13)):
                ts = day + timedelta(minutes=minute)
                rows += _generate_bar_copies(
                    rng, symbol, ts, prices[symbol], rng.choice([1, 1, 2, 3])
                )
    hot_key_ts = days[3] + timedelta(minutes=1439.999)
    rows += _generate_bar_copies(rng, "AAA", hot_key_ts, 100, len(rows) // 2)
    rows.append(bar(hot_key_ts, None, ingested_at=at(0)))
    rng.shuffle(rows)
    return [row | {"raw_id": 1000 + index} for index, row in enumerate(rows)]


def _generate_bar_copies(
    rng: Random, symbol: str, ts: datetime, close: float, count: int
) -> list[dict]:
    anomalies = [
        {"close_price": None},
        {"close_price": 0},
        {"close_price": -1},
        {"open_price": None, "volume": None},
        {"high_price": 1},
        {"volume": -40},
        {"volume": 0},
        *(
            [{"close_price": close * 1.1}, {"close_price": close * 10}]
            if ts.hour == 9
            else []
        ),
    ]
    copies = []
    volume = rng.choice([1, 40, 40, 5_000_000_000])
    for _ in range(count):
        delay = timedelta(hours=rng.choice([0, 0, 1, 24, 24 * 9]))
        values = {
            "symbol": symbol,
            "volume": volume,
            "ingested_at": ts.replace(tzinfo=UTC) + delay,
        }
        anomaly = rng.choice(anomalies) if rng.random() < 0.15 else {}
        copies.append(bar(ts, close, **values | anomaly))
    return copies


def _generate_requests(rng: Random) -> list[dict]:
    return [
        make_request(
            request_id,
            rng.choice(
                [
                    None,
                    [],
                    ["AAA", None],
                    *[rng.choices(SYMBOLS, k=k) for k in [1, 2] * 6],
                ]
            ),
            run_id=rng.choice([None, *range(10)]),
            data_type=rng.choice([None, *feeds.DATA_TYPES, *DATA_TYPES]),
            bar_interval=rng.choice([None] * 6 + ["1min", "60min", "2min", ""]),
            submitted_at=at(rng.choice([0, 0, 11, 43_190])),
        )
        for request_id in range(-3, 110)
    ]


def _generate_responses(rng: Random, requests: list[dict]) -> list[dict]:
    rows = []
    for request in [*requests, make_request(999, ["AAA"])]:
        for pos, symbol in enumerate([*(request["symbols"] or []), "EXTRA"]):
            for attempt in rng.sample(range(6), rng.randint(0, 5)):
                requested_at = request["submitted_at"] + timedelta(
                    seconds=rng.choice([-2, 0, 3, 5, 9, 119])
                )
                edge_cases = [
                    None,
                    THROTTLE_BODY,
                    '{"N\\u006fte": null}',
                    *EDGE_CASE_DOCUMENTS,
                    *INVALID_JSON_TEXTS,
                ]
                overrides = {
                    "pos": pos,
                    "symbol": "AAA" if symbol is None else symbol,
                    "data_type": request["data_type"] or "forex",
                    "bar_interval": rng.choice([None, "1min", "5min"]),
                    "market": rng.choice([None, "USD", "usd"]),
                    "http_status": rng.choice([200] * 8 + [299, 199, 300, 500, None]),
                    "error_text": rng.choice(ERROR_MESSAGES),
                    "requested_at": requested_at,
                    "finished_at": requested_at
                    + timedelta(seconds=rng.choice([0, 1, 1, 1.000001])),
                }
                body = (
                    rng.choice(edge_cases)
                    if rng.random() < 0.4
                    else _generate_intraday_json(rng)
                )
                rows.append(
                    make_response(request["request_id"], attempt, body, **overrides)
                )
    return rows


def _generate_log_rows(rng: Random) -> list[dict]:
    as_of, rows = 8 * 3600, []
    for index in range(700):
        days = rng.choice([0, 0, 0, 1, 5, 12])
        minutes = 5 * rng.randint(-2, 26)
        end_seconds = (
            as_of - 86_400 * days - 60 * minutes + rng.choice([0, 0, 0, 1e-6, -1e-6])
        )
        success = rng.random() < 0.6
        overrides = {
            "pos": index % 3,
            "symbol": rng.choice(SYMBOLS + ["AAA"] * 8),
            "data_type": rng.choice(DATA_TYPES),
            "records_loaded": int(success and rng.random() < 0.8),
            "error_text": None if success else rng.choice(ERROR_MESSAGES),
            "requested_at": rng.choice(
                [None, *[at(end_seconds - s) for s in (-1, 0, 0.25, 2, 40, 400)]]
            ),
        }
        rows.append(result(index // 3, end_seconds, success, **overrides))
    return rows


def _generate_probes(rng: Random) -> list[dict]:
    return [
        make_probe(
            probe_id,
            8 * 3600 - 150 * rng.randint(0, 50),
            run_id=rng.choice([None, *range(8)]),
            http_status=rng.choice([200, 200, 204, 500, None]),
            warehouse_connected=rng.random() < 0.5,
        )
        for probe_id in range(70)
    ]
