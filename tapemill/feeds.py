"""Provider API definitions: feeds, JSON document keys, request parameters and limits."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A provider data type with its API function and target bronze table."""

    data_type: str
    provider_function: str
    bronze_table: str


INTRADAY = Feed("intraday", "TIME_SERIES_INTRADAY", "raw_intraday")
CRYPTO = Feed("crypto", "DIGITAL_CURRENCY_DAILY", "raw_crypto_daily")
OVERVIEW = Feed("overview", "OVERVIEW", "raw_overview")
FEEDS = (INTRADAY, CRYPTO, OVERVIEW)
DATA_TYPES = tuple(feed.data_type for feed in FEEDS)

# Supported bar intervals and default API call parameters.
INTERVAL_MINUTES = {"1min": 1, "5min": 5, "15min": 15, "30min": 30, "60min": 60}
DEFAULT_INTERVAL = "1min"
LONGER_INTERVALS = tuple(name for name in INTERVAL_MINUTES if name != DEFAULT_INTERVAL)
DEFAULT_MARKET = "USD"
MARKETS = (DEFAULT_MARKET, "EUR")
OUTPUT_SIZE = "compact"

# Limits on fetching and loading.
MAX_ATTEMPTS = 4
INITIAL_BACKOFF_SECONDS = 2
CALLS_PER_MINUTE = 5
MAX_TASK_TRIES = 3
TASK_TIMEOUT_SECONDS = 120
MAX_SYMBOL_LENGTH = 10

# Top-level keys of the provider's documents.
THROTTLE_KEY = "Note"
METADATA_KEY = "Meta Data"
SERIES_KEY_PREFIX = "Time Series"
CRYPTO_SERIES_KEY = "Time Series (Digital Currency Daily)"

# Symbol key for each document type. The first two are nested in the metadata object.
INTRADAY_SYMBOL_KEY = "2. Symbol"
CRYPTO_SYMBOL_KEY = "2. Digital Currency Code"
OVERVIEW_SYMBOL_KEY = "Symbol"

# Mappings from typed column names to source JSON keys.
BAR_PRICE_KEYS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
}
BAR_KEYS = {**BAR_PRICE_KEYS, "volume": "5. volume"}
CRYPTO_KEYS = {
    "open_usd": "1a. open (USD)",
    "high_usd": "2a. high (USD)",
    "low_usd": "3a. low (USD)",
    "close_usd": "4a. close (USD)",
    "volume": "5. volume",
    "market_cap_usd": "6. market cap (USD)",
}
CRYPTO_QUOTE_KEYS = {
    "open_price": "1a. open ({market})",
    "high_price": "2a. high ({market})",
    "low_price": "3a. low ({market})",
    "close_price": "4a. close ({market})",
    "volume": CRYPTO_KEYS["volume"],
    "market_cap_usd": CRYPTO_KEYS["market_cap_usd"],
}
OVERVIEW_TEXT_KEYS = {
    "name": "Name",
    "exchange": "Exchange",
    "sector": "Sector",
    "industry": "Industry",
}
OVERVIEW_NUMBER_KEYS = {
    "market_cap": "MarketCapitalization",
    "pe_ratio": "PERatio",
    "eps": "EPS",
    "dividend_yield": "DividendYield",
    "fifty_two_week_high": "52WeekHigh",
    "fifty_two_week_low": "52WeekLow",
}


def intraday_series_key(interval: str) -> str:
    """Return the top-level key that holds an intraday document's bars."""
    return f"{SERIES_KEY_PREFIX} ({interval})"
