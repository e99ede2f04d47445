"""Streams that keep bars, their daily summary and daily crypto rows current."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapemill import schemas
from tapemill.marts.bars import BAR_KEY
from tapemill.operators.ranking import latest_per_key
from tapemill.plans.incremental import merge_bars, refresh_merged_days, upsert_coin_days
from tapemill.sources import layout
from tapemill.sources.landing import LandingZone
from tapemill.sources.scratch import checkpointed
from tapemill.sources.warehouse import Warehouse
from tapemill.staging.intraday import stage_bars
from tapemill.streaming.runner import start_batch_stream

DEDUP_HORIZON = timedelta(days=7)

_BATCH_KEY = "batch"
_CLOCK_KEY = "clock_micros"


def start_distinct_bars(
    documents: LandingZone,
    warehouse: Warehouse,
    every: str | None = None,
    horizon: timedelta | None = DEDUP_HORIZON,
) -> StreamingQuery:
    """Start a stream that appends each bar on first arrival and drops later duplicates.

    Within a batch, the latest version is kept and the rest are dropped before the shuffle. A bar
    expires from the deduplication state once its ingestion time is more than ``horizon`` behind
    the latest from earlier batches, so ``horizon`` should cover how long the provider resends a
    bar; ``None`` disables expiry. Documents are never dropped for being late.
    """
    batch_handler = partial(append_new_bars, horizon=horizon)
    source = (documents, schemas.BRONZE)
    return start_batch_stream(
        [source], warehouse, "distinct_bars", every, batch_handler, numbered=True
    )


def append_new_bars(
    warehouse: Warehouse,
    documents: DataFrame,
    batch: int,
    horizon: timedelta | None = DEDUP_HORIZON,
) -> None:
    """Append bars not seen within ``horizon``, committing the batch ID with them for idempotency."""
    bars_table = warehouse.table(layout.DISTINCT_BARS)
    if bars_table.version.progress.get(_BATCH_KEY) == batch:
        return
    incoming_bars = checkpointed(latest_per_key(stage_bars(documents), BAR_KEY))
    clock_micros = F.lit(bars_table.version.progress.get(_CLOCK_KEY)).cast("long")
    agg_exprs = F.collect_set(bars_table.period), F.greatest(
        F.max(F.unix_micros("ingested_at")), clock_micros
    )
    periods, new_clock_micros = incoming_bars.agg(*agg_exprs).first()
    existing_bars = bars_table.read(periods)
    if horizon is not None:
        cutoff = F.timestamp_micros(clock_micros - horizon // timedelta(microseconds=1))
        existing_bars = existing_bars.filter(F.col("ingested_at") >= cutoff)
    bars_table.append(
        incoming_bars.join(existing_bars, BAR_KEY, "left_anti"),
        {_BATCH_KEY: batch, _CLOCK_KEY: new_clock_micros},
    )


def read_distinct_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bars committed by ``start_distinct_bars``."""
    return warehouse.table(layout.DISTINCT_BARS).read()


def start_summary(
    copies: LandingZone, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep the bar table and its daily summary current as staged bars land."""
    return start_batch_stream(
        [(copies, schemas.STAGED_BARS)], warehouse, "summary", every, apply_bars
    )


def apply_bars(warehouse: Warehouse, copies: DataFrame) -> None:
    """Merge a batch into the bar table, and upsert the summary of the symbol-days that changed."""
    merge_bars(warehouse.table(layout.BARS), copies)
    refresh_merged_days(warehouse)


def start_crypto(
    documents: LandingZone, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts one row per coin and day as crypto documents arrive."""
    source = (documents, schemas.BRONZE)
    return start_batch_stream([source], warehouse, "crypto", every, upsert_coin_days)
