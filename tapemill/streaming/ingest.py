"""Streaming ingestion of responses. A call's attempts may arrive in different batches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill import schemas
from tapemill.ingest.results import build_results_from_responses
from tapemill.plans.models import update_models
from tapemill.plans.recording import record_results
from tapemill.sources.landing import LandingZone
from tapemill.sources.warehouse import Warehouse
from tapemill.streaming.runner import start_batch_stream


def start_ingest(
    responses: LandingZone,
    warehouse: Warehouse,
    every: str | None = None,
    with_models: bool = False,
) -> StreamingQuery:
    """Start a stream that updates the bronze tables and the ingestion log.

    ``with_models`` also propagates each batch to the typed tables. These retain the latest values
    from any stored document, even if an earlier attempt subsequently replaces that document.
    """

    def batch_handler(warehouse: Warehouse, batch: DataFrame) -> None:
        apply_responses(warehouse, batch)
        if with_models:
            update_models(warehouse)

    source = (responses, schemas.PROVIDER_RESPONSES)
    return start_batch_stream([source], warehouse, "ingest", every, batch_handler)


def apply_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Log each call's best attempt so far, and keep only that attempt's document in bronze."""
    record_results(
        warehouse, build_results_from_responses(responses), responses, append_only=False
    )
