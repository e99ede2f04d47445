"""Write results to the ingestion log and their documents to bronze, exactly once.

Documents are written first, so the log never references one that is missing from bronze. The log
then commits a watermark: the id up to which it covers bronze. If bronze is ahead of that watermark,
a run stopped between the two writes, and only then is bronze scanned for already stored documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.ingest.attempts import ATTEMPT_KEYS, CALL_KEYS, precedence
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import first_per_key
from tapemill.plans import bronze
from tapemill.sources import layout
from tapemill.sources.dataset import union_with_table_name
from tapemill.sources.scratch import checkpointed
from tapemill.sources.tables import Table
from tapemill.sources.warehouse import Warehouse

_COVERED_ID = "covered_id"


def record_results(
    warehouse: Warehouse,
    results: DataFrame,
    responses: DataFrame,
    append_only: bool = True,
) -> None:
    """Store the results that are new or supersede their call's logged result, and their documents.

    With ``append_only``, a successful call is final. Otherwise an earlier successful attempt that
    arrives late replaces the call's document.
    """
    log = warehouse.table(layout.INGESTION_LOG)
    changes = checkpointed(results)
    update_count = 0
    if log.periods:
        changes = checkpointed(_filter_superseding_results(changes, log, append_only))
        agg_exprs = F.count("*"), F.count("logged"), F.collect_set("logged.table_name")
        change_count, update_count, table_names = changes.agg(*agg_exprs).first()
        if not change_count:
            return
        for name in table_names:
            superseded = changes.select(*CALL_KEYS, "logged.*").filter(
                F.col("table_name") == name
            )
            warehouse.table(layout.DOCUMENT_TABLES[name]).withdraw(superseded)

    covers_bronze = _store_documents(warehouse, log, changes, responses)
    warehouse.republish(*layout.BRONZE.values())
    write_log = log.upsert if update_count else log.append
    write_log(
        changes,
        {_COVERED_ID: bronze.last_loaded_id(warehouse)} if covers_bronze else None,
    )


def retract_results(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the log rows and documents recorded for requests that should not have run."""
    log = warehouse.table(layout.INGESTION_LOG)
    if not log.periods:
        return
    logged = checkpointed(log.matching(requests, ["request_id"]))
    count, table_names = logged.agg(
        F.count("*"), F.collect_set(bronze.target_table_name())
    ).first()
    for name in table_names:
        warehouse.table(layout.DOCUMENT_TABLES[name]).withdraw(logged)
    if count:
        warehouse.republish(*layout.BRONZE.values())
        log.withdraw(logged)


def union_pending_responses(
    warehouse: Warehouse, responses: DataFrame, calls: DataFrame
) -> DataFrame:
    """Union newly landed responses with pending ones that arrived before ``calls`` were due."""
    return responses.unionByName(
        warehouse.table(layout.PENDING_RESPONSES).matching(calls, CALL_KEYS)
    )


def store_pending_responses(
    warehouse: Warehouse, responses: DataFrame, due_calls: DataFrame
) -> None:
    """Store responses with no match in ``due_calls`` as pending, since each file is read only once."""
    unmatched = join_lookup(
        responses.dropna(subset=ATTEMPT_KEYS),
        due_calls.select(CALL_KEYS),
        CALL_KEYS,
        "left_anti",
    )
    warehouse.table(layout.PENDING_RESPONSES).append_new(
        first_per_key(unmatched, ATTEMPT_KEYS, ["attempt"])
    )


def _filter_superseding_results(
    results: DataFrame, log: Table, append_only: bool
) -> DataFrame:
    """Return the results that are new or supersede a log entry, with that entry in ``logged``."""
    rank = precedence(F.col("success"), F.col("attempt"))
    table_name = bronze.target_table_name().alias("table_name")
    log_entry = F.struct(rank.alias("rank"), "attempt", "ingested_at", table_name)
    logged = log.candidates(results).select(*CALL_KEYS, log_entry.alias("logged"))
    takes_precedence = F.col("logged").isNull() | (rank < F.col("logged.rank"))
    changes = results.join(logged, CALL_KEYS, "left").filter(takes_precedence)
    return changes.filter("logged.table_name IS NULL") if append_only else changes


def _store_documents(
    warehouse: Warehouse, log: Table, changes: DataFrame, responses: DataFrame
) -> bool:
    """Append the missing documents, and return whether the log will then cover all of bronze."""
    covered_id = log.version.progress.get(_COVERED_ID, 0)
    if covered_id == bronze.last_loaded_id(warehouse):
        bronze.append_documents(warehouse, changes, responses)
        return True
    tables = {
        name: warehouse.table(spec).read()
        for name, spec in layout.DOCUMENT_TABLES.items()
    }
    above_watermark = (
        union_with_table_name(tables)
        .filter(F.col("id") > covered_id)
        .select(ATTEMPT_KEYS)
        .dropna()
    )
    unlogged = checkpointed(
        above_watermark.join(log.candidates(above_watermark), ATTEMPT_KEYS, "left_anti")
    )
    bronze.append_documents(
        warehouse, changes.join(unlogged, CALL_KEYS, "left_anti"), responses
    )
    return unlogged.join(changes, CALL_KEYS, "left_anti").isEmpty()
