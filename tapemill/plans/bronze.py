"""Load raw documents into the bronze tables.

The tables share one id sequence, whose watermark is committed together with the rows. Within a
load, ids increase with ``(request_id, pos)``. A fetched document that cannot be stored in bronze,
because its symbol is too long or its type unknown, is quarantined in a table with the same schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.ingest.attempts import ATTEMPT_KEYS, CALL_KEYS
from tapemill.operators.constraints import require_key
from tapemill.operators.joins import join_lookup
from tapemill.operators.ranking import first_per_key, number_rows
from tapemill.sources.dataset import union_with_table_name
from tapemill.sources.layout import BRONZE, DOCUMENT_TABLES, REJECTED_DOCUMENTS
from tapemill.sources.tables import Progress, Table
from tapemill.sources.warehouse import Warehouse

_DOCUMENT_KEY = ["table_name", "id"]
_MAX_BROADCAST_CALLS = 500_000
_LAST_IMPORTED_ID = "last_imported_id"
_LAST_LOADED_ID = "last_loaded_id"
_STAGED_ID = "staged_id"
_STAGED_VERSION = "bronze_version"


def target_table_name() -> Column:
    """Return the target table name for a result's document, or null for a failed call."""
    return F.when(
        F.col("success"), F.coalesce("bronze_table", F.lit(REJECTED_DOCUMENTS.name))
    )


def last_loaded_id(warehouse: Warehouse) -> int:
    """Return the highest id assigned by a load, excluding imported ids."""
    return _max_watermark(warehouse, _LAST_LOADED_ID)


def read_stored_documents(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three bronze tables, with the source table in ``table_name``."""
    return union_with_table_name(
        {name: warehouse.table(spec).read() for name, spec in BRONZE.items()}
    )


def read_unstaged_documents(
    table: Table, progress: Progress
) -> tuple[DataFrame, Progress]:
    """Return the documents added since a consumer's watermarks, and the new watermarks to commit.

    Loaded documents that were only rewritten by compaction are filtered out by id.
    """
    is_new = F.col("request_id").isNull() | (F.col("id") > progress.get(_STAGED_ID, 0))
    version = table.version
    watermarks = {
        _STAGED_VERSION: version.number,
        _STAGED_ID: version.progress.get(_LAST_LOADED_ID, 0),
    }
    return table.read_since(progress.get(_STAGED_VERSION, 0)).filter(is_new), watermarks


def has_changed_since(table: Table, progress: Progress) -> bool:
    """Return whether a bronze table has changed since a consumer committed ``progress``."""
    return table.version.number > progress.get(_STAGED_VERSION, 0)


def import_documents(warehouse: Warehouse, documents: DataFrame) -> None:
    """Append documents that already have ids to the bronze tables, routed by ``table_name``.

    Previously imported ids are skipped, so an import is idempotent and can be resumed.
    """
    first_id, last_id = documents.agg(F.min("id"), F.max("id")).first()
    watermarks = {
        name: warehouse.table(spec).version.progress for name, spec in BRONZE.items()
    }
    if any(_LAST_IMPORTED_ID in progress for progress in watermarks.values()):
        imported = read_stored_documents(warehouse).filter("request_id IS NULL")
        existing_keys = (
            imported.filter(F.col("id").between(first_id, last_id))
            .select(_DOCUMENT_KEY)
            .distinct()
        )
        documents = join_lookup(documents, existing_keys, _DOCUMENT_KEY, "left_anti")
    for name in (name for name in BRONZE if _LAST_LOADED_ID in watermarks[name]):
        if not documents.filter(F.col("table_name") == name).isEmpty():
            raise ValueError(f"imported ids could clash with those loaded into {name}")
    rows = documents.selectExpr(
        "*", "bigint(NULL) AS request_id", "int(NULL) AS pos", "int(NULL) AS attempt"
    )
    last_id = max(last_id or 0, _max_watermark(warehouse, _LAST_IMPORTED_ID))
    warehouse.append_routed(rows, "table_name", BRONZE, {_LAST_IMPORTED_ID: last_id})
    warehouse.republish(*BRONZE.values())


def append_documents(
    warehouse: Warehouse, results: DataFrame, responses: DataFrame
) -> None:
    """Append the document of each successful result.

    Ids are assigned on the narrow ``results`` DataFrame, so response bodies are shuffled only once.
    """
    successful = results.filter("success").select(
        *ATTEMPT_KEYS, "symbol", "ingested_at", target_table_name().alias("table_name")
    )
    calls, count = number_rows(successful, CALL_KEYS, "id")
    if not count:
        return
    first_id = (
        max(last_loaded_id(warehouse), _max_watermark(warehouse, _LAST_IMPORTED_ID)) + 1
    )
    ok_responses = responses.filter("http_status BETWEEN 200 AND 299")
    if count <= _MAX_BROADCAST_CALLS:
        ok_responses = ok_responses.join(
            F.broadcast(calls.select(ATTEMPT_KEYS)), ATTEMPT_KEYS, "left_semi"
        )
    bodies = first_per_key(
        ok_responses.selectExpr(*ATTEMPT_KEYS, "body AS raw_data"),
        ATTEMPT_KEYS,
        ["attempt"],
    )
    # Force a sort-merge join: the bodies compress so well that Spark might otherwise broadcast them.
    documents = bodies.hint("merge").join(
        calls.withColumn("id", F.col("id") + first_id), ATTEMPT_KEYS
    )
    progress = {_LAST_LOADED_ID: first_id + count - 1}
    warehouse.append_routed(documents, "table_name", DOCUMENT_TABLES, progress)


def require_unique_ids(warehouse: Warehouse, above: int | None = None) -> None:
    """Raise ``DataQualityError`` if a bronze table has duplicate ids (only ids > ``above``, if set)."""
    id_filter = F.lit(True) if above is None else F.col("id") > above
    require_key(
        read_stored_documents(warehouse).filter(id_filter), _DOCUMENT_KEY, "bronze"
    )


def _max_watermark(warehouse: Warehouse, key: str) -> int:
    tables = map(warehouse.table, DOCUMENT_TABLES.values())
    return max(table.version.progress.get(key, 0) for table in tables)
