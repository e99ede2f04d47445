"""Test table storage, the catalog, landing zones and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from tapemill import schemas
from tapemill.sources import landing, layout, scratch
from tapemill.sources.tables import TableSpec
from tapemill.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.rows import at, make_dataframe, make_response

NOTES = TableSpec(
    "ops", "notes", "id bigint, day date, text string", key=("id",), dated_by="day"
)
MONDAY = date(2026, 3, 16)
TUESDAY = date(2026, 3, 17)
FRIDAY = date(2026, 3, 20)


def notes(spark, *rows):
    return spark.createDataFrame(rows, NOTES.schema).coalesce(1)


def test_layout_lists_every_table_once(warehouse):
    declared_specs = {
        spec for spec in vars(layout).values() if isinstance(spec, TableSpec)
    }
    assert declared_specs <= set(layout.ALL_TABLES)
    assert len({warehouse.table(spec).path for spec in layout.ALL_TABLES}) == len(
        layout.ALL_TABLES
    )


def test_new_table_is_empty_and_append_new_is_idempotent(spark, warehouse):
    table = warehouse.table(NOTES)
    rows = [(1, MONDAY, "a"), (2, None, None)]
    assert table.read().columns == ["id", "day", "text"] and table.read().isEmpty()
    table.append_new(notes(spark, *rows))
    table.append_new(notes(spark, (1, FRIDAY, "again")))
    assert table.version.number == 1
    assert_rows_equal(Warehouse(spark, warehouse.root).table(NOTES).read(), rows)


def test_upsert_moves_row_between_partitions_without_rewriting_others(spark, warehouse):
    table = warehouse.table(NOTES)
    initial_rows = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, MONDAY, "c")]
    table.replace(notes(spark, *initial_rows))
    snapshot_df = table.read()
    table.upsert(notes(spark, (1, FRIDAY, "moved")))
    assert_rows_equal(table.read(), [(1, FRIDAY, "moved"), *initial_rows[1:]])
    assert_rows_equal(table.read_since(1), [(1, FRIDAY, "moved"), initial_rows[2]])
    assert_rows_equal(table.read([str(TUESDAY)]), [initial_rows[1]])
    assert_rows_equal(snapshot_df, initial_rows)
    assert [folder.rpartition("=")[2] for folder in table.unused_folders()] == [
        str(MONDAY)
    ]


def test_upsert_into_latest_batch_does_not_rewrite_earlier_batches(spark, warehouse):
    table = warehouse.table(NOTES)
    for start_id in (0, 2, 4):
        table.upsert(notes(spark, *[(start_id + n, MONDAY, "batch") for n in range(3)]))
    assert_rows_equal(table.read().select("id"), [(n,) for n in range(7)])
    assert_rows_equal(table.read_since(2).select("id"), [(n,) for n in range(2, 7)])


def test_compaction_leaves_one_folder_per_partition(spark, warehouse):
    table = warehouse.table(NOTES)
    rows = [(-1, MONDAY, "a"), (2, MONDAY, "b"), (3, FRIDAY, "c")]
    for row_count in (1, 3):
        table.append_new(notes(spark, *rows[:row_count]))
    table.compact()
    assert len(table.version.folders) == 2
    assert_rows_equal(table.read(), rows)


def test_failed_audit_leaves_rows_and_progress_unchanged(spark, warehouse):
    def fail_audit(written_df):
        raise ValueError(written_df.first().text)

    table = warehouse.table(NOTES)
    table.replace(notes(spark, (1, MONDAY, "good")), progress={"mark": 1})
    with pytest.raises(ValueError, match="bad"):
        table.replace(
            notes(spark, (1, MONDAY, "bad")), progress={"mark": 2}, audit=fail_audit
        )
    assert_rows_equal(table.read(), [(1, MONDAY, "good")])
    assert table.version.progress == {"mark": 1}


def test_second_concurrent_commit_fails(spark, warehouse):
    def commit_concurrent_write(_):
        Warehouse(spark, warehouse.root).table(NOTES).replace(
            notes(spark, (1, MONDAY, "first"))
        )

    with pytest.raises(FileExistsError):
        warehouse.table(NOTES).replace(
            notes(spark, (1, MONDAY, "second")), audit=commit_concurrent_write
        )
    assert_rows_equal(
        Warehouse(spark, warehouse.root).table(NOTES).read(), [(1, MONDAY, "first")]
    )


def test_publish_syncs_catalog_with_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), prefix="follows_")
    for rows in ([], [(1, MONDAY, "a"), (2, None, "b")], [(3, MONDAY, "c")]):
        warehouse.table(NOTES).replace(notes(spark, *rows))
        warehouse.publish(NOTES)
        assert_rows_equal(
            spark.sql("SELECT id, day, text FROM follows_ops.notes"), rows
        )
    unused_folders = warehouse.table(NOTES).unused_folders()
    assert len(unused_folders) == 2 and all(
        Path(urlparse(folder).path).is_dir() for folder in unused_folders
    )
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "elsewhere"), prefix="follows_").publish(NOTES)


def test_landing_round_trip_is_lossless(spark, tmp_path):
    bodies = [None, "", 'two\r\nlines "é𝔸"  \x00\\', " "]
    rows = [
        make_response(n, body=body, finished_at=at(1e-6))
        for n, body in enumerate(bodies)
    ]
    rows += [make_response(8, data_type=""), make_response(9, data_type="Intraday")]
    responses_df = make_dataframe(spark, "provider_responses", rows * 2)
    landing.land_responses(responses_df, str(tmp_path))
    landed_df = landing.LandingZone(str(tmp_path), "json").read(
        spark, schemas.PROVIDER_RESPONSES
    )
    assert_rows_equal(landed_df, responses_df)


@pytest.mark.parametrize("write", [landing.land_responses, landing.write_json_lines])
def test_landing_readers_filter_by_feed(spark, tmp_path, write):
    rows = [
        make_response(1, bar_interval="5min"),
        make_response(2, bar_interval="1min"),
        make_response(3),
    ]
    rows += [
        make_response(4, data_type="crypto", market="EUR"),
        make_response(5, data_type="overview"),
    ]
    path = str(tmp_path / "landing")
    write(make_dataframe(spark, "provider_responses", rows), path)
    assert_rows_equal(
        landing.read_intraday(spark, path, "5min").select("request_id"), [(1,)]
    )
    assert_rows_equal(
        landing.read_crypto(spark, path, "EUR").select("request_id"), [(4,)]
    )
    assert_rows_equal(landing.read_overview(spark, path).select("request_id"), [(5,)])


def test_read_fails_on_truncated_json_line(spark, tmp_path):
    # Synthetic record, deliberately truncated for this test.
    (tmp_path / "responses.json").write_text('{"request_id": 1, "data_type": "overv')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        landing.read_overview(spark, str(tmp_path)).collect()


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_scratch_path(session, "model").startswith(
        "hdfs:///shared/model-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_cluster_session({}), "model")


@pytest.mark.parametrize("dated_by", ["day", None])
def test_oversized_partition_is_written_by_multiple_tasks(spark, warehouse, dated_by):
    table = warehouse.table(
        TableSpec("ops", "crowded", "id bigint, day date", ("id",), dated_by)
    )
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "DATE '2026-03-16' AS day"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        table.append(df)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    assert len(table.read().inputFiles()) >= 4
    assert table.read().count() == 40_000
