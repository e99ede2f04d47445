"""End-to-end CLI tests, from ingesting landing files to querying the warehouse with SQL."""

import json

import pyarrow.parquet as pq
import pytest

from tapemill import registry
from tapemill.cli import main
from tapemill.sources import layout
from tapemill.sources.dataset import table_path
from tests.compare import assert_rows_equal
from tests.rows import (
    MARKET_OPEN,
    make_arrow_table,
    entry,
    make_probe,
    make_request,
    make_response,
    result,
    series,
    write_dataset,
)


def test_list_prints_all_registered_queries(capsys):
    main(["list"])
    listed_queries = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if "." in line
    }
    assert listed_queries == set(registry.get_all_queries())


def test_query_writes_all_rows_to_output(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, ingestion_log=[result(n, n, False) for n in range(30)]
    )
    main(
        [
            "query",
            "failed_ingestions",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30


def test_query_accepts_known_parameters_and_rejects_unknown(spark, tmp_path, capsys):
    data_dir = write_dataset(tmp_path, ingestion_log=[result(1, 0)])
    main(
        [
            "query",
            "data_freshness",
            "--data",
            data_dir,
            "--set",
            "as_of=2026-03-17T13:06+01:00",
        ]
    )
    assert "yellow" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="as_of"):
        main(["query", "data_freshness", "--data", data_dir, "--set", "when=now"])


def test_batch_commands_run_end_to_end(spark, warehouse, tmp_path, capsys):
    data_dir = write_dataset(
        tmp_path,
        ingest_requests=[make_request(1, ["AAA", "BBB"])],
        provider_responses=[
            make_response(1, body=json.dumps(series({str(MARKET_OPEN): entry("12.5")})))
        ],
        health_probes=[make_probe(1)],
    )

    def run_cli(*arguments: str, **paths: str) -> None:
        paths = {name: table_path(data_dir, table) for name, table in paths.items()}
        options = {"warehouse": warehouse.root, "prefix": warehouse.prefix, **paths}
        main([*arguments, *[f"--{name}={value}" for name, value in options.items()]])

    run_cli("ingest", requests="ingest_requests", responses="provider_responses")
    run_cli("build-models")
    statement = (
        f"SELECT symbol, vwap FROM {warehouse.prefix}transformed.fct_market_summary"
    )
    run_cli("sql", statement, output="answer")
    assert_rows_equal(
        spark.read.parquet(table_path(data_dir, "answer")), [("AAA", 12.5)]
    )
    run_cli("update-models")
    assert_rows_equal(
        warehouse.table(layout.CURRENT_SUMMARY).read().select("vwap"), [(12.5,)]
    )
    run_cli("update-profiles")
    assert warehouse.table(layout.FUNDAMENTALS_HISTORY).version.number == 1
    run_cli("recover", output="retry")
    assert_rows_equal(
        spark.read.json(table_path(data_dir, "retry")).select("symbol"), [("BBB",)]
    )
    run_cli("build-cross-asset")
    assert_rows_equal(
        warehouse.table(layout.CROSS_ASSET_DAILY).read().select("traded_value"),
        [(1250,)],
    )
    run_cli("health", "--as-of=2026-03-17T12:01", probes="health_probes")
    stdout = capsys.readouterr().out
    assert (
        "healthy" in stdout
        and "green" in stdout
        and "p95" in stdout
        and "rolling_mean" in stdout
    )


def test_stream_processes_backlog_one_file_per_batch_and_can_be_compacted(
    warehouse, tmp_path, capsys
):
    for i in range(2):
        arrow_table = make_arrow_table("ingestion_log", [result(i, 0)])
        pq.write_table(arrow_table, tmp_path / f"{i}.parquet")
    options = [f"--warehouse={warehouse.root}"]
    main(
        [
            "stream",
            "success-windows",
            str(tmp_path),
            "--once",
            "--files-per-batch=1",
            *options,
        ]
    )
    assert_rows_equal(
        warehouse.table(layout.SUCCESS_WINDOWS).read().select("successes"), [(2,)] * 24
    )
    main(["compact", *options])
    main(["unused", *options])
    assert capsys.readouterr().out.count(layout.COUNTED_CALLS.name) == 2


def test_stream_requires_all_landing_zones():
    with pytest.raises(SystemExit, match="requests, responses"):
        main(["stream", "deadlines", "only-one", "--warehouse", "unused", "--once"])
