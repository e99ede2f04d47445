"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import registry, schemas
from tapemill.monitoring import panels
from tapemill.plans import (
    archive,
    bronze,
    dashboard,
    incremental,
    ingest,
    models,
    profiles,
    recovery,
    schedule,
)
from tapemill.session import build_session
from tapemill.sources import layout
from tapemill.sources.dataset import read_bronze
from tapemill.sources.landing import FORMAT_OPTIONS, LandingZone
from tapemill.sources.warehouse import Warehouse
from tapemill.streaming import breakouts, deadlines, prices, staleness, success
from tapemill.streaming.ingest import start_ingest
from tapemill.streaming.runner import POLL_INTERVAL

# Maps each stream name to its start function and the expected contents of its landing zones.
_STREAMS = {
    "ingest": (start_ingest, ["responses"]),
    "distinct-bars": (prices.start_distinct_bars, ["intraday documents"]),
    "summary": (prices.start_summary, ["staged bars"]),
    "crypto": (prices.start_crypto, ["crypto documents"]),
    "success-windows": (success.start_success_windows, ["log rows"]),
    "stale-alerts": (staleness.start_stale_alerts, ["log rows"]),
    "deadlines": (deadlines.start_deadlines, ["requests", "responses"]),
    "breakouts": (breakouts.start_breakouts, ["staged bars"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapemill").setLevel(logging.INFO)
    args.run(args)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for area in registry.AREAS:
        print(area)
        for name, query in registry.get_area_queries(area).items():
            print(f"  {name:28} {inspect.getdoc(query).splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a named query on a dataset."""
    query = registry.get_all_queries()[args.name]
    parsers = {int: int, date: date.fromisoformat, datetime: _parse_timestamp}
    param_types = {
        name: hint for name, hint in query.__annotations__.items() if hint in parsers
    }
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in param_types:
            raise SystemExit(
                f"the parameters of {args.name} are: {', '.join(param_types) or 'none'}"
            )
        parameters[name] = parsers[param_types[name]](text)
    _write_or_show(query(_get_session(), args.data, **parameters), args)


def _publish(args: Namespace) -> None:
    """Register the current version of every written table in the catalog."""
    warehouse = _get_warehouse(args)
    warehouse.publish(
        *[spec for spec in layout.ALL_TABLES if warehouse.table(spec).version.number]
    )
    models.publish_staging_view(warehouse)


def _sql(args: Namespace) -> None:
    """Publish the warehouse's tables and run a SQL statement on them."""
    _publish(args)
    _write_or_show(_get_session().sql(args.statement), args)


def _import_bronze(args: Namespace) -> None:
    """Import a dataset's documents into the bronze tables."""
    warehouse = _get_warehouse(args)
    bronze.import_documents(warehouse, read_bronze(warehouse.spark, args.data))


def _ingest(args: Namespace) -> None:
    """Ingest newly landed requests and responses into bronze and the ingestion log."""
    ingest.ingest_requests(
        *_get_landing_sources(args, args.requests, args.responses), _get_warehouse(args)
    )


def _load(args: Namespace) -> None:
    """Load newly landed responses, without their requests, into bronze and the ingestion log."""
    ingest.load_responses(
        *_get_landing_sources(args, args.responses), _get_warehouse(args)
    )


def _schedule(args: Namespace) -> None:
    """Execute the scheduled runs that have newly landed input."""
    sources = _get_landing_sources(args, args.requests, args.responses, args.probes)
    schedule.carry_out_runs(*sources, _get_warehouse(args))


def _recover(args: Namespace) -> None:
    """Write recovery requests as JSON Lines for symbols with unresolved failures."""
    log_df = _get_warehouse(args).table(layout.INGESTION_LOG).read()
    recovery.request_recovery(log_df, args.output, datetime.now(UTC))


def _recover_tasks(args: Namespace) -> None:
    """Write recovery requests as JSON Lines for the failing symbols of failed tasks."""
    sources = _get_landing_sources(args, args.requests, args.responses, args.probes)
    recovery.recover_tasks(
        *sources, _get_warehouse(args), args.output, datetime.now(UTC)
    )


def _build_cross_asset(args: Namespace) -> None:
    """Rebuild the daily cross-asset table of equities and crypto from bronze."""
    warehouse = _get_warehouse(args)
    bronze_dfs = [warehouse.table(spec).read() for spec in layout.BRONZE.values()]
    models.build_cross_asset(warehouse, *bronze_dfs)


def _build_models(args: Namespace) -> None:
    """Rebuild the staged bars and the daily summary from bronze."""
    models.build_models(
        _get_warehouse(args), strict=args.strict, store_staging=args.store_staging
    )


def _update_models(args: Namespace) -> None:
    """Incrementally update the bar, summary, daily crypto and profile tables from bronze."""
    models.update_models(_get_warehouse(args))


def _update_summary(args: Namespace) -> None:
    """Load landed JSON Lines into bronze, deduplicate the bars and update the summary."""
    models.landing_to_summary(args.responses, _get_warehouse(args))


def _refresh_summary(args: Namespace) -> None:
    """Recompute the summary for the days affected by newly staged bars."""
    incremental.refresh_summary(
        *_get_landing_sources(args, args.bars), _get_warehouse(args)
    )


def _refresh_dashboard(args: Namespace) -> None:
    """Refresh the stored health history and panels from the ingestion log."""
    dashboard.refresh_dashboard(_get_warehouse(args))


def _update_profiles(args: Namespace) -> None:
    """Update the company profiles and rebuild their history from bronze."""
    warehouse = _get_warehouse(args)
    models.update_profiles(warehouse)
    profiles.rebuild_history(warehouse, warehouse.table(layout.RAW_OVERVIEW).read())


def _archive(args: Namespace) -> None:
    """Archive the bronze documents that differ from their previous version."""
    archive.write_archive(
        bronze.read_stored_documents(_get_warehouse(args)), args.output
    )


def _health(args: Namespace) -> None:
    """Show the health panels for the warehouse's ingestion log."""
    warehouse = _get_warehouse(args)
    log_df = warehouse.table(layout.INGESTION_LOG).read()
    probes_df = LandingZone(args.probes, args.format).read(
        warehouse.spark, schemas.HEALTH_PROBES
    )
    panels.health(probes_df, log_df).show(truncate=False)
    panels.success_rates(log_df, args.as_of).show(truncate=False)
    panels.freshness(log_df, args.as_of).orderBy("last_loaded_at", "symbol").show(
        truncate=False
    )
    latency_df = panels.latency_percentiles(log_df).orderBy(
        "ingest_date", "data_type", ascending=False
    )
    latency_df.show(truncate=False)
    ingested_at = F.col("ingested_at")
    hour = timedelta(hours=1)
    rolling_df = panels.rolling_latency(
        log_df.filter(ingested_at.between(args.as_of - 2 * hour, args.as_of))
    )
    rolling_df.filter(ingested_at >= args.as_of - hour).orderBy(
        ingested_at.desc()
    ).show(truncate=False)
    panels.get_latest_results(log_df).show(truncate=False)


def _compact(args: Namespace) -> None:
    """Compact the small files created by frequent appends."""
    warehouse = _get_warehouse(args)
    for spec in layout.ALL_TABLES:
        warehouse.table(spec).compact()


def _list_unused(args: Namespace) -> None:
    """List folders no longer referenced by any table, so a retention policy can expire them."""
    for folder in _get_warehouse(args).unused_folders(*layout.ALL_TABLES):
        print(folder)


def _stream(args: Namespace) -> None:
    """Run a streaming job at an interval (default: five minutes) or once over available data."""
    start_stream, inputs = _STREAMS[args.name]
    if len(args.landing) != len(inputs):
        raise SystemExit(
            f"{args.name} needs one landing folder each for: {', '.join(inputs)}"
        )
    warehouse = _get_warehouse(args)
    options = {"warehouse": warehouse, "every": None if args.once else args.every}
    if start_stream is start_ingest:
        options["with_models"] = args.with_models
    if start_stream is breakouts.start_breakouts:
        options["ranges"] = breakouts.get_latest_daily_ranges(
            warehouse.table(layout.RAW_OVERVIEW).read()
        )
    if start_stream is prices.start_distinct_bars:
        options["horizon"] = timedelta(days=args.horizon_days)
    sources = [
        LandingZone(path, args.format, args.files_per_batch) for path in args.landing
    ]
    start_stream(*sources, **options).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tapemill", description="Market-data jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, with_format: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        if "warehouse" in path_args:
            command.add_argument(
                "--prefix", default="", help="prefix of the catalog's namespaces"
            )
        if with_format:
            command.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
        return command

    _add_report_commands(add_command)
    _add_job_commands(add_command)
    add_command("publish", _publish, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("unused", _list_unused, "warehouse")
    return parser


def _add_report_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("list", _list)
    query = add_command("query", _query, "data")
    query.add_argument("name", choices=registry.get_all_queries(), metavar="NAME")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    sql = add_command("sql", _sql, "warehouse")
    sql.add_argument("statement")
    for command in (query, sql):
        command.add_argument(
            "--output", metavar="PATH", help="new folder for the whole result"
        )
    health = add_command("health", _health, "probes", "warehouse", with_format=True)
    health.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO 8601 time",
    )


def _add_job_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command("import-bronze", _import_bronze, "data", "warehouse")
    add_command(
        "ingest", _ingest, "requests", "responses", "warehouse", with_format=True
    )
    add_command("load", _load, "responses", "warehouse", with_format=True)
    run_paths = "requests", "responses", "probes", "warehouse"
    add_command("run-schedule", _schedule, *run_paths, with_format=True)
    add_command("recover-tasks", _recover_tasks, *run_paths, "output", with_format=True)
    add_command("recover", _recover, "warehouse", "output")
    build = add_command("build-models", _build_models, "warehouse")
    build.add_argument(
        "--strict", action="store_true", help="fail on any unreadable value"
    )
    build.add_argument(
        "--store-staging", action="store_true", help="also store the staged bars"
    )
    add_command("build-cross-asset", _build_cross_asset, "warehouse")
    add_command("update-models", _update_models, "warehouse")
    add_command("update-summary", _update_summary, "responses", "warehouse")
    add_command(
        "refresh-summary", _refresh_summary, "bars", "warehouse", with_format=True
    )
    add_command("refresh-dashboard", _refresh_dashboard, "warehouse")
    add_command("update-profiles", _update_profiles, "warehouse")
    add_command("archive", _archive, "warehouse", "output")
    stream = add_command("stream", _stream, "warehouse", with_format=True)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("landing", nargs="+", metavar="FOLDER")
    stream.add_argument("--once", action="store_true", help="stop after catching up")
    stream.add_argument("--every", default=POLL_INTERVAL, help="time between batches")
    stream.add_argument(
        "--files-per-batch", type=int, help="pace for working off a backlog"
    )
    stream.add_argument(
        "--with-models", action="store_true", help="ingest on to the typed tables"
    )
    horizon_options = {"type": float, "default": prices.DEDUP_HORIZON.days}
    stream.add_argument(
        "--horizon-days", **horizon_options, help="how long bars are remembered"
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_session(), args.warehouse, args.prefix)


def _get_landing_sources(args: Namespace, *paths: str) -> list[LandingZone]:
    return [LandingZone(path, args.format) for path in paths]


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)
