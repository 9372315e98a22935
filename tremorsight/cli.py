"""Command-line interface to fetch and load data, update the warehouse, and run jobs by name."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tremorsight.functions.hours import format_hour, hour_of, parse_utc
from tremorsight.plans.ingest.api import load_responses, plan_backfill, plan_requests
from tremorsight.plans.ingest.dumps import DUMP_TABLE, load_folder, load_manifests
from tremorsight.plans.ingest.feed import load_feed
from tremorsight.plans.ingest.fetching import fetch_pageviews, poll_feeds
from tremorsight.plans.ingest.lifecycle import create_table, drop_table, reset_table
from tremorsight.plans.scheduled import run_warehouse
from tremorsight.registry import Job, all_jobs
from tremorsight.session import build_session
from tremorsight.sources.api import ENGLISH_PROJECT, Endpoint
from tremorsight.sources.manifests import read_manifest_files
from tremorsight.sources.tables import RAW_LAYOUTS, get_or_create_raw_table, read_table
from tremorsight.sources.web import DEFAULT_CLIENT, WebClient
from tremorsight.streaming.dumps import follow_dumps
from tremorsight.streaming.runner import run_available_now
from tremorsight.warehouse import LAYERS, Warehouse
from tremorsight.warehouse.catalog import has_persistent_catalog
from tremorsight.warehouse.compaction import TARGET_FILE_BYTES, compact

# Exit code for a run that completed but had rejected input or a failed test.
EXIT_NEEDS_ATTENTION = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tremorsight").setLevel(logging.INFO)
    return args.command(build_session(args.master), args) or 0


def _fetch_feed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Poll earthquake feeds and write the responses to the data directory."""
    counts = poll_feeds(spark, args.data, args.url, WebClient(args.user_agent))
    return _report_metrics(counts, troubled=counts["n_failed"] > 0)


def _fetch_pageviews(spark: SparkSession, args: argparse.Namespace) -> int:
    """Query the page view API for the tracked articles and write the responses to the data directory."""
    if args.backfill:
        hour_cols = {
            "start_hour": format_hour(hour_of("start_ts")),
            "end_hour": format_hour(hour_of("end_ts")),
        }
        raw_df = read_table(spark, f"{args.backfill}/raw", "api_pageviews")
        requests_df = plan_backfill(
            read_table(spark, args.data, "tracked_articles"), raw_df
        ).withColumns(hour_cols)
    else:
        requests_df = plan_requests(
            read_table(spark, args.data, "tracked_articles"), args.run_time
        )
    client = WebClient(args.user_agent, args.connections)
    counts = fetch_pageviews(
        requests_df, args.data, Endpoint(args.url, args.project), client
    )
    return _report_metrics(counts, troubled=counts["n_failed"] > 0)


def _load_dumps(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load hourly dump files into a raw table, either from manifests or from an entire directory."""
    warehouse = Warehouse(spark, args.warehouse)
    options = {"projects": args.project, "dry_run": args.dry_run}
    if args.manifest:
        manifests = read_manifest_files(spark, args.manifest, per_line=args.per_line)
        client = WebClient(args.user_agent, args.connections)
        report = load_manifests(
            manifests,
            warehouse,
            args.table,
            folder=args.folder,
            client=client,
            **options,
        )
    elif args.folder:
        report = load_folder(args.folder, warehouse, args.table, **options)
    else:
        raise SystemExit("load-dumps needs --manifest or --folder")
    needs_attention = bool(
        report.rejected_manifests or report.missing_files or report.invalid_names
    )
    return _report_metrics({"n_rows": report.n_rows, **vars(report)}, needs_attention)


def _stream_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load dump files as they arrive in a directory."""
    writer = follow_dumps(
        args.folder, Warehouse(spark, args.warehouse), args.table, projects=args.project
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load fetched earthquake feed snapshots into a raw table."""
    target = get_or_create_raw_table(
        Warehouse(spark, args.warehouse), "seismic_events", args.table
    )
    report = load_feed(read_table(spark, args.data, "feed_snapshots"), target)
    return _report_metrics(vars(report), report.troubled)


def _load_responses(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load fetched page view API responses into a raw table."""
    target = get_or_create_raw_table(
        Warehouse(spark, args.warehouse), "api_pageviews", args.table
    )
    report = load_responses(
        read_table(spark, args.data, "api_responses"),
        target,
        Endpoint(project=args.project),
    )
    return _report_metrics(vars(report), report.troubled)


def _update_warehouse(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the scheduled pipeline: load fetched data, then refresh and test the stage and mart layers."""
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    endpoint = Endpoint(project=args.project)
    report = run_warehouse(
        warehouse, args.data, args.run_time, endpoint, all_models=args.all_models
    )
    return _report_metrics(
        dataclasses.asdict(report), troubled="error" in report.tests.values()
    )


def _manage_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create, drop or reset a dump table."""
    action = {"create": create_table, "drop": drop_table, "reset": reset_table}[
        args.action
    ]
    action(Warehouse(spark, args.warehouse, args.prefix), args.layer, args.table)


def _compact_table(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact the small files left in a dump table by previous loads."""
    table = Warehouse(spark, args.warehouse).table(
        "raw", args.table, RAW_LAYOUTS[DUMP_TABLE]
    )
    return _report_metrics(
        {"compacted_days": list(map(str, compact(table, args.target_file_bytes)))},
        troubled=False,
    )


def _register_tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """Register every table in the catalog as <prefix><layer>.<table>. Registered tables reflect later writes."""
    names = Warehouse(spark, args.warehouse, args.prefix).register()
    is_persistent = has_persistent_catalog(spark)
    return _report_metrics(
        {"names": names, "outlive_this_command": is_persistent},
        troubled=not is_persistent,
    )


def _list_unused_dirs(spark: SparkSession, args: argparse.Namespace) -> None:
    """List directories that no recent table version references, so a retention policy can delete them."""
    for table in Warehouse(spark, args.warehouse).tables().values():
        for directory in table.unused_folders(args.keep_versions):
            print(directory)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job and either show its result or write it as Parquet."""
    job_function = all_jobs()[args.job]
    options = {name: getattr(args, name) for name in _get_job_parameters(job_function)}
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    result_df = job_function(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _report_metrics(metrics: dict, troubled: bool) -> int:
    print(json.dumps(metrics))
    return EXIT_NEEDS_ATTENTION if troubled else 0


def _parse_timestamp(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else parse_utc(text)


_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "the folder of input tables"},
    "--warehouse": {"required": True, "help": "the folder of the warehouse"},
    "--prefix": {
        "default": "",
        "help": "put before the names of the catalog's databases",
    },
    "--run-time": {
        "type": _parse_timestamp,
        "default": "now",
        "help": "an ISO 8601 time; default: now",
    },
    "--project": {
        "default": ENGLISH_PROJECT,
        "help": "the site that the API is asked about",
    },
    "--user-agent": {
        "default": DEFAULT_CLIENT.user_agent,
        "help": "tells the service whom to contact",
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CLIENT.connections,
        "help": "how many tasks download at once",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tremorsight", description="Measure how page views respond to earthquakes."
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; default: that of spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_flags: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in shared_flags:
            subparser.add_argument(flag, **_SHARED_OPTIONS[flag])
        return subparser

    feed = add_command("fetch-feed", _fetch_feed, "--data", "--user-agent")
    feed.add_argument(
        "--url", action="append", required=True, help="a GeoJSON feed; may be repeated"
    )
    http_flags = ("--user-agent", "--connections")
    pageviews = add_command(
        "fetch-pageviews",
        _fetch_pageviews,
        "--data",
        "--project",
        "--run-time",
        *http_flags,
    )
    pageviews.add_argument(
        "--url", required=True, help="the address of the per-article API"
    )
    pageviews.add_argument(
        "--backfill",
        metavar="WAREHOUSE",
        help="fetch the hours that this warehouse lacks instead",
    )

    dumps = add_command("load-dumps", _load_dumps, "--warehouse", *http_flags)
    dumps.add_argument("--manifest", help="a manifest file, or a folder of them")
    dumps.add_argument(
        "--per-line",
        action="store_true",
        help="each line of a manifest file is a manifest",
    )
    dumps.add_argument(
        "--folder", help="where the files are; default: each manifest's base_url"
    )
    dumps.add_argument(
        "--dry-run", action="store_true", help="parse and count, but write nothing"
    )
    streaming = add_command("follow-dumps", _stream_dumps, "--warehouse")
    streaming.add_argument("--folder", required=True, help="where the files appear")
    streaming.add_argument(
        "--every",
        help="an interval such as '5 minutes'; default: catch up once and stop",
    )
    for command in (dumps, streaming):
        command.add_argument("--table", default=DUMP_TABLE)
        command.add_argument(
            "--project",
            action="append",
            help="a site to keep; default: all not starting with 'en'",
        )
    add_command("load-feed", _load_feed, "--data", "--warehouse").add_argument(
        "--table"
    )
    add_command(
        "load-responses", _load_responses, "--data", "--warehouse", "--project"
    ).add_argument("--table")

    update = add_command(
        "update",
        _update_warehouse,
        "--data",
        "--warehouse",
        "--project",
        "--run-time",
        "--prefix",
    )
    update.add_argument(
        "--all-models",
        action="store_true",
        help="also keep the aligned table and the watched view",
    )
    compaction = add_command("compact", _compact_table, "--warehouse")
    compaction.add_argument("--table", default=DUMP_TABLE)
    compaction.add_argument(
        "--target-file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="default: %(default)s",
    )
    table = add_command("table", _manage_table, "--warehouse", "--prefix")
    table.add_argument("action", choices=["create", "drop", "reset"])
    table.add_argument("--layer", choices=LAYERS, default="raw")
    table.add_argument("--table", default=DUMP_TABLE)
    add_command("register", _register_tables, "--warehouse", "--prefix")
    add_command("unused", _list_unused_dirs, "--warehouse").add_argument(
        "--keep-versions", type=int, default=48
    )

    jobs = add_command("run", _run_job).add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for name, job_function in all_jobs().items():
        description = inspect.getdoc(job_function)
        _add_job_options(
            jobs.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job_function,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job_function: Job) -> None:
    """Expose each job parameter as a CLI option with the same name and type."""
    parser.add_argument("--data", **_SHARED_OPTIONS["--data"])
    parser.add_argument(
        "--output", help="a new folder for the result as Parquet; default: show it"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="default: %(default)s"
    )
    for name, param in _get_job_parameters(job_function).items():
        if name == "warehouse":
            parser.add_argument(
                "--warehouse",
                help="where to keep the job's tables; default: a scratch folder",
            )
            continue
        is_sequence = typing.get_origin(param.annotation) is Sequence
        value_type = (
            typing.get_args(param.annotation)[0] if is_sequence else param.annotation
        )
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type={datetime: _parse_timestamp, date: date.fromisoformat}.get(
                value_type, value_type
            ),
            nargs="*" if is_sequence else None,
            default=param.default,
            help="default: "
            + (
                " ".join(map(str, param.default if is_sequence else [param.default]))
                or "all"
            ),
        )


def _get_job_parameters(job_function: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session and data directory."""
    return dict(list(inspect.signature(job_function).parameters.items())[2:])
