"""Detect and measure traffic surges around scheduled matches in sampled network flows."""

import argparse
import dataclasses
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flowsurge import schemas
from flowsurge.functions.kickoffs import LIST_NAME_PATTERN
from flowsurge.operators import summaries
from flowsurge.operators.fixtures import season_kickoffs
from flowsurge.periods import DayRange
from flowsurge.plans import daily, late_flows
from flowsurge.plans.backfill import Backfill
from flowsurge.plans.imports import TrafficImport
from flowsurge.plans.ledger import AuditedReport
from flowsurge.plans.match_day import run_match_days
from flowsurge.plans.notices import NoticeStore
from flowsurge.plans.publish import publish_ip_lists
from flowsurge.plans.report import StoredReport
from flowsurge.queries import (
    detection,
    enforcement,
    lists,
    models,
    networks,
    quality,
    report,
    rollup,
    sketches,
    steps,
)
from flowsurge.session import build_session
from flowsurge.settings import DEFAULT_SEASON, SurgeRule
from flowsurge.sources.csv_files import write_traffic_export
from flowsurge.sources.tables import read_parquet, report_table, traffic_table
from flowsurge.sources.warehouse import Warehouse
from flowsurge.streaming.dedup import FlowDeduplicator
from flowsurge.streaming.detection import DailyDetection, LiveSurgeAlerts
from flowsurge.streaming.inbox import ReportInbox
from flowsurge.streaming.job import STATE_PARTITIONS, read_parquet_stream
from flowsurge.streaming.match_excess import MatchExcess
from flowsurge.streaming.rates import (
    BucketRates,
    HeavyHitterAlerts,
    ScaledNetworkTraffic,
)
from flowsurge.streaming.sessions import SourceSessions

QUERY_MODULES = [
    rollup,
    detection,
    report,
    lists,
    enforcement,
    quality,
    networks,
    sketches,
    models,
    steps,
]
# Exit code for a job that wrote its valid input but rejected the rest.
EXIT_PARTIALLY_REJECTED = 3

SUMMARIES = {
    "totals": summaries.excess_totals,
    "networks": summaries.excess_by_network,
    "vpn-services": summaries.excess_by_vpn_service,
    "top-offenders": summaries.top_offenders,
    "curves": summaries.match_curves,
    "overlap-free": summaries.overlap_free_excess,
}
# Input stream schemas for each streaming job.
STREAM_INPUTS = {
    "rates": [schemas.FLOWS],
    "heavy-hitters": [schemas.FLOWS],
    "network-traffic": [schemas.FLOWS, schemas.BUCKET_SCALE],
    "match-excess": [schemas.FLOWS],
    "dedup": [schemas.FLOWS],
    "sessions": [schemas.FLOWS],
    "detection": [schemas.IP_TRAFFIC],
    "live-alerts": [schemas.IP_TRAFFIC],
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in :mod:`flowsurge.queries`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected job and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowsurge").setLevel(logging.INFO)
    return args.job(spark or build_session(f"flowsurge {args.command}"), args) or 0


def _load_flows(spark: SparkSession, args: Namespace) -> None:
    """Load newly ingested flows into a table partitioned by ingestion day."""
    daily.load_flows(read_parquet(spark, args.source, schemas.FLOWS), args.table)


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Roll flows up into five-minute rates per high-volume source."""
    daily.run_rollup(
        Warehouse(spark, args.data), args.table, _day_range_from_args(args)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a rollup table as sorted CSV files."""
    write_traffic_export(
        traffic_table(spark, args.table).read_days(_day_range_from_args(args)),
        args.folder,
    )


def _import(spark: SparkSession, args: Namespace) -> int:
    """Load CSV traffic exports into one table, and write or show the per-file audit."""
    audit_df = TrafficImport(spark, args.table).run(args.traffic)
    _write_or_show(audit_df, args)
    return 0 if audit_df.filter("not accepted").isEmpty() else EXIT_PARTIALLY_REJECTED


def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Merge ingestion days into a rate table, updating the previous day for late-arriving flows."""
    warehouse = Warehouse(spark, args.data)
    table = late_flows.rate_table(spark, args.table)
    late_flows.merge_ingestion_days(
        table, warehouse.flows, warehouse, args.ingestion_days
    )


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Detect surges in CSV exports, write one IP list per kick-off and print the file names."""
    names = publish_ip_lists(
        spark,
        args.traffic,
        args.fixtures,
        args.lists,
        season=args.season,
        days=_day_range_from_args(args),
        rule=_surge_rule_from_args(args),
        grid=args.grid,
        rejects_path=args.rejects,
    )
    for name in names:
        print(name)


def _report(spark: SparkSession, args: Namespace) -> int:
    """Report excess traffic for the IP lists in an inbox."""
    warehouse = Warehouse(spark, args.data)
    stored_report = (AuditedReport if args.audit else StoredReport)(spark, args.table)
    paths = args.inbox, args.processed
    result = stored_report.process_inbox(
        warehouse, *paths, args.names or None, name_pattern=args.name_pattern
    )
    return EXIT_PARTIALLY_REJECTED if result.rejected else 0


def _reconcile_lists(spark: SparkSession, args: Namespace) -> None:
    """Write or show the processing status of each IP list in an audited report."""
    _write_or_show(AuditedReport(spark, args.table).account(), args)


def _write_notices(spark: SparkSession, args: Namespace) -> None:
    """Write one notice per network and game week from a report table, and print the output path."""
    weeks = [(args.season, week) for week in args.game_weeks] or None
    print(
        NoticeStore(spark, args.folder).write(
            report_table(spark, args.table).read(), weeks
        )
    )


def _stream_inbox(spark: SparkSession, args: Namespace) -> None:
    """Report on new IP lists incrementally using a checkpointed stream."""
    paths = args.folder, args.inbox, args.processed
    ReportInbox(
        Warehouse(spark, args.data), *paths, name_pattern=args.name_pattern
    ).sweep()


def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Summarise a report table, and write the result or show its first rows."""
    report_df = report_table(spark, args.table).read_days(_day_range_from_args(args))
    _write_or_show(SUMMARIES[args.summary](report_df), args)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Delete the given kick-offs from a report table."""
    report_table(spark, args.table).delete(args.kickoffs)


def _run_match_day_pipeline(spark: SparkSession, args: Namespace) -> int:
    """Run the end-to-end pipeline, from flows to IP lists and the report table."""
    options = {
        "season": args.season,
        "days": _day_range_from_args(args),
        "rule": _surge_rule_from_args(args),
    }
    result = run_match_days(
        Warehouse(spark, args.data), args.lists, args.table, **options
    )
    return EXIT_PARTIALLY_REJECTED if result.rejected else 0


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill rollup and detection over a date range, resuming where a failed run stopped."""
    job = Backfill(
        Warehouse(spark, args.data),
        args.folder,
        args.season,
        _surge_rule_from_args(args),
    )
    job.run(args.first, args.last)


def _stream(spark: SparkSession, args: Namespace) -> int:
    """Run a streaming job on Parquet files arriving in a directory."""
    warehouse = Warehouse(spark, args.data)
    output_dir = args.folder

    def load_kickoffs() -> DataFrame:
        return season_kickoffs(warehouse.season_fixtures, args.season)

    job_factories = {
        "rates": lambda: BucketRates(spark, output_dir, warehouse),
        "heavy-hitters": lambda: HeavyHitterAlerts(spark, output_dir, warehouse),
        "network-traffic": lambda: ScaledNetworkTraffic(spark, output_dir),
        "match-excess": lambda: MatchExcess(
            spark, output_dir, lists.load_current_listings(warehouse), warehouse
        ),
        "dedup": lambda: FlowDeduplicator(spark, output_dir),
        "sessions": lambda: SourceSessions(spark, output_dir),
        "detection": lambda: DailyDetection(spark, output_dir, load_kickoffs()),
        "live-alerts": lambda: LiveSurgeAlerts(spark, output_dir, load_kickoffs()),
    }
    input_schemas = STREAM_INPUTS[args.stream]
    if len(args.arrivals) != len(input_schemas):
        raise SystemExit(
            f"{args.stream} reads {len(input_schemas)} folder(s) of arrivals"
        )
    streams = [
        read_parquet_stream(spark, *source)
        for source in zip(args.arrivals, input_schemas, strict=True)
    ]
    job = job_factories[args.stream]()
    late_rows = job.run(
        *streams, interval=args.interval, state_partitions=args.state_partitions
    )
    if args.close_day:
        job.close_day()
    return EXIT_PARTIALLY_REJECTED if late_rows else 0


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and write the result or show its first rows."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _day_range_from_args(args: Namespace) -> DayRange:
    return DayRange(args.first_day, args.last_day)


def _surge_rule_from_args(args: Namespace) -> SurgeRule:
    return SurgeRule(
        **{f.name: getattr(args, f.name) for f in dataclasses.fields(SurgeRule)}
    )


def _build_parser() -> argparse.ArgumentParser:
    rule_arguments = {
        f"--{field.name.replace('_', '-')}": {
            "type": field.type,
            "default": field.default,
            "help": "detector setting (default: %(default)s)",
        }
        for field in dataclasses.fields(SurgeRule)
    }
    date_kwargs = {"type": date.fromisoformat}
    arguments = {
        **rule_arguments,
        "--data": {"required": True, "help": "folder of the input tables"},
        "--source": {"required": True, "help": "Parquet files of new flows"},
        "--table": {"required": True, "help": "path of the stored table"},
        "--folder": {"required": True, "help": "folder for what the job writes"},
        "--lists": {"required": True, "help": "folder for the address lists"},
        "--inbox": {"required": True, "help": "folder in which address lists arrive"},
        "--processed": {"required": True, "help": "folder that handled lists move to"},
        "--traffic": {
            "required": True,
            "nargs": "+",
            "help": "CSV files, folders or patterns",
        },
        "--fixtures": {"required": True, "help": "CSV file of fixtures"},
        "--arrivals": {
            "required": True,
            "nargs": "+",
            "help": "one folder per input stream",
        },
        "--rejects": {"help": "where to store bad CSV lines"},
        "--output": {"help": "new Parquet folder for the result"},
        "--interval": {"help": "keep running with a batch this often, like '1 minute'"},
        "--state-partitions": {
            "type": int,
            "default": STATE_PARTITIONS,
            "help": "fixed for good by a stream's first run (default: %(default)s)",
        },
        "--close-day": {
            "action": "store_true",
            "help": "the feed has ended; finish its last days",
        },
        "--audit": {"action": "store_true", "help": "keep an account of every list"},
        "--name-pattern": {
            "default": LIST_NAME_PATTERN,
            "help": "regex of list names, with groups for year, month, day, hour, minute and zone",
        },
        "--season": {"default": DEFAULT_SEASON, "help": "default: %(default)s"},
        "--grid": {
            "choices": ["dense", "observed"],
            "default": "dense",
            "help": "time axis",
        },
        "--first-day": {
            **date_kwargs,
            "help": "first UTC day, as YYYY-MM-DD (default: open)",
        },
        "--last-day": {
            **date_kwargs,
            "help": "last UTC day, inclusive (default: open)",
        },
        "first": {**date_kwargs, "help": "first UTC day, as YYYY-MM-DD"},
        "last": {**date_kwargs, "help": "last UTC day, inclusive"},
        "ingestion_days": {**date_kwargs, "nargs": "+", "help": "days as YYYY-MM-DD"},
        "kickoffs": {
            "type": datetime.fromisoformat,
            "nargs": "+",
            "help": "ISO instants",
        },
        "game_weeks": {
            "type": int,
            "nargs": "*",
            "help": "of the season (default: all of any)",
        },
        "names": {"nargs": "*", "help": "file names of the lists (default: all)"},
        "summary": {"choices": list(SUMMARIES)},
        "stream": {"choices": list(STREAM_INPUTS)},
        "name": {
            "choices": sorted(get_named_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
    }
    date_flags = ["--first-day", "--last-day"]
    detector_flags = ["--season", *rule_arguments]
    inbox_flags = ["--data", "--inbox", "--processed", "--name-pattern"]
    stream_flags = ["--interval", "--state-partitions", "--close-day"]
    commands = {
        "load-flows": (_load_flows, ["--source", "--table"]),
        "rollup": (_rollup, ["--data", "--table", *date_flags]),
        "export": (_export, ["--table", "--folder", *date_flags]),
        "import": (_import, ["--traffic", "--table", "--output"]),
        "merge-late": (_merge_late, ["--data", "--table", "ingestion_days"]),
        "detect": (
            _detect,
            [
                "--traffic",
                "--fixtures",
                "--lists",
                "--rejects",
                "--grid",
                *date_flags,
                *detector_flags,
            ],
        ),
        "report": (_report, [*inbox_flags, "--table", "--audit", "names"]),
        "account": (_reconcile_lists, ["--table", "--output"]),
        "notices": (_write_notices, ["--table", "--folder", "--season", "game_weeks"]),
        "sweep-inbox": (_stream_inbox, [*inbox_flags, "--folder"]),
        "summarise": (_summarise, ["summary", "--table", "--output", *date_flags]),
        "withdraw": (_withdraw, ["--table", "kickoffs"]),
        "match-days": (
            _run_match_day_pipeline,
            ["--data", "--lists", "--table", *date_flags, *detector_flags],
        ),
        "backfill": (
            _backfill,
            ["--data", "--folder", "first", "last", *detector_flags],
        ),
        "stream": (
            _stream,
            ["stream", "--data", "--arrivals", "--folder", "--season", *stream_flags],
        ),
        "query": (_query, ["name", "--data", "--output"]),
    }
    parser = argparse.ArgumentParser(prog="flowsurge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in flags:
            subparser.add_argument(flag, **arguments[flag])
    return parser
