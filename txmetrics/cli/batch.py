"""CLI commands for batch jobs on stored tables."""

import inspect
import time
from argparse import Namespace
from dataclasses import asdict, fields
from datetime import UTC, date, datetime

from txmetrics import schemas
from txmetrics.catalog import find_jobs
from txmetrics.cli import options
from txmetrics.horizons import SLIDING_WINDOWS, WATERMARK_DELAY
from txmetrics.plans.alerts.scoring import flag_messages
from txmetrics.plans.dashboard.panels import LOOKBACK
from txmetrics.plans.dashboard.refresh import DashboardInputs, refresh_panels
from txmetrics.plans.ingest.publishing import publish_funded
from txmetrics.plans.metrics.windows import is_late, rebuild_windows, repair_windows
from txmetrics.plans.upkeep.compaction import compact
from txmetrics.plans.upkeep.files import PROCESSOR_OUTPUTS, audit_outputs
from txmetrics.sources.outputs import LOG_OUTPUT, read_log, window_output
from txmetrics.sources.scratch import temporary_scratch
from txmetrics.streaming.fraud import train_scorer
from txmetrics.streaming.live_feed import REFRESH_INTERVAL


def publish(args: Namespace) -> None:
    """Validate transfer requests against accounts and publish those with sufficient funds."""
    topic = options.topic(args)
    publish_funded(
        options.table(args, args.requests, schemas.TRANSFER_REQUESTS_SCHEMA),
        options.table(args, args.accounts, schemas.ACCOUNTS_SCHEMA),
        topic,
        options.build_publisher(args),
    )


def flag(args: Namespace) -> None:
    """Flag archived messages whose amount is unusually large for the sender or receiver."""
    records = options.table(args, args.messages, schemas.TOPIC_RECORD_SCHEMA)
    with temporary_scratch(records.sparkSession):
        options.save_or_show(flag_messages(records, options.thresholds(args)), args)


def dashboard(args: Namespace) -> None:
    """Print all dashboard panels, once or at a refresh interval."""
    inputs = _build_dashboard_inputs(args)
    spark = options.session(args)
    thresholds = options.thresholds(args)
    while True:
        now = None if args.at_end_of_log else args.now or datetime.now(UTC)
        panels = refresh_panels(
            spark, inputs, now, args.lookback, thresholds, args.newest_files
        )
        if not panels:
            print("The activity log is still empty.")
        for name, panel in panels.items():
            print(name)
            sort_keys = [
                column
                for column in ("window_name", "line_no")
                if column in panel.columns
            ]
            (panel.orderBy(*sort_keys) if sort_keys else panel).show(
                args.rows, truncate=40
            )
        if args.every is None:
            return
        time.sleep(args.every.total_seconds())


def audit(args: Namespace) -> None:
    """Report whether each output directory has files, with readable file and row counts."""
    options.save_or_show(
        audit_outputs(options.session(args), args.output_base, args.names), args
    )


def backfill(args: Namespace) -> None:
    """Rebuild all window metrics from archived messages, overwriting existing output."""
    records = options.table(args, args.messages, schemas.TOPIC_RECORD_SCHEMA)
    with temporary_scratch(records.sparkSession):
        rebuild_windows(records, args.output_base)


def repair(args: Namespace) -> None:
    """Correct one horizon's stored windows for late-arriving legs in the activity log."""
    horizon = next(
        horizon for horizon in SLIDING_WINDOWS if horizon.name == args.horizon
    )
    log = read_log(
        options.session(args), args.log or f"{args.output_base}/{LOG_OUTPUT}"
    )
    windows_dir = f"{args.output_base}/{window_output(horizon)}"
    options.save_or_show(
        repair_windows(windows_dir, log, horizon, is_late(args.watermark)), args
    )


def compact_log(args: Namespace) -> None:
    """Compact the activity log, or one date of it, into a table partitioned by ingestion date."""
    compact(
        options.table(args, args.log, schemas.ACTIVITY_LOG_SCHEMA),
        args.table,
        args.date,
    )


def train(args: Namespace) -> None:
    """Train a fraud model on the activity log and labels, and save it for `stream fraud`."""
    log = options.table(args, args.log, schemas.ACTIVITY_LOG_SCHEMA)
    with temporary_scratch(log.sparkSession):
        train_scorer(
            log,
            options.table(args, args.labels, schemas.FRAUD_LABELS_SCHEMA),
            args.model,
        )


def run(args: Namespace) -> None:
    """Run a job with its default settings on the tables in a data directory."""
    job = find_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"unknown job {args.job}; `txmetrics jobs` lists them")
    job_kwargs = {"output": args.output} if args.output else {}
    if not job_kwargs.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no --output; --save keeps its result")
    spark = options.session(args)
    with temporary_scratch(spark):
        options.save_or_show(job(spark, args.data_dir, **job_kwargs), args)


def list_jobs(_: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in find_jobs().items():
        print(f"{name}: {options.get_doc_summary(job)}")


def register_commands(commands: options.Commands) -> None:
    """Register the batch commands and their options."""
    parser = commands.add("publish", publish)
    options.add_topic(parser)
    options.add_requests(parser)
    options.add_publisher(parser)

    parser = commands.add("flag", flag)
    parser.add_argument(
        "--messages", required=True, help="Parquet table of topic records"
    )
    options.add_threshold_args(parser)
    options.add_output_args(parser)

    parser = commands.add("dashboard", dashboard)
    parser.add_argument(
        "--output-base", help="the processor's; stands for the next three"
    )
    for field in fields(DashboardInputs):
        parser.add_argument(f"--{field.name}", metavar="FOLDER")
    time_group = parser.add_mutually_exclusive_group()
    time_group.add_argument(
        "--now", type=options.instant, help="instead of the wall clock"
    )
    time_group.add_argument(
        "--at-end-of-log", action="store_true", help="take its newest row as now"
    )
    parser.add_argument("--lookback", type=options.duration, default=LOOKBACK)
    parser.add_argument(
        "--every", type=options.duration, nargs="?", const=REFRESH_INTERVAL
    )
    parser.add_argument(
        "--newest-files", type=int, help="most files to open per output folder"
    )
    parser.add_argument(
        "--rows", type=int, default=120, help="most lines to print per panel"
    )
    options.add_threshold_args(parser)

    parser = commands.add("audit", audit)
    parser.add_argument("--output-base", required=True)
    parser.add_argument(
        "--names", nargs="+", default=PROCESSOR_OUTPUTS, help="folders below it"
    )
    options.add_output_args(parser)

    parser = commands.add("backfill", backfill)
    parser.add_argument(
        "--messages", required=True, help="Parquet table of topic records"
    )
    parser.add_argument("--output-base", required=True)

    parser = commands.add("repair", repair)
    parser.add_argument("--output-base", required=True)
    parser.add_argument(
        "--horizon",
        required=True,
        choices=[horizon.name for horizon in SLIDING_WINDOWS],
    )
    parser.add_argument("--log", help="if it is not the one below the output base")
    parser.add_argument("--watermark", type=options.duration, default=WATERMARK_DELAY)
    options.add_output_args(parser)

    parser = commands.add("compact", compact_log)
    parser.add_argument("--log", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument("--date", type=date.fromisoformat)

    parser = commands.add("train", train)
    parser.add_argument("--log", required=True)
    parser.add_argument("--labels", required=True, help="Parquet table of verdicts")
    parser.add_argument(
        "--model", required=True, help="a new folder to save the model in"
    )

    parser = commands.add("run", run)
    parser.add_argument("job")
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output", help="where a job that writes a table or model keeps it"
    )
    options.add_output_args(parser)

    commands.add("jobs", list_jobs)


def _build_dashboard_inputs(args: Namespace) -> DashboardInputs:
    names = [field.name for field in fields(DashboardInputs)]
    paths = asdict(DashboardInputs.below(args.output_base)) if args.output_base else {}
    paths |= {name: getattr(args, name) for name in names if getattr(args, name)}
    if len(paths) < len(names):
        raise SystemExit(
            "give --output-base, or all of --log, --lifetime and --windows"
        )
    return DashboardInputs(**paths)
