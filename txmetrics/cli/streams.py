"""CLI commands for streaming jobs. Each job resumes from its checkpoint on restart."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, Row

from txmetrics.cli import options
from txmetrics.horizons import SLIDING_WINDOWS, TRIGGER_INTERVAL, WATERMARK_DELAY
from txmetrics.plans.ingest.parsing import parse_message_legs, parse_valid_transfers
from txmetrics.schemas import (
    ACCOUNTS_SCHEMA,
    ACTIVITY_LOG_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    TRANSFER_REQUESTS_SCHEMA,
)
from txmetrics.sources.outputs import read_lifetime
from txmetrics.sources.scratch import temporary_scratch
from txmetrics.sources.topics import FolderTopic, stream_parquet
from txmetrics.streaming.activity import start_timeline
from txmetrics.streaming.alerts import start_baseline_alerts, start_running_alerts
from txmetrics.streaming.fraud import start_fraud_scoring
from txmetrics.streaming.lifetime import start_lifetime_upserts
from txmetrics.streaming.live_feed import REFRESH_INTERVAL
from txmetrics.streaming.monitoring import monitoring
from txmetrics.streaming.processor import run_processor
from txmetrics.streaming.publishing import PUBLISH_INTERVAL, start_publishing
from txmetrics.streaming.quarantine import start_quarantine
from txmetrics.streaming.recovery import rebuild_outputs, repair_rebuilt_windows
from txmetrics.streaming.returns import start_return_matching
from txmetrics.streaming.sessions import start_sessions
from txmetrics.streaming.sinks import StreamSettings, await_termination
from txmetrics.streaming.transfers import start_balances, start_deduplication
from txmetrics.streaming.windows import WINDOW_JOBS


def process(args: Namespace) -> None:
    """Stream a topic into window metrics, the lifetime snapshot and the activity log."""
    horizons = [horizon for horizon in SLIDING_WINDOWS if horizon.name in args.horizons]
    run_processor(
        _read_topic_stream(args),
        _build_stream_settings(args),
        horizons,
        WINDOW_JOBS[args.window_state],
    )


def rebuild(args: Namespace) -> None:
    """Rebuild the processor's outputs from archived messages so `process` can resume from them."""
    rebuild_outputs(
        options.table(args, args.messages, TOPIC_RECORD_SCHEMA),
        args.until,
        _build_stream_settings(args),
    )


def mend(args: Namespace) -> None:
    """Merge legs streamed since a rebuild into the windows that the rebuild already closed."""
    for name, count in repair_rebuilt_windows(
        options.session(args), _build_stream_settings(args)
    ).items():
        print(f"{name}: {count} repaired windows")


def monitor(args: Namespace) -> None:
    """Publish incoming requests, process them and print the dashboard concurrently."""

    def print_rows(rows: list[Row]) -> None:
        for row in sorted(rows, key=lambda row: row[:2]):
            print(*row, sep="\t")

    accounts = options.table(args, args.accounts, ACCOUNTS_SCHEMA)
    topic = FolderTopic(args.topic_folder)
    with monitoring(
        _read_request_stream(args),
        accounts,
        topic,
        _build_stream_settings(args),
        print_rows,
        args.every,
    ) as queries:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass


def publish(args: Namespace) -> None:
    """Validate incoming requests against current balances, then settle and publish funded ones."""
    accounts = options.table(args, args.accounts, ACCOUNTS_SCHEMA)
    topic = options.topic(args)
    publisher = options.build_publisher(args)
    await_termination(
        start_publishing(
            _read_request_stream(args),
            accounts,
            topic,
            _build_stream_settings(args),
            publisher,
        )
    )


def alerts(args: Namespace) -> None:
    """Raise alerts against a static baseline of lifetime averages loaded at startup."""
    legs = parse_message_legs(_read_topic_stream(args))
    spark = options.session(args)
    snapshots = read_lifetime(spark, args.lifetime)
    if snapshots.isEmpty():
        raise SystemExit(
            f"{args.lifetime} holds no averages, so no alert could be raised"
        )
    with temporary_scratch(spark):
        await_termination(
            start_baseline_alerts(
                legs, snapshots, _build_stream_settings(args), options.thresholds(args)
            )
        )


def balances(args: Namespace) -> None:
    """Maintain a running balance for each account."""
    transfers = parse_valid_transfers(_read_topic_stream(args))
    await_termination(
        start_balances(
            transfers,
            options.table(args, args.accounts, ACCOUNTS_SCHEMA),
            _build_stream_settings(args),
        )
    )


def dedup(args: Namespace) -> None:
    """Deduplicate redelivered transfers so that each is written once."""
    await_termination(
        start_deduplication(
            parse_valid_transfers(_read_topic_stream(args)),
            _build_stream_settings(args),
        )
    )


def fraud(args: Namespace) -> None:
    """Predict each transfer's fraud probability with a model saved by `train`."""
    await_termination(
        start_fraud_scoring(
            parse_message_legs(_read_topic_stream(args)),
            args.model,
            _build_stream_settings(args),
        )
    )


def quarantine(args: Namespace) -> None:
    """Quarantine invalid messages with their rejection reason."""
    await_termination(
        start_quarantine(_read_topic_stream(args), _build_stream_settings(args))
    )


def returns(args: Namespace) -> None:
    """Match transfers to return transfers of the same amount within three hours."""
    await_termination(
        start_return_matching(
            parse_valid_transfers(_read_topic_stream(args)),
            _build_stream_settings(args),
        )
    )


def running(args: Namespace) -> None:
    """Stream the activity log and raise alerts against each user's running average."""
    log = stream_parquet(options.session(args), args.log, ACTIVITY_LOG_SCHEMA)
    await_termination(
        start_running_alerts(
            log, _build_stream_settings(args), options.thresholds(args)
        )
    )


def sessions(args: Namespace) -> None:
    """Group each sender's transfers into session windows."""
    await_termination(
        start_sessions(
            parse_valid_transfers(_read_topic_stream(args)),
            _build_stream_settings(args),
        )
    )


def timeline(args: Namespace) -> None:
    """Write per-second leg counts and volume."""
    await_termination(
        start_timeline(
            parse_message_legs(_read_topic_stream(args)), _build_stream_settings(args)
        )
    )


def totals(args: Namespace) -> None:
    """Upsert lifetime totals, writing only the users changed by each micro-batch."""
    await_termination(
        start_lifetime_upserts(
            parse_message_legs(_read_topic_stream(args)), _build_stream_settings(args)
        )
    )


def register(commands: options.Commands) -> None:
    """Register the streaming commands and their options."""
    horizon_names = [horizon.name for horizon in SLIDING_WINDOWS]
    parser = _add_command(commands, process)
    parser.add_argument(
        "--horizons", nargs="*", choices=horizon_names, default=horizon_names
    )
    parser.add_argument(
        "--window-state",
        choices=WINDOW_JOBS,
        default="panes",
        help="fixed for a checkpoint's life",
    )

    parser = commands.add("rebuild", rebuild)
    parser.add_argument(
        "--messages", required=True, help="Parquet table of topic records"
    )
    parser.add_argument(
        "--until", required=True, type=options.instant, help="time of hand-over"
    )
    _add_path_args(parser)
    _add_path_args(commands.add("mend", mend))

    parser = commands.add("monitor", monitor)
    options.add_requests(parser)
    parser.add_argument("--topic-folder", required=True)
    parser.add_argument("--every", type=options.duration, default=REFRESH_INTERVAL)
    _add_path_args(parser)
    parser.add_argument("--trigger", type=options.duration, default=TRIGGER_INTERVAL)

    stream_commands = commands.add_group(
        "stream", "Run one of the other streaming jobs."
    )
    parser = _add_command(stream_commands, alerts)
    parser.add_argument(
        "--lifetime", required=True, help="folder of lifetime snapshots"
    )
    options.add_threshold_args(parser)
    _add_command(stream_commands, balances).add_argument(
        "--accounts", required=True, help="the opening balances"
    )
    _add_command(stream_commands, fraud).add_argument(
        "--model", required=True, metavar="FOLDER"
    )
    for command in (dedup, quarantine, returns, sessions, timeline, totals):
        _add_command(stream_commands, command)

    parser = stream_commands.add("publish", publish)
    for add_args in (
        options.add_requests,
        options.add_topic,
        options.add_publisher,
        _add_settings,
    ):
        add_args(parser)
    parser.set_defaults(trigger=PUBLISH_INTERVAL)

    parser = stream_commands.add("running", running)
    parser.add_argument("--log", required=True, help="the processor's activity log")
    _add_settings(parser)
    options.add_threshold_args(parser)


def _add_command(
    commands: options.Commands, command: Callable[[Namespace], None]
) -> ArgumentParser:
    parser = commands.add(command.__name__, command)
    options.add_topic(parser)
    parser.add_argument(
        "--max-batch", type=int, help="most Kafka records, or files, in one batch"
    )
    _add_settings(parser)
    return parser


def _add_path_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output-base", required=True)
    parser.add_argument("--checkpoint-base", required=True)
    parser.add_argument("--watermark", type=options.duration, default=WATERMARK_DELAY)
    parser.set_defaults(once=False, trigger=TRIGGER_INTERVAL)


def _add_settings(parser: ArgumentParser) -> None:
    _add_path_args(parser)
    parser.add_argument("--trigger", type=options.duration, default=TRIGGER_INTERVAL)
    parser.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )


def _read_topic_stream(args: Namespace) -> DataFrame:
    return options.topic(args, args.max_batch).read_stream(options.session(args))


def _read_request_stream(args: Namespace) -> DataFrame:
    return stream_parquet(
        options.session(args), args.requests, TRANSFER_REQUESTS_SCHEMA
    )


def _build_stream_settings(args: Namespace) -> StreamSettings:
    trigger = None if args.once else args.trigger
    return StreamSettings(
        args.output_base, args.checkpoint_base, trigger, args.watermark
    )
