"""Shared CLI options and helpers that build objects from the parsed arguments."""

import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txmetrics.functions.scores import Thresholds
from txmetrics.plans.ingest.publishing import Publisher
from txmetrics.session import build_session
from txmetrics.sources.tables import save
from txmetrics.sources.topics import FolderTopic, KafkaTopic, Topic

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


class Commands:
    """Registry of a parser's subcommands. Each handler takes the parsed arguments."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._parsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        """Register a command, using its docstring as help text, and return its subparser."""
        parser = self._parsers.add_parser(
            name, help=get_doc_summary(command), description=command.__doc__
        )
        parser.add_argument(
            "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
        )
        parser.add_argument(
            "--partitions",
            type=int,
            help="of shuffles; a stream's checkpoint keeps the number",
        )
        parser.set_defaults(command=command)
        return parser

    def add_group(self, name: str, description: str) -> "Commands":
        """Register a group of nested subcommands."""
        return Commands(
            self._parsers.add_parser(name, help=description, description=description)
        )


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def duration(text: str) -> timedelta:
    """Parse a duration such as `10s`, `5m` or `10 minutes`."""
    match = re.fullmatch(
        r"(\d+(?:\.\d+)?) *(s|m|h|d|seconds?|minutes?|hours?|days?)", text
    )
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a duration like 10s, 5m, 3h or 7d")
    return timedelta(**{_DURATION_UNITS[match[2][0]]: float(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry given as `key=value`."""
    key, value = text.split("=", 1)
    return key, value


def session(args: Namespace) -> SparkSession:
    overrides = (
        {"spark.sql.shuffle.partitions": str(args.partitions)}
        if args.partitions
        else {}
    )
    return build_session(
        f"txmetrics-{args.command.__name__}", dict(args.conf) | overrides
    )


def table(args: Namespace, path: str, schema: StructType) -> DataFrame:
    return session(args).read.schema(schema).parquet(path)


def add_topic(parser: ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--topic-folder", help="a Parquet folder that stands for the topic"
    )
    topic_group.add_argument("--kafka-topic")
    parser.add_argument("--kafka-servers", metavar="HOST:PORT,...")


def topic(args: Namespace, max_batch: int | None = None) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder, max_batch)
    if not args.kafka_servers:
        raise SystemExit("--kafka-topic needs --kafka-servers")
    return KafkaTopic(args.kafka_servers, args.kafka_topic, max_batch)


def add_publisher(parser: ArgumentParser) -> None:
    for name, default in asdict(Publisher()).items():
        parser.add_argument(f"--{name.replace('_', '-')}", default=default)


def build_publisher(args: Namespace) -> Publisher:
    return Publisher(args.msg_entity, args.app_type, args.tx_type)


def add_requests(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="Parquet table of transfer requests"
    )
    parser.add_argument("--accounts", required=True, help="Parquet table of accounts")


def add_threshold_args(parser: ArgumentParser) -> None:
    for name, default in asdict(Thresholds()).items():
        parser.add_argument(f"--{name}", type=float, default=default, metavar="SCORE")


def thresholds(args: Namespace) -> Thresholds:
    return Thresholds(args.medium, args.high)


def add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to a new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="without --save, rows to print"
    )


def save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        save(result, args.save)
    else:
        result.show(args.rows, truncate=40)
