"""Refresh the scored feed from the output directories while the stream is writing to them."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import timedelta
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from txmetrics.plans.alerts.scoring import SCORE_COLUMNS
from txmetrics.plans.dashboard.panels import (
    build_user_filter,
    get_latest_users,
    get_latest_scored_legs,
)
from txmetrics.plans.dashboard.refresh import EventClock
from txmetrics.plans.ingest.parsing import parse_message_legs
from txmetrics.schemas import LEG_COLUMNS
from txmetrics.sources.outputs import (
    LIFETIME_OUTPUT,
    LOG_OUTPUT,
    read_lifetime,
    read_log,
)
from txmetrics.streaming.activity import start_activity_log
from txmetrics.streaming.lifetime import start_lifetime_snapshot
from txmetrics.streaming.replay import replay_settings, replay_topic
from txmetrics.streaming.sinks import running

logger = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(seconds=5)


def read_scored_feed(
    spark: SparkSession, output_base: str, clock: EventClock | None = None
) -> DataFrame:
    """Build the scored feed by event time from the processor's committed output.

    The feed is empty before the first commit and never reads partial files or snapshots.
    If `clock` is reused across refreshes, completed log date partitions are read only when needed.
    """
    log = read_log(spark, f"{output_base}/{LOG_OUTPUT}")
    required_columns = [
        name for name in log.columns if name in (*LEG_COLUMNS, "ingest_date")
    ]
    legs, end_time = (clock or EventClock()).view(log.select(required_columns))
    snapshot = read_lifetime(spark, f"{output_base}/{LIFETIME_OUTPUT}")
    feed = get_latest_scored_legs(
        legs, snapshot, build_user_filter(get_latest_users(legs, end_time)), end_time
    )
    return feed.select("line_no", *LEG_COLUMNS, *SCORE_COLUMNS)


def watch_scored_feed(
    spark: SparkSession,
    output_base: str,
    show: Callable[[list[Row]], None],
    every: timedelta = REFRESH_INTERVAL,
) -> AbstractContextManager[None]:
    """Return a context manager that periodically passes the feed's rows to `show`."""
    clock = EventClock()
    return repeating(
        spark,
        lambda: show(sorted(read_scored_feed(spark, output_base, clock).collect())),
        every,
    )


@contextmanager
def repeating(
    spark: SparkSession, refresh: Callable[[], None], every: timedelta
) -> Iterator[None]:
    """Call `refresh` in a background thread, immediately and then after each delay of `every`.

    Refreshing stops when the block exits, and any exception from `refresh` is raised then.
    """
    stop_event = Event()

    def run_refresh_loop() -> None:
        while True:
            refresh()
            if stop_event.wait(every.total_seconds()):
                return

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_refresh_loop))
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def _log_lines(lines: list[Row]) -> None:
    logger.info("the scored feed has %d lines", len(lines))


def live_scored_feed(
    spark: SparkSession,
    data_dir: str,
    show: Callable[[list[Row]], None] = _log_lines,
    every: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Refresh the scored feed while replaying the archived topic, and return the final feed."""
    settings = replay_settings(spark, live=True)
    replay = replay_topic(spark, data_dir)
    legs = parse_message_legs(replay.stream)
    output_queries = (
        start_query(legs, settings)
        for start_query in (start_activity_log, start_lifetime_snapshot)
    )
    with watch_scored_feed(spark, settings.output_base, show, every), running(
        output_queries
    ) as queries:
        for _ in replay.deliveries():
            for query in queries:
                query.processAllAvailable()
    return read_scored_feed(spark, settings.output_base)
