"""End-to-end pipeline that runs the publisher, processor and dashboard concurrently."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txmetrics.plans.dashboard.refresh import (
    DashboardInputs,
    EventClock,
    flatten_panels,
    refresh_panels,
)
from txmetrics.session import compute_task_count
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import load
from txmetrics.sources.topics import FolderTopic
from txmetrics.streaming.live_feed import REFRESH_INTERVAL, repeating
from txmetrics.streaming.processor import ProgressLog, start_outputs
from txmetrics.streaming.publishing import (
    PUBLISH_INTERVAL,
    replay_requests,
    start_publishing,
)
from txmetrics.streaming.replay import replay_settings
from txmetrics.streaming.sinks import StreamSettings, running

logger = logging.getLogger(__name__)

_ACCOUNTS_PER_TASK = 250_000


@contextmanager
def monitoring(
    requests: DataFrame,
    accounts: DataFrame,
    topic: FolderTopic,
    settings: StreamSettings,
    show: Callable[[list[Row]], None],
    refresh_every: timedelta = REFRESH_INTERVAL,
    publish_every: timedelta = PUBLISH_INTERVAL,
) -> Iterator[list[StreamingQuery]]:
    """Publish and process the `requests` stream and refresh the panels while the block runs.

    `show` receives the rows of all panels, computed by event time from committed output only;
    there are no rows before the first commit. Yields the running queries, publisher first.
    """
    spark = requests.sparkSession
    StoragePath(spark, topic.path).make_folder()
    publisher_settings = replace(settings, trigger=publish_every)
    publisher_query = start_publishing(requests, accounts, topic, publisher_settings)
    with running(
        chain([publisher_query], start_outputs(topic.read_stream(spark), settings))
    ) as queries:
        clock = EventClock()
        progress = ProgressLog(queries)

        def refresh() -> None:
            progress.report()
            show(_build_panel_lines(spark, settings, clock).collect())

        with repeating(spark, refresh, refresh_every):
            yield queries
        progress.report()


def _build_panel_lines(
    spark: SparkSession, settings: StreamSettings, clock: EventClock
) -> DataFrame:
    inputs = DashboardInputs.below(settings.output_base)
    return flatten_panels(spark, refresh_panels(spark, inputs, event_clock=clock))


def _log_lines(lines: list[Row]) -> None:
    logger.info("the dashboard has %d lines", len(lines))


def live_transfer_monitoring(
    spark: SparkSession,
    data_dir: str,
    show: Callable[[list[Row]], None] = _log_lines,
    refresh_every: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Replay requests day by day through the full pipeline and return the final dashboard rows.

    Only registered accounts can be published, so their count sets the processor's parallelism.
    """
    settings = replay_settings(spark, live=True)
    replay = replay_requests(spark, data_dir)
    accounts = load(spark, data_dir, "accounts")
    topic = FolderTopic(settings.output("topic"))
    settings = replace(
        settings,
        partitions=compute_task_count(spark, accounts.count(), _ACCOUNTS_PER_TASK),
    )
    with monitoring(
        replay.stream, accounts, topic, settings, show, refresh_every, settings.trigger
    ) as (publisher_query, *output_queries):
        for _ in replay.deliveries():
            publisher_query.processAllAvailable()
        for query in output_queries:
            query.processAllAvailable()
    return _build_panel_lines(spark, settings, EventClock())
