"""Refresh all dashboard panels from the stored outputs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.scores import DEFAULT_THRESHOLDS, Thresholds
from txmetrics.functions.times import format_iso_seconds, utc_date
from txmetrics.operators.ranking import get_max_timestamp
from txmetrics.plans.dashboard import panels
from txmetrics.schemas import DOUBLE, STRING, LONG, build_schema
from txmetrics.session import run_concurrently
from txmetrics.sources import outputs
from txmetrics.sources.paths import StoragePath
from txmetrics.sources.tables import empty, table_path

PANEL_LINES_SCHEMA = build_schema(
    panel=STRING, line_no=LONG, label=STRING, figure=DOUBLE
)


@dataclass(frozen=True)
class DashboardInputs:
    """Paths to the activity log, lifetime snapshots and window metrics."""

    log: str
    lifetime: str
    windows: str

    @classmethod
    def below(cls, output_base: str) -> "DashboardInputs":
        """Build the input paths from the processor's output directories under `output_base`."""
        return cls(
            log=f"{output_base}/{outputs.LOG_OUTPUT}",
            lifetime=f"{output_base}/{outputs.LIFETIME_OUTPUT}",
            windows=f"{output_base}/{outputs.WINDOWS_OUTPUT}",
        )


class EventClock:
    """Tracks the latest event time incrementally to avoid a full log scan on every refresh.

    The log is partitioned by ingestion date, and any partition may contain the latest event. The
    clock caches each partition's max event time and rescans only partitions still being written.
    """

    def __init__(self) -> None:
        self._newest: dict[date, int] = {}

    def view(self, log: DataFrame) -> tuple[DataFrame, Column]:
        """Return the log without `ingested_at`, along with its latest event time.

        `ingest_date` is replaced with the date of the partition's latest event, so that time
        filters can still prune partitions.
        """
        log = log.drop("ingested_at")
        if "ingest_date" not in log.columns:
            return log, get_max_timestamp(log, "event_time")
        ingest_date = F.col("ingest_date")
        active_partitions = (
            log.filter(ingest_date >= max(self._newest)) if self._newest else log
        )
        self._newest |= (
            active_partitions.groupBy(ingest_date)
            .agg(F.unix_micros(F.max("event_time")))
            .collect()
        )
        latest_by_date = F.map_from_arrays(
            F.lit([*self._newest]), F.lit([*self._newest.values()])
        )
        latest_by_date = latest_by_date.cast("map<date, long>")
        latest_time = F.timestamp_micros(F.array_max(F.map_values(latest_by_date)))
        return (
            log.withColumn(
                "ingest_date", utc_date(F.timestamp_micros(latest_by_date[ingest_date]))
            ),
            latest_time,
        )


def refresh_panels(
    spark: SparkSession,
    inputs: DashboardInputs,
    now: datetime | None = None,
    lookback: timedelta = panels.LOOKBACK,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    newest_files: int | None = None,
    event_clock: EventClock | None = None,
) -> dict[str, DataFrame]:
    """Return each panel's full DataFrame keyed by name, or an empty dict if the log is empty.

    `now` defaults to the log's latest timestamp. Unreadable files and missing directories are
    treated as empty. Each input's files are listed once, during this call, so all panels show a
    consistent state even if the processor writes more data before they are rendered.

    Older log partitions and window batches are skipped once the panels have enough rows.
    `newest_files` limits the files opened from the log and from each horizon's directory, which
    is faster but may miss rows. Snapshots are always read in full.

    With an `event_clock`, no panel depends on processing time or generated IDs: legs are ordered
    by `event_time` and omit `tx_id`, and windows are ordered by `window_end`.
    """
    log = outputs.read_log(spark, inputs.log, newest_files)
    snapshots = outputs.read_lifetime(spark, inputs.lifetime)
    latest_partition = _get_latest_nonempty_partition(
        log, StoragePath(spark, inputs.log)
    )
    if latest_partition is None:
        return {}
    if event_clock:
        log, latest_time = event_clock.view(log.drop("tx_id"))
    else:
        if latest_partition.filter(F.col("ingested_at").isNotNull()).isEmpty():
            # All files use the schema without `ingested_at`.
            log = latest_partition = log.drop("ingested_at")
        latest_time = (
            get_max_timestamp(latest_partition, panels.get_time_column(log))
            if now is None
            else None
        )
    as_of = latest_time if now is None else F.lit(now)
    recent_log = panels.get_recent_or_latest(log, as_of, lookback)
    users = panels.get_latest_users(log, as_of)
    user_filter = panels.build_user_filter(users)
    windows = _read_latest_windows(spark, inputs.windows, user_filter, newest_files)
    if event_clock:
        windows = windows.withColumn("processed_at", F.col("window_end"))
    return {
        "activity_kpis": panels.compute_kpis(recent_log),
        "activity_timeline": panels.build_time_series(recent_log),
        "volume_by_direction": panels.rank_directions(recent_log),
        "top_users_by_volume": panels.rank_users(recent_log),
        "activity_feed": panels.get_latest_legs(recent_log),
        "last_active_users": users,
        "scored_feed": panels.get_latest_scored_legs(
            log, snapshots, user_filter, as_of, thresholds=thresholds
        ),
        "window_feed": panels.get_latest_windows(windows, user_filter),
    }


def flatten_panels(
    spark: SparkSession, panels_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the panels into one long-format table with each row's label and primary metric."""
    has_tx_id = any("tx_id" in panel.columns for panel in panels_by_name.values())
    label_and_metric = {
        "activity_timeline": (format_iso_seconds("bucket_start"), "volume"),
        "volume_by_direction": ("direction", "volume"),
        "top_users_by_volume": ("user_id", "volume"),
        "activity_feed": ("tx_id" if has_tx_id else "user_id", "amount"),
        "last_active_users": ("user_id", F.lit(None)),
        "scored_feed": ("user_id", "score"),
        "window_feed": ("user_id", "total_amount"),
    }
    tables = [empty(spark, PANEL_LINES_SCHEMA)]
    for name, panel in panels_by_name.items():
        title = (
            F.concat(F.lit(f"{name}/"), "window_name")
            if name == "window_feed"
            else F.lit(name)
        )
        if name == "activity_kpis":
            tables.append(panel.select(title, _unpivot_metrics(panel)))
        else:
            tables.append(panel.select(title, "line_no", *label_and_metric[name]))
    return reduce(DataFrame.union, tables)


def _get_latest_nonempty_partition(
    log: DataFrame, log_dir: StoragePath
) -> DataFrame | None:
    """Return the latest non-empty partition, the full log if unpartitioned, or None if empty."""
    partition_names = (
        log_dir.matches("ingest_date=*") if "ingest_date" in log.columns else []
    )
    partitions = (
        log.filter(F.col("ingest_date") == name.partition("=")[2])
        for name in reversed(partition_names)
    )
    return next((df for df in chain(partitions, [log]) if not df.isEmpty()), None)


def _read_latest_windows(
    spark: SparkSession, windows_dir: str, user_filter: Column, newest_files: int | None
) -> DataFrame:
    """Read enough windows to fill the panel, from a single table or per-horizon subdirectories."""
    horizon_dirs = outputs.list_horizon_folders(spark, windows_dir)
    if not horizon_dirs:
        return panels.get_window_table_tail(
            outputs.read_windows(spark, windows_dir), user_filter
        )

    def read_horizon(horizon_dir: str) -> DataFrame:
        if newest_files is None and StoragePath(spark, horizon_dir).last_match(
            "processed_date=*"
        ):
            return panels.read_window_output_tail(spark, horizon_dir, user_filter)
        return outputs.read_windows(spark, horizon_dir, newest_files)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(read_horizon, path) for path in horizon_dirs]
        ),
    )


def _unpivot_metrics(metrics: DataFrame) -> Column:
    metric_structs = [
        F.struct(
            F.lit(line_no).alias("line_no"),
            F.lit(name).alias("label"),
            F.col(name).cast("double").alias("figure"),
        )
        for line_no, name in enumerate(metrics.columns, start=1)
    ]
    return F.inline(F.array(*metric_structs))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all panels as of the latest timestamp in the log under `data_dir`."""
    inputs = DashboardInputs(
        log=table_path(data_dir, "activity_log"),
        lifetime=table_path(data_dir, "lifetime_snapshots"),
        windows=table_path(data_dir, "stored_windows"),
    )
    return flatten_panels(spark, refresh_panels(spark, inputs))
