"""Schemas for the messages and for every table that the jobs read or write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()

SENT = "sent"
RECEIVED = "received"

# Metrics are keyed by user and direction. All null user_ids are treated as a single user.
USER_KEY = ("user_id", "direction")

# Uniquely identifies a message within its topic.
MESSAGE_KEY = ("msg_partition", "msg_offset")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TOPIC_RECORD_SCHEMA = build_schema(
    msg_partition=LONG, msg_offset=LONG, kafka_ts=TIMESTAMP, msg_value=BINARY
)

# The ten JSON fields of a transfer message, in wire order.
MESSAGE_SCHEMA = build_schema(
    msg_entity=STRING,
    app_type=STRING,
    send_entity=STRING,
    receive_entity=STRING,
    send_id=STRING,
    receive_id=STRING,
    amount=DOUBLE,
    date=STRING,
    tx_type=STRING,
    tx_id=STRING,
)

ACTIVITY_LOG_SCHEMA = build_schema(
    user_id=STRING,
    direction=STRING,
    counterparty=STRING,
    amount=DOUBLE,
    event_time=TIMESTAMP,
    tx_id=STRING,
    send_entity=STRING,
    receive_entity=STRING,
    tx_type=STRING,
    ingested_at=TIMESTAMP,
)

# The stored log, partitioned by the UTC date of ingested_at.
PARTITIONED_LOG_SCHEMA = StructType(
    [*ACTIVITY_LOG_SCHEMA, StructField("ingest_date", DateType())]
)

# The columns that describe a leg in alerts and feature tables.
LEG_COLUMNS = ("user_id", "direction", "counterparty", "amount", "event_time", "tx_id")

# The columns that describe a transfer, represented by its sent leg.
TRANSFER_COLUMNS = ("user_id", "counterparty", "amount", "event_time", "tx_id")

ALERTS_SCHEMA = build_schema(
    msg_partition=LONG,
    msg_offset=LONG,
    **{name: ACTIVITY_LOG_SCHEMA[name].dataType for name in LEG_COLUMNS},
    lifetime_avg_amount=DOUBLE,
    score=DOUBLE,
    severity=STRING,
)

LIFETIME_SNAPSHOT_SCHEMA = build_schema(
    user_id=STRING,
    direction=STRING,
    lifetime_avg_amount=DOUBLE,
    lifetime_tx_count=LONG,
    lifetime_total_amount=DOUBLE,
    lifetime_distinct_counterparties=LONG,
    processed_at=TIMESTAMP,
)

WINDOW_METRICS_SCHEMA = build_schema(
    user_id=STRING,
    direction=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    avg_amount=DOUBLE,
    tx_count=LONG,
    total_amount=DOUBLE,
    distinct_counterparties=LONG,
    window_name=STRING,
    processed_at=TIMESTAMP,
)

# Archived window metrics, with the window bounds nested in a struct column.
STORED_WINDOWS_SCHEMA = build_schema(
    user_id=STRING,
    direction=STRING,
    time_window=build_schema(start_ts=TIMESTAMP, end_ts=TIMESTAMP),
    avg_amount=DOUBLE,
    tx_count=LONG,
    total_amount=DOUBLE,
    distinct_counterparties=LONG,
    window_name=STRING,
    processed_at=TIMESTAMP,
)

ACCOUNTS_SCHEMA = build_schema(account_id=STRING, bank=STRING, balance=DOUBLE)

TRANSFER_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    send_id=STRING,
    receive_id=STRING,
    amount=DOUBLE,
    requested_at=TIMESTAMP,
    tx_id=STRING,
)

FRAUD_LABELS_SCHEMA = build_schema(tx_id=STRING, is_fraud=BooleanType())

FILE_LISTING_SCHEMA = build_schema(
    folder=STRING, rel_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP
)

PEAK_SCHEDULES_SCHEMA = build_schema(schedule_id=LONG, peak_hours=STRING)
