"""Parse raw topic records into valid transfers and legs. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from txmetrics.functions.money import is_valid_amount
from txmetrics.functions.times import parse_instant
from txmetrics.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    RECEIVED,
    SENT,
    STRING,
    TOPIC_RECORD_SCHEMA,
    build_schema,
)
from txmetrics.sources.scratch import new_scratch_path
from txmetrics.sources.tables import load, write_and_read_back

# Spark populates this column when any part of a payload does not match the schema.
_CORRUPT_RECORD_COLUMN = "_unfit_payload"
_MESSAGE_STRING_SCHEMA = build_schema(**dict.fromkeys(MESSAGE_SCHEMA.names, STRING))


def parse_valid_transfers(records: DataFrame) -> DataFrame:
    """Parse valid records into the ten message fields and `event_time`. Bad payloads never raise.

    A valid payload is a single UTF-8 JSON object with an ISO-8601 `date` and an unquoted, finite,
    positive `amount`. All other fields are nullable. Strings are not trimmed or case-folded, and
    records are not deduplicated.
    """
    return (
        _decode_records(records)
        .filter(_is_valid())
        .select(*MESSAGE_KEY, *MESSAGE_SCHEMA.names, "kafka_ts", "event_time")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that `parse_valid_transfers` drops, with the first matching `reason`.

    The reasons are 'malformed' (not a single JSON object), 'bad_date' and 'bad_amount'. To tell
    them apart, only the rejected records are reparsed with an all-string schema, which accepts
    any JSON object.
    """
    string_fields = F.col("as_text")
    reason = (
        F.when(
            string_fields.isNull() | string_fields[_CORRUPT_RECORD_COLUMN].isNotNull(),
            "malformed",
        )
        .when(parse_instant(string_fields["date"]).isNull(), "bad_date")
        .otherwise("bad_amount")
    )
    return (
        _decode_records(records)
        .filter(~_is_valid())
        .withColumn("as_text", _parse_payload(_MESSAGE_STRING_SCHEMA))
        .select(*TOPIC_RECORD_SCHEMA.names, reason.alias("reason"))
    )


def split_into_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a 'sent' and a 'received' leg in a single scan.

    `send_id` and `receive_id` are replaced by `user_id` (the leg's own party) and `counterparty`.
    All other columns, including the banks, are identical on both legs.
    """

    def build_leg(user_col: str, direction: str, counterparty_col: str) -> Column:
        return F.struct(
            F.col(user_col).alias("user_id"),
            F.lit(direction).alias("direction"),
            F.col(counterparty_col).alias("counterparty"),
        )

    legs = F.array(
        build_leg("send_id", SENT, "receive_id"),
        build_leg("receive_id", RECEIVED, "send_id"),
    )
    return transfers.select(F.inline(legs), "*").drop("send_id", "receive_id")


def parse_message_legs(records: DataFrame) -> DataFrame:
    """Parse each valid record into its sent and received legs."""
    return split_into_legs(parse_valid_transfers(records)).select(
        *MESSAGE_KEY,
        "user_id",
        "direction",
        "counterparty",
        "amount",
        "event_time",
        "tx_id",
        "send_entity",
        "receive_entity",
        "tx_type",
        "kafka_ts",
    )


def _parse_payload(schema: StructType) -> Column:
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    parse_schema = StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, STRING)])
    return F.from_json(
        payload, parse_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def _decode_records(records: DataFrame) -> DataFrame:
    # Use a generator to block predicate pushdown. With a plain projection, each pushed-down
    # filter condition would parse the payload again.
    fields = F.inline(F.array(_parse_payload(MESSAGE_SCHEMA)))
    return records.select(*TOPIC_RECORD_SCHEMA.names, fields).withColumn(
        "event_time", parse_instant(F.col("date"))
    )


def _is_valid() -> Column:
    return (
        F.col(_CORRUPT_RECORD_COLUMN).isNull()
        & is_valid_amount(F.col("amount"))
        & F.col("event_time").isNotNull()
    )


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid messages in the archived topic."""
    return parse_valid_transfers(load(spark, data_dir, "transfer_messages"))


def transaction_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sent and received legs of every valid message in the archived topic."""
    return parse_message_legs(load(spark, data_dir, "transfer_messages"))


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected messages and their reasons to quarantine for inspection and replay."""
    rejected_records = get_rejected_records(load(spark, data_dir, "transfer_messages"))
    return write_and_read_back(
        rejected_records, output or new_scratch_path(spark, "quarantine")
    )
