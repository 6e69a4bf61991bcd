"""Serialize funded requests and publish them as transfer messages."""

from dataclasses import asdict, dataclass
from uuid import NAMESPACE_OID, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.identifiers import name_based_uuid
from txmetrics.functions.money import round_to_cents
from txmetrics.functions.times import format_iso_seconds
from txmetrics.plans.ledger.funds import filter_funded_requests
from txmetrics.schemas import MESSAGE_SCHEMA
from txmetrics.sources.scratch import new_scratch_path
from txmetrics.sources.tables import load
from txmetrics.sources.topics import FolderTopic, Topic

_TX_ID_NAMESPACE = uuid5(NAMESPACE_OID, "txmetrics.tx_id")


@dataclass(frozen=True)
class Publisher:
    """Constant fields included in every message from a publisher."""

    msg_entity: str = "bank_velq"
    app_type: str = "mobile_app"
    tx_type: str = "transfer"


DEFAULT_PUBLISHER = Publisher()


def encode_transfers(
    transfers: DataFrame,
    publisher: Publisher = DEFAULT_PUBLISHER,
    *passthrough_cols: str
) -> DataFrame:
    """Serialize validated requests to a JSON `message` column.

    The result also includes `request_id`, the ten message fields and `passthrough_cols`. Amounts
    are rounded to cents and timestamps are truncated to seconds. A request without a `tx_id` gets
    a deterministic UUID, so republishing it (e.g. on a task retry) produces the same ID and
    consumers can distinguish duplicates from new transfers.
    """
    request_key = F.concat_ws(
        "/", "msg_entity", "request_id", F.unix_micros("requested_at")
    )
    with_message_fields = transfers.withColumns(
        {name: F.lit(value) for name, value in asdict(publisher).items()}
    ).withColumns(
        {
            "amount": round_to_cents("amount"),
            "date": format_iso_seconds("requested_at"),
            "tx_id": F.coalesce(
                "tx_id", name_based_uuid(_TX_ID_NAMESPACE, request_key)
            ),
        }
    )
    message = F.to_json(F.struct(*MESSAGE_SCHEMA.names), {"ignoreNullFields": "false"})
    return with_message_fields.select(
        "request_id", *MESSAGE_SCHEMA.names, message.alias("message"), *passthrough_cols
    )


def publish_funded(
    requests: DataFrame,
    accounts: DataFrame,
    topic: Topic,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> DataFrame:
    """Publish and return one message for each request that passes the funds check."""
    messages = encode_transfers(filter_funded_requests(requests, accounts), publisher)
    topic.publish(messages.select(F.col("message").alias("msg_value")))
    return messages


def publish_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish funded transfer requests to a file-backed topic that the processor can consume."""
    return publish_funded(
        load(spark, data_dir, "transfer_requests"),
        load(spark, data_dir, "accounts"),
        FolderTopic(output or new_scratch_path(spark, "topic")),
    )
