"""Streaming publisher that validates and settles incoming requests and appends them to the topic."""

import logging
from datetime import timedelta
from hashlib import sha256
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txmetrics.functions.times import DAY, time_bucket_index
from txmetrics.operators.joins import make_key_filter
from txmetrics.plans.ingest.publishing import (
    DEFAULT_PUBLISHER,
    Publisher,
    encode_transfers,
)
from txmetrics.plans.ledger.funds import filter_funded_requests
from txmetrics.plans.ledger.settlement import sum_debits_and_credits
from txmetrics.schemas import (
    ACCOUNTS_SCHEMA,
    MESSAGE_SCHEMA,
    DOUBLE,
    STRING,
    LONG,
    build_schema,
)
from txmetrics.session import run_concurrently, compute_task_count
from txmetrics.sources.tables import load
from txmetrics.sources.topics import FolderTopic, Topic
from txmetrics.sources.versioned import KeyedTable
from txmetrics.streaming.replay import Replay, replay_settings
from txmetrics.streaming.sinks import (
    StreamSettings,
    cached,
    read_output,
    running,
    start_foreach_batch,
    write_batch,
)

logger = logging.getLogger(__name__)

PUBLISH_INTERVAL = timedelta(seconds=1)
PUBLISHED_OUTPUT = "published"
PUBLISHED_SCHEMA = StructType(
    [
        *build_schema(request_id=LONG),
        *MESSAGE_SCHEMA,
        *build_schema(message=STRING, sender_balance=DOUBLE),
    ]
)
ACCOUNTS_OUTPUT = "accounts"

_REQUESTS_PER_TASK = 500_000


def start_publishing(
    requests: DataFrame,
    accounts: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> StreamingQuery:
    """Publish and settle the requests covered by the sender's balance at the start of the batch.

    The accounts output table is initialized from `accounts`; each micro-batch reads and upserts
    only the accounts it references. The table is committed last, along with the batch ID, so a
    failed batch is retried against the same balances. A `FolderTopic` deduplicates the retry.
    """
    spark = requests.sparkSession
    accounts_table = KeyedTable(
        spark, settings.output(ACCOUNTS_OUTPUT), ACCOUNTS_SCHEMA, ["account_id"]
    )
    if not accounts_table.current().parts:
        accounts_table.replace(accounts, published=0)
    stream_id = sha256(settings.checkpoint(PUBLISHED_OUTPUT).encode()).hexdigest()[:12]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if accounts_table.holds_batch(batch_id):
            return
        account_ids = batch.select(
            F.explode(F.array("send_id", "receive_id")).alias("account_id")
        )
        # Spark does not coalesce the partitions of a cached DataFrame, and each would become a file.
        num_partitions = compute_task_count(spark, batch.count(), _REQUESTS_PER_TASK)
        with (
            cached(
                accounts_table.read(
                    make_key_filter(account_ids, ["account_id"])
                ).repartition(num_partitions)
            ) as batch_accounts,
            cached(
                filter_funded_requests(batch, batch_accounts).repartition(
                    num_partitions
                )
            ) as funded_requests,
        ):
            funded_count = funded_requests.count()
            messages = encode_transfers(funded_requests, publisher, "sender_balance")
            payloads = messages.select(F.col("message").alias("msg_value"))
            run_concurrently(
                spark,
                lambda: topic.publish(payloads, once_as=f"{stream_id}-{batch_id}"),
                lambda: write_batch(
                    messages, settings.output(PUBLISHED_OUTPUT), batch_id
                ),
            )
            new_balance = F.col("balance") - F.col("debits") + F.col("credits")
            updated_accounts = (
                sum_debits_and_credits(funded_requests)
                .join(batch_accounts, "account_id")
                .withColumn("balance", new_balance)
            )
            total_published = accounts_table.current().notes["published"] + funded_count
            accounts_table.upsert(updated_accounts, batch_id, published=total_published)
        logger.info(
            "batch %d published %d transfers, %d in all",
            batch_id,
            funded_count,
            total_published,
        )

    return start_foreach_batch(requests, settings, PUBLISHED_OUTPUT, process_batch)


def replay_requests(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of the transfer requests in `data_dir`, one UTC date at a time."""
    return Replay(
        load(spark, data_dir, "transfer_requests"),
        time_bucket_index("requested_at", DAY),
    )


def stream_publish_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish requests day by day, restarting after the first day, and return the published rows.

    Each row has the message, its fields and the balance that its request was checked against.
    """
    settings = replay_settings(spark, live=True)
    topic = FolderTopic(settings.output("topic"))
    accounts = load(spark, data_dir, "accounts")
    replay = replay_requests(spark, data_dir)
    daily_batches = replay.deliveries()
    for run_batches in (islice(daily_batches, 1), daily_batches):
        with running([start_publishing(replay.stream, accounts, topic, settings)]) as [
            query
        ]:
            for _ in run_batches:
                query.processAllAvailable()
    return read_output(spark, settings.output(PUBLISHED_OUTPUT), PUBLISHED_SCHEMA)
