"""Streaming jobs that deduplicate transfers and maintain account balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txmetrics.operators.joins import make_key_filter
from txmetrics.plans.ingest.parsing import parse_valid_transfers
from txmetrics.plans.ledger.funds import join_party_accounts
from txmetrics.plans.ledger.settlement import sum_debits_and_credits
from txmetrics.schemas import MESSAGE_KEY, DOUBLE, STRING, TIMESTAMP, build_schema
from txmetrics.sources.tables import load
from txmetrics.sources.versioned import KeyedTable
from txmetrics.streaming.replay import replay_settings, replay_topic
from txmetrics.streaming.sinks import (
    StreamSettings,
    cached,
    read_output,
    start_foreach_batch,
    write_batch,
)

UNIQUE_OUTPUT = "unique_transfers"
UNIQUE_TRANSFERS_SCHEMA = build_schema(
    tx_id=STRING, send_id=STRING, receive_id=STRING, amount=DOUBLE, event_time=TIMESTAMP
)

BALANCES_OUTPUT = "balances"
BALANCES_SCHEMA = build_schema(
    account_id=STRING, debits=DOUBLE, credits=DOUBLE, closing_balance=DOUBLE
)


def start_deduplication(
    transfers: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Append the first occurrence of each transfer. Those with a null `tx_id` always count as new.

    Duplicates can arrive at any time, so state is never evicted. The job aggregates instead of
    calling `dropDuplicates`, so partial aggregation collapses large numbers of duplicates before
    the shuffle. A transfer is new if it has appeared only in the current micro-batch.
    """
    is_missing_id = F.col("tx_id").isNull()
    fallback_keys = [
        F.when(is_missing_id, F.col(name)).alias(name) for name in MESSAGE_KEY
    ]
    deduplicated_df = (
        transfers.withColumn("batch_time", F.current_timestamp())
        .groupBy(*UNIQUE_TRANSFERS_SCHEMA.names, *fallback_keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(UNIQUE_TRANSFERS_SCHEMA.names)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, settings.output(UNIQUE_OUTPUT), batch_id)

    return start_foreach_batch(
        deduplicated_df, settings, UNIQUE_OUTPUT, process_batch, "update"
    )


def open_balances(accounts: DataFrame, settings: StreamSettings) -> KeyedTable:
    """Open the balances table, initializing it with the opening balances if it is new."""
    output_dir = settings.output(BALANCES_OUTPUT)
    table = KeyedTable(
        accounts.sparkSession, output_dir, BALANCES_SCHEMA, ["account_id"]
    )
    if not table.current().parts:
        opening_balances_df = accounts.select(
            "account_id", F.lit(0.0), F.lit(0.0), "balance"
        )
        table.replace(opening_balances_df.toDF(*BALANCES_SCHEMA.names))
    return table


def start_balances(
    transfers: DataFrame, accounts: DataFrame, settings: StreamSettings
) -> StreamingQuery:
    """Apply each transfer between two known accounts to the stored balances, without a funds check.

    One atomic upsert per batch commits debits, credits and the batch id together, so retried
    batches are skipped. The table is the only state: in a stateful query, Spark could not split
    a skewed account's transfers across tasks during the account lookup join.
    """
    table = open_balances(accounts, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            return
        with cached(batch_df):
            account_ids_df = batch_df.select(
                F.explode(F.array("send_id", "receive_id")).alias("account_id")
            )
            account_filter = make_key_filter(account_ids_df, ["account_id"])
            matched_df = join_party_accounts(
                batch_df, account_filter(accounts), "inner"
            )
            totals_df = sum_debits_and_credits(matched_df).toDF(
                "account_id", "paid", "got"
            )
            debit, credit = F.col("paid"), F.col("got")
            deltas = {
                "debits": debit,
                "credits": credit,
                "closing_balance": credit - debit,
            }
            updated_df = totals_df.join(
                table.read(account_filter), "account_id"
            ).withColumns({name: F.col(name) + delta for name, delta in deltas.items()})
            table.upsert(updated_df, batch_id)

    projected_df = transfers.select("send_id", "receive_id", "amount")
    return start_foreach_batch(projected_df, settings, BALANCES_OUTPUT, process_batch)


def stream_dedup_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived topic's deduplicated transfers, restarting the query between batches."""
    settings = replay_settings(spark)
    replay = replay_topic(spark, data_dir)
    replay.run(
        lambda records: start_deduplication(parse_valid_transfers(records), settings)
    )
    return read_output(spark, settings.output(UNIQUE_OUTPUT), UNIQUE_TRANSFERS_SCHEMA)


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's balance after replaying the archived topic batch by batch."""
    settings = replay_settings(spark)
    accounts = load(spark, data_dir, "accounts")
    replay = replay_topic(spark, data_dir)
    replay.run(
        lambda records: start_balances(
            parse_valid_transfers(records), accounts, settings
        )
    )
    return open_balances(accounts, settings).read()
