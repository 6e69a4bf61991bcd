"""Test data builders. All accounts, transfers and corrupt payloads are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from txmetrics.schemas import ACTIVITY_LOG_SCHEMA, TOPIC_RECORD_SCHEMA
from txmetrics.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)


def at(**offset):
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def arrow(rows, schema):
    """Build an Arrow table from dicts or from tuples in column order. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow(rows, schema))


def create_activity_log_df(spark, *legs):
    return create_df(spark, legs, ACTIVITY_LOG_SCHEMA)


def create_topic_df(spark, *payloads):
    return create_df(spark, make_topic_records(payloads), TOPIC_RECORD_SCHEMA)


def values(df, *columns):
    """Collect DataFrame columns as sorted tuples, with nulls first and timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_leg(user="ann", amount=10.0, time=NOON, **overrides):
    defaults = {"direction": "sent", "counterparty": "bob", "ingested_at": time}
    return {
        "user_id": user,
        "amount": amount,
        "event_time": time,
        **defaults,
        **overrides,
    }


def make_transfer_legs(sender, receiver, amount, time=NOON, **overrides):
    return [
        make_leg(sender, amount, time, counterparty=receiver, **overrides),
        make_leg(
            receiver,
            amount,
            time,
            counterparty=sender,
            direction="received",
            **overrides,
        ),
    ]


def make_payload(sender="ann", receiver="bob", amount=10.0, time=NOON, **overrides):
    fields = {
        "send_id": sender,
        "receive_id": receiver,
        "amount": amount,
        "date": time.isoformat(),
    }
    return json.dumps(fields | overrides).encode()


def make_topic_records(payloads, first_offset=0):
    return [
        (0, offset, NOON, value) for offset, value in enumerate(payloads, first_offset)
    ]


def write_tables(folder, **tables):
    """Write the given tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


BAD_PAYLOADS = [
    None,
    b"",
    b"\x01\xff\xfe",
    b"{}",
    make_payload()[:-9],
    b"[" + make_payload() + b"]",
    make_payload(amount="12.5"),
    make_payload(amount=float("nan")),
    make_payload(amount=0),
    make_payload(date="2025-02-30"),
    make_payload(date=None, amount=-1),
]

# Ids that differ only in case, whitespace or Unicode normalization, or sort differently in UTF-16.
_KNOWN_IDS = ["hot", "", "ann", "Ann", "ann ", "é", "é", "～", "\U0001f600"]
_OTHER_IDS = [None, "x" * 300, *(f"user{i}" for i in range(14))]
_BANKS = ["north", "North", "south", None]

# Offsets that place event pairs exactly on, and just off, the gap and horizon boundaries.
_BASE_TIMES = [
    datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=n) for n in (0, 59, 69, 83, 90)
]
_TIME_OFFSETS = [timedelta(minutes=n) for n in (-180, -20, -10, 0, 0, 1, 10, 170, 180)]
_TIME_JITTERS = [
    timedelta(microseconds=n) for n in (0, 0, 0, 0, 1, -1, -5_000_000, -10_000_000)
]
_LAGS = [timedelta(seconds=n) for n in (0, 0, 5, -30, 600, 600.000001)]


def write_edge_case_tables(folder, seed=1):
    """Write tables with nulls, duplicates, ties, boundary timestamps and skew on one account."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_account():
        return (
            "hot"
            if rng.random() < 1 / 3
            else choice(choice([_KNOWN_IDS] * 3 + [_OTHER_IDS]))
        )

    def random_time():
        return choice(_BASE_TIMES) + choice(_TIME_OFFSETS) + choice(_TIME_JITTERS)

    def random_arrival_time(event_time):
        return random_time() if rng.random() < 0.15 else event_time + choice(_LAGS)

    def random_amount():
        # These floats sum exactly, so threshold checks do not depend on summation order.
        return choice([0.125, 1.0, 9.0, 10.0, 10.0, 10.0, 20.0, 50.0, 100.0, 1000.5])

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    activity_log = []
    messages = [(random_time(), payload) for payload in BAD_PAYLOADS]
    for i in range(260):
        sender = random_account()
        receiver = random_account()
        amount = random_amount()
        time = random_time()
        tx_fields = {
            "tx_id": choice([f"t{i}"] * 8 + [None, "reused"]),
            "send_entity": choice(_BANKS),
            "receive_entity": choice(_BANKS),
            "tx_type": choice(["transfer", None]),
        }
        legs = make_transfer_legs(
            sender,
            receiver,
            amount,
            time,
            ingested_at=random_arrival_time(time),
            **tx_fields,
        )
        activity_log += rng.sample(legs, choice([2] * 9 + [1]))
        messages.append(
            (
                random_arrival_time(time),
                make_payload(sender, receiver, amount, time, **tx_fields),
            )
        )

    offset, topic_records = 2**20 - 40, []
    for arrival_time, payload in with_duplicates(messages):
        offset += choice([1] * 12 + [2, 7, 2**20, 2**21])
        topic_records.append((choice([0] * 8 + [1]), offset, arrival_time, payload))

    def random_key():
        return random_account(), choice(["sent", "received"])

    def random_metrics():
        return (
            choice([0.0, 2.0, 5.0, 10.0]),
            choice([0, 1, 7]),
            choice([0.0, 35.0]),
            choice([0, 3]),
        )

    def random_bounds():
        return choice(
            [{"start_ts": random_time(), "end_ts": random_time()}] * 6
            + [{"end_ts": NOON}, {}, None]
        )

    windows = [
        (
            *random_key(),
            random_bounds(),
            *random_metrics(),
            choice(["3_hours", "7_days", "3_Hours"]),
            choice(_BASE_TIMES),
        )
        for _ in range(200)
    ]
    edge_case_amounts = [None, 0.0, -5.0, float("nan"), float("inf"), 100.0078125]
    requests = [
        (
            3 * n,
            random_account(),
            random_account(),
            choice([random_amount()] * 9 + edge_case_amounts),
            random_time(),
            tx_id,
        )
        for n in range(150)
        for tx_id in [choice([None, f"r{n}"])]
    ]
    templates = [
        "part-{}.parquet",
        "Part-{}.parquet",
        "a/part-{}.parquet",
        "_temporary/{}.parquet",
    ]
    templates += [".part-{}.parquet.crc", "a/{}.crc.parquet", "a.crc/{}.parquet"]
    nested = templates[1:]
    templates_by_dir = {
        "lifetime": templates[:2],
        "windowed/x": templates,
        "deep": nested,
        "_temporary": nested,
    }
    files = [
        (
            directory,
            choice(dir_templates).format(n),
            choice([None, 0, 63, 64, 900, 900]),
            choice(_BASE_TIMES),
        )
        for directory, dir_templates in templates_by_dir.items()
        for n in range(70)
    ]
    files += [
        ("hollow", "part-0.parquet", 0, NOON),
        ("hollow", "a/part-1.parquet", 900, NOON),
    ]
    schedules = [
        "9-12,17-20",
        "22-2",
        "5-5",
        "0-24",
        " 0 - 3 , ,",
        "",
        None,
        "1-2-3",
        "-1-4",
    ]
    schedules += [
        "99999999999999999999-3",
        "002-00023",
        "1-2\n",
        "١-٣",
        "30-25",
        "1 2-3",
    ]
    return write_tables(
        folder,
        transfer_messages=topic_records,
        activity_log=with_duplicates(activity_log),
        lifetime_snapshots=with_duplicates(
            [(*random_key(), *random_metrics(), choice(_BASE_TIMES)) for _ in range(70)]
        ),
        stored_windows=with_duplicates(windows),
        accounts=[
            (
                account_id,
                choice(_BANKS[:3]),
                100.0 if account_id == "hot" else choice([-5.0, 0.0, 10.0, 2000.0]),
            )
            for account_id in [*_KNOWN_IDS, "idle"]
        ],
        transfer_requests=requests,
        fraud_labels=[(f"t{n}", n % 8 == 0) for n in range(0, 300, 2)]
        + [("reused", False)],
        output_files=files,
        peak_schedules=list(enumerate(schedules)),
    )
