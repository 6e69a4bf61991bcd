"""Tests for parsing, quarantine and publishing. The corrupt payloads are synthetic."""

import json
import math
import uuid

import pytest

from tests.building import make_payload, create_topic_df, values
from tests.comparing import assert_same_rows, run_sql
from txmetrics.definitions import load_sql_definition
from txmetrics.plans.ingest.parsing import (
    parse_message_legs,
    get_rejected_records,
    parse_valid_transfers,
)
from txmetrics.plans.ingest.publishing import publish_transfers
from txmetrics.schemas import MESSAGE_SCHEMA, TOPIC_RECORD_SCHEMA, USER_KEY
from txmetrics.sources.folders import read_folder

REJECT_REASONS = {
    None: "malformed",
    b"": "malformed",
    b"  ": "malformed",
    b"null": "malformed",
    b"12": "malformed",
    b'"text"': "malformed",
    b"[]": "malformed",
    b"[" + make_payload() + b"]": "malformed",
    b"\x01\xff\xfe": "malformed",
    make_payload(tx_id="@").replace(b"@", b"\\q"): "malformed",
    b"{}": "bad_date",
    make_payload(date=None): "bad_date",
    make_payload(date=1735815874): "bad_date",
    make_payload(date="2025-02-30T00:00:00Z", amount="1"): "bad_date",
    make_payload().replace(b"date", b"DATE"): "bad_date",
    make_payload().replace(b"amount", b"Amount"): "bad_amount",
    make_payload().replace(b"10.0", b"1e999"): "bad_amount",
    **{
        make_payload(amount=amount): "bad_amount"
        for amount in (
            None,
            0,
            -1.5,
            "12.5",
            "NaN",
            "Infinity",
            math.nan,
            math.inf,
            True,
            [1],
            {},
        )
    },
}


def test_rejected_records_keep_raw_payload_and_first_failure_reason(spark):
    topic_df = create_topic_df(spark, make_payload(), *REJECT_REASONS)

    assert values(parse_valid_transfers(topic_df), "msg_offset") == [(0,)]
    assert (
        dict(values(get_rejected_records(topic_df), "msg_value", "reason"))
        == REJECT_REASONS
    )


def test_truncated_messages_are_rejected_as_malformed(spark):
    payload = make_payload(tx_id="t1", device={"build": [1, 2]}, tx_type="transfer")
    topic_df = create_topic_df(
        spark, *(payload[:length] for length in range(len(payload)))
    )

    assert values(get_rejected_records(topic_df), "reason") == [("malformed",)] * len(
        payload
    )


def test_parses_fields_without_normalization(spark):
    topic_df = create_topic_df(
        spark,
        make_payload(7, {"a": True}, 5),
        make_payload(" É\n", None, 0.001, device={"amount": -1}, padding="x" * 30_000),
        b"\n " + make_payload(_unfit_payload="ignored like any other field") + b"\n",
    )

    assert values(
        parse_valid_transfers(topic_df), "msg_offset", "send_id", "receive_id", "amount"
    ) == [
        (0, "7", '{"a":true}', 5.0),
        (1, " É\n", None, 0.001),
        (2, "ann", "bob", 10.0),
    ]


def test_legs_swap_user_and_counterparty_but_not_banks(spark):
    topic_df = create_topic_df(
        spark, make_payload("ann", None, send_entity="north", receive_entity="south")
    )

    assert values(
        parse_message_legs(topic_df), *USER_KEY, "counterparty", "send_entity"
    ) == [
        (None, "received", "ann", "north"),
        ("ann", "sent", None, "north"),
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_published_messages_match_funded_requests_and_round_trip(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    topic_dir = str(tmp_path / "topic")

    published_df = publish_transfers(spark, data_dir, topic_dir)

    funded_requests = run_sql(
        f"""SELECT * FROM transfer_requests JOIN ({load_sql_definition("funds_check")})
        USING (request_id) WHERE status = 'funded' ORDER BY request_id""",
        data_dir,
    ).to_pylist()
    rows = published_df.orderBy("request_id").toArrow().to_pylist()
    for row, expected in zip(rows, funded_requests, strict=True):
        for name in (
            "request_id",
            "send_id",
            "receive_id",
            "send_entity",
            "receive_entity",
        ):
            assert row[name] == expected[name]
        assert row["amount"] == round(row["amount"], 2)
        assert row["amount"] == pytest.approx(expected["amount"], abs=0.00501)
        assert row["date"] == expected["requested_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
        assert row["tx_id"] == (expected["tx_id"] or str(uuid.UUID(row["tx_id"])))
        assert json.loads(row["message"]) == {
            name: row[name] for name in MESSAGE_SCHEMA.names
        }
    generated_ids = [
        row["tx_id"]
        for row, expected in zip(rows, funded_requests)
        if expected["tx_id"] is None
    ]
    assert len(set(generated_ids)) == len(generated_ids) > 0
    parsed_df = parse_valid_transfers(
        read_folder(spark, topic_dir, TOPIC_RECORD_SCHEMA)
    )
    assert_same_rows(
        parsed_df.select(MESSAGE_SCHEMA.names),
        published_df.select(MESSAGE_SCHEMA.names),
    )
