"""Tests for encoding, decoding and quarantining feed messages."""

import json
import sys
from airtrace.operators.messages import decode_messages, encode_messages
from airtrace.plans.producer import snapshots_to_messages
from airtrace.quality.topic import quarantine_messages
from airtrace.schemas import RECORD
from tests.building import (
    INVALID_MESSAGES,
    JSON_KEYS,
    NAN,
    UNUSUAL_MESSAGES,
    at,
    edge_case_readings,
    make_df,
    make_record,
)
from tests.comparing import assert_same_rows, select


def test_encode_decode_round_trip(spark):
    rows = [
        *edge_case_readings(),
        at(0, callsign='"altitud":"NaN"', lat=NAN, lon=1e-320),
    ]
    messages_df = encode_messages(make_df(spark, rows))
    assert sorted(
        map(repr, map(tuple, decode_messages(messages_df).collect()))
    ) == sorted(repr(tuple(row)) for row in make_df(spark, rows).collect())
    payloads = [json.loads(row.msg_value) for row in messages_df.collect()]
    assert_same_rows(
        [[payload[key] for key in JSON_KEYS] for payload in payloads], rows
    )


def test_quarantine_preserves_raw_payloads_and_drops_no_messages(spark, tmp_path):
    payloads = [*INVALID_MESSAGES, *UNUSUAL_MESSAGES]
    records_df = make_df(
        spark, [make_record(n, payload) for n, payload in enumerate(payloads)], RECORD
    )
    accepted_df, quarantined_df = quarantine_messages(
        records_df, str(tmp_path / "checked")
    )
    assert {
        row.msg_value: row.reason for row in quarantined_df.collect()
    } == INVALID_MESSAGES
    assert [
        (row.callsign, row.country)
        for row in accepted_df.orderBy("msg_offset").collect()
    ] == [
        (None, None),
        ("9583", None),
        (None, "Perú"),
    ]
