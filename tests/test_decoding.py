"""Test message decoding and encoding against Python's built-in JSON and UTF-8 codecs."""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from burstwatch.functions.json_text import decode_utf8
from burstwatch.functions.wire import serialize_event
from burstwatch.operators.decoding import decode, valid_events
from burstwatch.plans import ingest
from tests import brute_force
from tests.awkward_tables import PAYLOADS
from tests.builders import (
    T0,
    to_multiset,
    event,
    make_dataframe,
    raw_message,
    write_tables,
)

FIELDS = ("event_type", "ip", "event_time", "url")


def assert_decodes_like_python(spark, payloads):
    messages = [raw_message(payload) for payload in payloads]
    decoded = to_multiset(
        decode(make_dataframe(spark, messages, "topic_messages")),
        "payload",
        *FIELDS,
        "error",
    )
    assert decoded == Counter(
        (payload, *brute_force.decode(payload)) for payload in payloads
    )


def test_decodes_edge_case_messages(spark):
    assert_decodes_like_python(spark, PAYLOADS)


def test_decodes_randomly_corrupted_messages(spark):
    # Corrupt each synthetic message with one or two random mutations.
    originals = [
        b'{"type":"click","ip":"1.2","event_time":100,"url":"u"}',
        b'{"type": "", "ip": "7", "event_time": "100", "url": "true"}',
        b'{"url":"\\/\\"","a":{"ip":[1,{}]},"event_time":-9223372036854775808,"ip":"i","type":"t"}',
    ]
    mutations = [bytes([byte]) for byte in b'"\\{}[],: 0-\n\t\xe9'] + [
        b"",
        b"",
        b"null",
    ]
    rng = random.Random(0)
    payloads = []
    for payload in originals * 3_000:
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(mutations)
                + payload[pos + rng.randint(0, 1) :]
            )
        payloads.append(payload)
    errors = {brute_force.decode(payload)[-1] for payload in payloads}
    assert errors == {None, "malformed", "missing_field", "wrong_type"}
    assert_decodes_like_python(spark, payloads)


def test_large_and_deeply_nested_messages_do_not_fail_job(spark):
    # Synthetic messages designed to stress the parser.
    prefix = b'{"type":"t","ip":"7","event_time":1,"url":'
    payloads = [
        prefix + b'"' + b"u" * 2_000_000 + b'"}',
        prefix + b'"' + b'\\"' * 500_000 + b'"}',
        prefix + b'"' + b'\\"' * 500_000 + b"}",
        prefix + b"[" * 100_000 + b"}",
    ]
    decoded_df = decode(
        make_dataframe(spark, map(raw_message, payloads), "topic_messages")
    )
    assert to_multiset(decoded_df.select(length("url").alias("length"), "error")) == {
        (2_000_000, None): 1,
        (500_000, None): 1,
        (None, "malformed"): 2,
    }


def test_preserves_numeric_literals_verbatim(spark):
    values = ["1e400", "-0.10", "0.12345678901234567890123", "12345678.5", "true"]
    values += ['[1.50,"n2.50","\\"3.0",{"s4.0":-5E-1,"":null}]']
    payloads = [
        f'{{"a\\"1.0": 2.0, "ip": {value}, "url": "1.50"}}'.encode() for value in values
    ]
    decoded_df = decode(
        make_dataframe(spark, map(raw_message, payloads), "topic_messages")
    )
    assert to_multiset(decoded_df, "event_type", "ip", "url") == {
        (None, text, "1.50"): 1 for text in values
    }


def test_recovers_rejected_timestamps_without_rounding(spark, tmp_path):
    recoverable = {
        "1704067200123.99999": (T0 + 123, "fraction"),
        '"1704067200123.999999999999999999999999"': (T0 + 123, "fraction"),
        "1.7040672001239E+12": (T0 + 123, "fraction"),
        "5e3": (5_000, "fraction"),
        '"2024-01-01T01:00:00.0079+01:00"': (T0 + 7, "date"),
    }
    unrecoverable = ["7", "1e400", "1e19", "-1.5", "[1.5]"]
    unrecoverable += ['"2024-01-01T00:00:00"', '"2024-02-30T00:00:00Z"']
    records = (
        {"type": "t", "ip": "i", "url": raw_time}
        for raw_time in [*recoverable, *unrecoverable]
    )
    payloads = (
        f'{json.dumps(record)[:-1]}, "event_time": {record["url"]}}}'.encode()
        for record in records
    )
    data_dir = write_tables(tmp_path, topic_messages=map(raw_message, payloads))
    recovered_df = ingest.recover_rejected_times(spark, data_dir)
    assert to_multiset(recovered_df, "url", "event_time", "time_form") == {
        (raw_time, *expected): 1 for raw_time, expected in recoverable.items()
    }


def test_replaces_invalid_utf8_per_unicode_recommendation(spark):
    rng = random.Random(0)
    alphabet = (
        b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    payloads = [bytes(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)]
    messages_df = make_dataframe(spark, map(raw_message, payloads), "topic_messages")
    texts = to_multiset(
        messages_df.select("payload", decode_utf8("payload").alias("text"))
    )
    assert texts == Counter(
        (payload, payload.decode(errors="replace")) for payload in payloads
    )


TEXTS = st.none() | st.text()
TIMES = st.none() | st.integers(-(2**63), 2**63 - 1)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(TEXTS, TEXTS, TIMES, TEXTS), min_size=30))
def test_encode_decode_round_trip(spark, records):
    events_df = make_dataframe(
        spark,
        [event(ip, time, T0, url, event_type) for event_type, ip, time, url in records],
    )
    messages_df = events_df.select(serialize_event().cast("binary").alias("payload"))
    assert to_multiset(decode(messages_df), *FIELDS) == Counter(records)


def test_filter_does_not_duplicate_json_parsing(spark):
    messages_df = spark.range(1).select(
        col("id").cast("string").cast("binary").alias("payload")
    )

    def count_from_json_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")

    filtered_df = valid_events(decode(messages_df)).where(
        "event_time > 0 AND ip <> url"
    )
    assert (
        count_from_json_calls(filtered_df)
        == count_from_json_calls(decode(messages_df))
        > 0
    )


def test_export_has_one_message_per_line(spark, awkward_dir, tmp_path):
    messages_df = ingest.encode_events_json(spark, awkward_dir, output=str(tmp_path))
    lines = [
        line
        for path in tmp_path.rglob("*.txt")
        for line in path.read_bytes().splitlines()
    ]
    assert Counter((line.decode(),) for line in lines) == to_multiset(
        messages_df, "message"
    )


def test_event_ids_are_unique_uuids_determined_by_partition_and_offset(spark, tmp_path):
    positions = [(1, 11), (11, 1), (1, 1), (0, 0), (-1, 2**63 - 1)]

    def get_event_ids(dir_name, messages):
        data_dir = write_tables(tmp_path / dir_name, topic_messages=messages)
        return {
            row[:2]: row[2]
            for row in to_multiset(ingest.assign_event_id(spark, data_dir))
        }

    first_ids = get_event_ids(
        "first", [(*position, 0, b"{}") for position in positions]
    )
    second_ids = get_event_ids(
        "second", [(*position, 5, None) for position in positions[::-2]]
    )
    assert len(set(first_ids.values())) == len(positions)
    assert all(str(uuid.UUID(value)) == value for value in first_ids.values())
    assert second_ids.items() <= first_ids.items()
