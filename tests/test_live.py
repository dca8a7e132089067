"""Test the live streaming jobs and the CLI, using files in place of Kafka and Cassandra."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from burstwatch import Limits, cli
from burstwatch.plans import catalog, streams
from burstwatch.sources.sinks import cassandra_sink
from burstwatch.streaming.live import DETECTORS, live_detector
from tests.builders import (
    T0,
    to_multiset,
    event,
    make_dataframe,
    message,
    raw_message,
    result,
    write_tables,
)

# The messages arrived minutes apart, but a live job evaluates each trigger's input as one batch.
MESSAGES = [message(event("bot", T0, T0 + 60_000 * n)) for n in range(20)]
MESSAGES += [message(event("human", T0)), raw_message(b"not json")]
EXPECTED_LABELS = {("bot", True): 20, ("human", False): 1}


@pytest.mark.parametrize("detector", DETECTORS)
@pytest.mark.parametrize(("trigger_minutes", "flagged"), [(20, 20), (10, 10)])
def test_live_detector_labels_events_per_trigger(
    spark, tmp_path, detector, trigger_minutes, flagged
):
    data_dir = write_tables(tmp_path, topic_messages=MESSAGES)
    limits = Limits(batch_ms=60_000 * trigger_minutes)
    results_df = streams.live_topic_detect(
        spark, data_dir, detector=detector, limits=limits
    )
    assert results_df.columns == ["id", "type", "ip", "event_time", "url", "is_bot"]
    expected = {**EXPECTED_LABELS, ("bot", True): flagged, ("bot", False): 20 - flagged}
    assert to_multiset(results_df, "ip", "is_bot") == Counter(expected)


def test_tumbling_detector_rejects_batching_by_arrival():
    with pytest.raises(ValueError, match="by arrival"):
        live_detector("tumbling", None, None, Limits(), "", None, by_arrival=True)


@pytest.mark.parametrize(
    ("flags", "labels"),
    [
        ("", EXPECTED_LABELS),
        ("--by-arrival", {**EXPECTED_LABELS, ("bot", False): 19, ("bot", True): 1}),
    ],
)
def test_live_command_subscribes_to_kafka_and_writes_to_sink(
    spark, tmp_path, monkeypatch, flags, labels
):
    kafka_df = make_dataframe(spark, MESSAGES, "topic_messages").selectExpr(
        "payload AS value",
        "concat('topic', partition_id) AS topic",
        "0 AS partition",
        "msg_offset div 3 AS offset",
        "arrived_at AS timestamp",
    )
    kafka_df.write.parquet(str(tmp_path / "topic"))
    stream_df = spark.readStream.schema(kafka_df.schema).parquet(
        str(tmp_path / "topic")
    )
    captured = {}

    def process_available_and_stop(query):
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(
        DataStreamReader, "format", lambda r, name: captured.update(format=name) or r
    )
    monkeypatch.setattr(
        DataStreamReader, "options", lambda r, **options: captured.update(options) or r
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: stream_df)
    monkeypatch.setattr(StreamingQuery, "awaitTermination", process_available_and_stop)
    cli.main(
        f"live sliding --brokers broker.example:9092 --kafka-option minPartitions=8 --batch-ms 200"
        f" --output {tmp_path} --sink-format json --sink-option path={tmp_path}/results"
        f" {flags}".split()
    )
    assert captured == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "ad_events",
        "startingOffsets": "latest",
        "minPartitions": "8",
    }
    results_df = spark.read.json(str(tmp_path / "results"))
    assert to_multiset(results_df, "ip", "is_bot") == labels
    assert len(to_multiset(results_df, "id")) == sum(labels.values())


def test_cassandra_sink_appends_to_configured_table(spark, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter, "format", lambda w, name: captured.update(format=name) or w
    )
    monkeypatch.setattr(
        DataFrameWriter, "mode", lambda w, name: captured.update(mode=name) or w
    )
    monkeypatch.setattr(
        DataFrameWriter, "options", lambda w, **options: captured.update(options) or w
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer: None)
    df = make_dataframe(spark, [result(event("a", T0), False)], "labelled_events")
    cassandra_sink({"table": "labels"}).append(df, "tag")
    assert captured == {
        "format": "org.apache.spark.sql.cassandra",
        "mode": "append",
        "keyspace": "events",
        "table": "labels",
    }


def test_run_command_passes_limits_and_parameters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, recorded_events=[event("a", T0)] * 3 + [event("a", T0 + 9)]
    )
    cli.main(
        f"run threshold_sweep --data {data_dir} --save {tmp_path}/saved"
        " --thresholds 3 5 --widths-ms 1 --ban-ms 5".split()
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert to_multiset(saved_df, "min_events", "flagged_events") == {
        (3, 3): 1,
        (5, 0): 1,
    }


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    }
    assert listed_jobs == set(catalog.all_jobs())
