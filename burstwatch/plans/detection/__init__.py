"""Jobs for burst detection on a recorded feed, including its intermediate steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from burstwatch.limits import Limits
from burstwatch.operators import batches, buckets, bursts, custom_rules
from burstwatch.operators.decoding import decode, valid_events
from burstwatch.operators.feed_audits import find_combined_feed_bursts
from burstwatch.operators.hot_keys import with_row_number
from burstwatch.operators.profiles import activity_profiles
from burstwatch.operators.retention import retain_recent
from burstwatch.sources.folders import resolve_output_folder
from burstwatch.sources.tables import RECORDED_EVENTS, TOPIC_MESSAGES
from burstwatch.sources.versioned import publish


def forward_burst_frame(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Count each host's events in the burst window starting at each of its event times."""
    timestamp_counts = bursts.count_by_timestamp(RECORDED_EVENTS.read(spark, data_dir))
    return bursts.count_forward_frames(timestamp_counts, limits.width_ms)


def sliding_burst_detect(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Find every event time that starts a sliding window in which a host reaches the threshold."""
    return bursts.find_bursts(RECORDED_EVENTS.read(spark, data_dir), limits)


def latest_burst_per_host(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Return each host's latest burst, regardless of age."""
    return bursts.latest_bursts(RECORDED_EVENTS.read(spark, data_dir), limits)


def latest_burst_evidence(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Return the events in each host's latest burst, numbered in order, as evidence for its ban."""
    evidence = bursts.latest_burst_events(RECORDED_EVENTS.read(spark, data_dir), limits)
    return evidence.select(
        "ip", "seq", "id", "event_time", "url", "anchor_time", "detection_time"
    )


def sort_host_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a per-host row number, ``seq``, ordered by event time and then ID."""
    events = bursts.drop_null_event_times(RECORDED_EVENTS.read(spark, data_dir)).select(
        "ip", "event_time", "id"
    )
    return with_row_number(events, ["ip"], ["event_time", "id"], "seq")


def host_window_stats(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Count events per host and tumbling window, and flag the windows that reach the threshold."""
    bucket_counts = buckets.count_buckets(RECORDED_EVENTS.read(spark, data_dir), limits)
    return buckets.flag_buckets(bucket_counts, limits)


def host_activity_profile(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Profile each host's active period, event breakdown, event rate and peak count."""
    return activity_profiles(RECORDED_EVENTS.read(spark, data_dir), limits)


def retain_recent_clicks(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Keep the events within the detector's retention period of their host's latest event time."""
    return retain_recent(
        RECORDED_EVENTS.read(spark, data_dir).drop("arrived_at"), limits
    )


def arrival_window_batches(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Collect event times per host and arrival window into the batches a detector evaluates."""
    return batches.aggregate_host_batches(
        batches.with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    )


def watermark_late_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Write the full records of late events dropped by the watermark to a table for backfill."""
    batched = batches.with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    output_dir = resolve_output_folder(spark, output)
    late_events = publish(
        batches.late_events(batched, limits), f"{output_dir}/late_events"
    )
    return late_events.select("id", "ip", "event_time", "batch_start", "watermark_ms")


def union_feed_bursts(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Union the topic with the recorded feed to detect bursts split across both sources."""
    topic_events = valid_events(
        decode(TOPIC_MESSAGES.read_on_all_cores(spark, data_dir))
    )
    return find_combined_feed_bursts(
        topic_events, RECORDED_EVENTS.read(spark, data_dir), limits
    )


def custom_detection_rule(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    max_jitter_ms: int = 100,
    more_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply the volume and regular-interval rules, plus ``more_rules``, to retained event times."""
    rules = {
        "volume": custom_rules.volume_rule(limits.min_events),
        "steady": custom_rules.regular_interval_rule(limits.min_events, max_jitter_ms),
        **(more_rules or {}),
    }
    return custom_rules.apply_rules(
        RECORDED_EVENTS.read(spark, data_dir), rules, limits
    )
