"""Parameter tuning: backtests, and the impact of retries, clock skew and strict decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from burstwatch.limits import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, Limits
from burstwatch.operators import backtests, feed_audits
from burstwatch.operators.batches import with_batch
from burstwatch.operators.decoding import decode
from burstwatch.operators.result_table import results_to_events
from burstwatch.operators.sketches import estimate_delay_percentiles
from burstwatch.operators.topic_audits import compare_decoders
from burstwatch.sources.tables import LABELLED_EVENTS, RECORDED_EVENTS, TOPIC_MESSAGES

_BAN_DURATIONS_MS = (MINUTE_MS, 5 * MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, DAY_MS)
_ALLOWED_LATENESS_MS = (
    10 * SECOND_MS,
    MINUTE_MS,
    5 * MINUTE_MS,
    10 * MINUTE_MS,
    30 * MINUTE_MS,
)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    thresholds: Sequence[int] = (10, 15, 20, 30, 50),
    widths_ms: Sequence[int] = (5 * SECOND_MS, 10 * SECOND_MS, 30 * SECOND_MS),
) -> DataFrame:
    """Backtest a grid of event thresholds and window widths, reporting the traffic each flags."""
    events = RECORDED_EVENTS.read(spark, data_dir)
    return backtests.sweep_thresholds(events, limits, thresholds, widths_ms)


def ban_length_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    bans_ms: Sequence[int] = _BAN_DURATIONS_MS,
) -> DataFrame:
    """Backtest ban durations on the result table, reporting blocked traffic and repeat bans."""
    events = results_to_events(LABELLED_EVENTS.read(spark, data_dir))
    return backtests.sweep_ban_lengths(events, limits, bans_ms)


def lateness_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    allowances_ms: Sequence[int] = _ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Count the events and tumbling detections lost under each allowed lateness setting."""
    batched_events = with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    return backtests.sweep_lateness(batched_events, limits, allowances_ms)


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, *, window_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Estimate event-to-arrival delay percentiles per time window, to tune the watermark."""
    return estimate_delay_percentiles(RECORDED_EVENTS.read(spark, data_dir), window_ms)


def rule_disagreement(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Find the hosts that the sliding and tumbling rules label differently."""
    return backtests.compare_rules(RECORDED_EVENTS.read(spark, data_dir), limits)


def backfill_disagreement(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    window_ms: int = 10 * MINUTE_MS,
) -> DataFrame:
    """Count the streaming labels that a backfill would change, to measure label stability."""
    batched_events = with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    return backtests.compare_stream_with_backfill(batched_events, limits, window_ms)


def decoder_disagreement(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Report host traffic only lenient decoding accepts, and whether dropping it hides a burst."""
    return compare_decoders(
        decode(TOPIC_MESSAGES.read_on_all_cores(spark, data_dir)), limits
    )


def detection_delay(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Measure how long the sliding detector takes to flag each bursting host."""
    batched_events = with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    return backtests.detection_delays(batched_events, limits)


def redelivery_impact(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Find the hosts that reach the threshold only because of retries and duplicate rows."""
    return feed_audits.duplicate_impact(RECORDED_EVENTS.read(spark, data_dir), limits)


def host_clock_skew(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance_ms: int = MINUTE_MS,
    min_events: int = 5,
) -> DataFrame:
    """Find hosts with consistent clock skew, whose events get dropped or advance the watermark."""
    events = RECORDED_EVENTS.read(spark, data_dir)
    return feed_audits.detect_clock_skew(events, tolerance_ms, min_events)


def watermark_pushers(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Find the hosts whose future timestamps caused the watermark to drop on-time events."""
    batched_events = with_batch(RECORDED_EVENTS.read(spark, data_dir), limits)
    return feed_audits.future_timestamp_impact(batched_events, limits)
