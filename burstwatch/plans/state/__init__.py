"""Maintenance jobs that merge, clean up, audit and rebuild the persisted state of both rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, sort_array

from burstwatch.limits import Limits
from burstwatch.operators import buckets, host_state
from burstwatch.operators.host_state import decode_states, encode_states
from burstwatch.operators.result_table import results_to_events
from burstwatch.operators.state_growth import state_size_by_minute
from burstwatch.plans.merging import merge_new_files
from burstwatch.sources.folders import resolve_output_folder
from burstwatch.sources.tables import (
    BUCKET_STATES,
    HOST_STATES,
    LABELLED_EVENTS,
    RECORDED_EVENTS,
)
from burstwatch.sources.versioned import publish


def decode_state_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the host state table into typed rows, dropping corrupt entries."""
    return decode_states(HOST_STATES.read_on_all_cores(spark, data_dir))


def host_state_snapshot(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Compute each host's sliding state (retained timestamps and verdict) from recorded events."""
    return host_state.states_from_events(RECORDED_EVENTS.read(spark, data_dir), limits)


def rebuild_state_table(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Recover a lost host state table from the result table.

    A shared-state job that is given the same ``output`` starts from the recovered table.
    """
    events = results_to_events(LABELLED_EVENTS.read(spark, data_dir)).dropna(
        subset="ip"
    )
    encoded_states = encode_states(host_state.states_from_events(events, limits))
    return publish(
        encoded_states, f"{resolve_output_folder(spark, output)}/{HOST_STATES.name}"
    )


def merge_host_state(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge recorded events into a copy of the host state table.

    The table tracks which files it has ingested, so later runs merge only new files.
    """

    def compute_updates(stored_states: DataFrame, events: DataFrame) -> DataFrame:
        return encode_states(
            host_state.upsert_states(decode_states(stored_states), events, limits)
        )

    feed = RECORDED_EVENTS.feed(spark, data_dir)
    merged = merge_new_files(
        HOST_STATES,
        feed,
        data_dir,
        resolve_output_folder(spark, output),
        compute_updates,
    )
    sorted_clicks = sort_array("recent_clicks").alias("recent_clicks")
    states = decode_states(merged.fillna("kept", "outcome"))
    return states.select("ip", sorted_clicks, "is_bot", "detection_time", "outcome")


def expire_bans(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Clean up a copy of the host state table: lift expired bans and drop empty entries."""
    table = HOST_STATES.copy_in(spark, data_dir, resolve_output_folder(spark, output))
    cleaned_states = host_state.clean_up_states(decode_states(table.read()), limits)
    table.replace(encode_states(cleaned_states.drop("lifted")))
    click_count = size("recent_clicks").cast("bigint").alias("click_count")
    return cleaned_states.select(
        "ip", click_count, "is_bot", "detection_time", "lifted"
    )


def state_table_audit(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Find host states that are corrupt, untrimmed or inconsistent with their own timestamps."""
    return host_state.audit_states(
        HOST_STATES.read_on_all_cores(spark, data_dir), limits
    )


def migrate_state_to_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Convert sliding state into a bucket table, to switch rules without losing traffic history."""
    migrated = buckets.buckets_from_states(decode_state_json(spark, data_dir), limits)
    return publish(
        migrated, f"{resolve_output_folder(spark, output)}/{BUCKET_STATES.name}"
    )


def host_any_window_bot(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Read every host's tumbling verdict from the bucket table."""
    return buckets.host_verdicts(BUCKET_STATES.read(spark, data_dir), limits)


def merge_window_state(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Merge recorded events into a copy of the bucket table and re-evaluate each bucket.

    The table tracks which files it has ingested, so later runs merge only new files.
    """
    feed = RECORDED_EVENTS.feed(spark, data_dir)
    compute_updates = partial(buckets.advance_buckets, limits=limits)
    merged = merge_new_files(
        BUCKET_STATES,
        feed,
        data_dir,
        resolve_output_folder(spark, output),
        compute_updates,
    )
    flagged = buckets.flag_buckets(merged.fillna(False, "newly_flagged"), limits)
    return flagged.select(
        *BUCKET_STATES.columns, "is_bot", "detection_time", "newly_flagged"
    )


def evict_idle_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Prune a copy of the bucket table to the buckets that can still affect a verdict."""
    table = BUCKET_STATES.copy_in(spark, data_dir, resolve_output_folder(spark, output))
    retained_buckets = buckets.evict_expired_buckets(table.read(), limits)
    table.replace(retained_buckets.drop("reason"))
    return retained_buckets


def state_growth_report(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Report the sliding detector's state size and share of idle hosts per minute."""
    return state_size_by_minute(RECORDED_EVENTS.read(spark, data_dir), limits)
