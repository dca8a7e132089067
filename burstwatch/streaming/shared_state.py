"""Streaming jobs that update the shared host state table and apply its bans to events."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from burstwatch.functions.columns import is_true
from burstwatch.functions.times import saturating_elapsed
from burstwatch.limits import Limits
from burstwatch.operators.host_state import (
    upsert_states,
    decode_states,
    encode_states,
    clean_up_states,
)
from burstwatch.operators.hot_keys import skew_aware_join, estimate_size_bytes
from burstwatch.sources.folders import materialize
from burstwatch.sources.sinks import Sink
from burstwatch.sources.versioned import VersionedTable
from burstwatch.streaming.job import StreamJob, cached, for_each_batch

# A few million IP addresses. Broadcasting them costs far less than shuffling all known hosts.
_MAX_BROADCAST_SENDER_BYTES = 64 * 2**20


def open_state_table(
    path: str, initial_states: DataFrame, limits: Limits
) -> VersionedTable:
    """Open the state table at ``path``, seeding a new one with the valid ``initial_states``.

    A ban can expire only when its host sends events, so one initial cleanup covers inactive hosts.
    """
    table = VersionedTable(
        initial_states.sparkSession, path, ["ip"], seed=initial_states
    )
    if not table.commits():
        table.replace(
            encode_states(
                clean_up_states(decode_states(initial_states), limits).drop("lifted")
            )
        )
    return table


@contextmanager
def states_of_senders(states: VersionedTable, events: DataFrame) -> Iterator[DataFrame]:
    """Yield the decoded states of the hosts in ``events``, cached until the context exits.

    Other entries are never decoded, and are shuffled only if there are too many IPs to broadcast.
    """
    with cached(events.select("ip").distinct()) as active_ips:
        can_broadcast = estimate_size_bytes(active_ips) <= _MAX_BROADCAST_SENDER_BYTES
        encoded_states = states.read(
            broadcast(active_ips) if can_broadcast else active_ips
        )
        with cached(decode_states(encoded_states)) as current_states:
            yield current_states


def upsert_host_states(
    states: VersionedTable,
    current_states: DataFrame,
    events: DataFrame,
    limits: Limits,
    tag: str,
) -> None:
    """Apply the events to their hosts' ``current_states`` and upsert the result."""
    states.upsert(
        encode_states(upsert_states(current_states, events, limits).drop("outcome")),
        tag,
    )


def state_keeper(
    events: DataFrame, states: VersionedTable, limits: Limits
) -> StreamJob:
    """Upsert the states of the hosts seen in each micro-batch."""

    def upsert_batch(batch: DataFrame, tag: str) -> None:
        with states_of_senders(states, batch) as current_states:
            upsert_host_states(states, current_states, batch, limits, tag)

    return StreamJob(
        events.sparkSession,
        for_each_batch(events.select("ip", "event_time"), upsert_batch),
    )


def known_bot_tagger(
    events: DataFrame, encoded_states: DataFrame, output: Sink, limits: Limits
) -> StreamJob:
    """Append events enriched with ``known_host``, the stored ``is_bot`` and ``ban_active``.

    ``ban_active`` is true if the event time falls within the host's ban. The stored verdicts are
    decoded once, without their click timestamps.
    """
    verdicts = materialize(decode_states(encoded_states).drop("recent_clicks"))
    within_ban = saturating_elapsed("detection_time", "event_time").between(
        0, limits.ban_ms - 1
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        enriched = skew_aware_join(batch, verdicts, ["ip"]).select(
            *batch.columns,
            col("is_bot").isNotNull().alias("known_host"),
            is_true("is_bot").alias("is_bot"),
            is_true(col("is_bot") & within_ban).alias("ban_active"),
        )
        output.append(enriched, tag)

    return StreamJob(events.sparkSession, for_each_batch(events, write_batch))
