"""Boundary tests with hand-computed results and rows on both sides of every threshold."""

from __future__ import annotations

from collections import Counter

from burstwatch.plans import detection, ingest, investigation, state, tuning
from tests.builders import T0, to_multiset, event, message, result, write_tables

MINUTE = 60_000


def make_host_events(ip, count, offset_ms, arrival_ms=None, **fields):
    """Build ``count`` events with unique IDs for one host. Times are offsets from ``T0``."""
    arrival_ms = None if arrival_ms is None else T0 + arrival_ms
    return [event(ip, T0 + offset_ms, arrival_ms, **fields) for _ in range(count)]


def run_job(job, spark, data_dir, *event_groups, **options):
    return to_multiset(
        job(
            spark,
            write_tables(data_dir, recorded_events=sum(event_groups, [])),
            **options,
        )
    )


def rows(*expected):
    return Counter(expected)


def test_ban_length_sweep(spark, tmp_path):
    events = (
        make_host_events("a", 20, 0)
        + make_host_events("a", 1, MINUTE - 1)
        + make_host_events("a", 1, MINUTE)
    )
    events += make_host_events("a", 20, 2 * MINUTE) + make_host_events(None, 19, 0)
    data_dir = write_tables(
        tmp_path, labelled_events=[result(row, True) for row in events]
    )
    sweep_df = tuning.ban_length_sweep(spark, data_dir, bans_ms=[MINUTE, 5 * MINUTE])
    assert to_multiset(sweep_df) == rows((MINUTE, 41, 2), (5 * MINUTE, 42, 1))


def test_lateness_sweep(spark, tmp_path):
    event_groups = (
        make_host_events("pace", 1, MINUTE),
        make_host_events("a", 19, 1, 2 * MINUTE),
        make_host_events("a", 1, 0, 2 * MINUTE),
    )
    watermark_delays = [MINUTE - 1, MINUTE, MINUTE + 1]
    assert run_job(
        tuning.lateness_sweep,
        spark,
        tmp_path,
        *event_groups,
        allowances_ms=watermark_delays,
    ) == rows(
        (MINUTE - 1, 1, 20, 0, 1), (MINUTE, 20, 1, 0, 1), (MINUTE + 1, 21, 0, 1, 0)
    )


def test_detection_delay(spark, tmp_path):
    split_burst = make_host_events("split", 19, 0), make_host_events("split", 2, 10_000)
    missed_burst = make_host_events(None, 1, 10 * MINUTE, 0), make_host_events(
        None, 20, 0, MINUTE
    )
    future_dated = make_host_events("ahead", 20, MINUTE, 0)
    below_threshold = make_host_events("human", 19, 0) + make_host_events(
        "human", 1, 10_001
    )
    assert run_job(
        tuning.detection_delay,
        spark,
        tmp_path,
        *split_burst,
        *missed_burst,
        future_dated,
        below_threshold,
    ) == rows(
        ("split", T0 + 10_000, T0 + 20_000, 10_000, 19),
        (None, T0, None, None, 21),
        ("ahead", T0 + MINUTE, T0 + 10_000, -50_000, 0),
    )


def test_host_clock_skew(spark, tmp_path):
    delays_by_host = {
        "behind": [0, 0, 60_001, 70_000, 80_000],
        "on the limit": [0, 0, 60_000, 70_000, 80_000],
        "too few": [90_000] * 4,
        "lower middle is punctual": [0, 0, 0, 90_000, 90_000, 90_000],
        None: [-90_000, -80_000, -60_001, 0, 0, 5],
    }
    event_groups = (
        make_host_events(ip, 1, 0, delay)
        for ip, delays in delays_by_host.items()
        for delay in delays
    )
    assert run_job(tuning.host_clock_skew, spark, tmp_path, *event_groups) == rows(
        ("behind", 5, 0, 60_001, 80_000, "behind"),
        (None, 6, -90_000, -60_001, 5, "ahead"),
    )


def test_host_any_window_bot(spark, tmp_path):
    buckets = [("live", 0, 20, 1), ("live", 600_000, 1, 600_000), ("under", 0, 19, 9)]
    buckets += [(None, 0, 20, 0), (None, 600_000, 19, 600_000)]
    result_df = state.host_any_window_bot(
        spark, write_tables(tmp_path, bucket_states=buckets)
    )
    assert to_multiset(result_df) == rows(
        ("live", 600_000, 1, True, 1),
        (None, 600_000, 1, False, None),
        ("under", 9, 0, False, None),
    )


def test_host_activity_profile(spark, tmp_path):
    visits = [(0, "u"), (0, "U"), (3_000, None), (10_000, "u"), (10_001, "u")]
    event_groups = [
        make_host_events("a", 1, offset_ms, url=url) for offset_ms, url in visits
    ]
    null_ip_events = [*make_host_events(None, 1, 5, url=None), event(None, None, T0)]
    assert run_job(
        detection.host_activity_profile, spark, tmp_path, *event_groups, null_ip_events
    ) == rows(("a", 5, T0, T0 + 10_001, 2, 4, 1), (None, 1, T0 + 5, T0 + 5, 0, 1, None))


def test_latest_burst_per_host(spark, tmp_path):
    bursts = (
        make_host_events("a", 25, 0),
        make_host_events("a", 2, MINUTE),
        make_host_events("a", 19, MINUTE + 10_000),
    )
    below_threshold = make_host_events("b", 1, 0), make_host_events("b", 19, 10_001)
    assert run_job(
        detection.latest_burst_per_host, spark, tmp_path, *bursts, *below_threshold
    ) == rows(("a", T0 + MINUTE, 21, T0 + MINUTE + 10_000))


def test_union_feed_bursts(spark, tmp_path):
    topic_events = (
        make_host_events("both", 10, 0)
        + make_host_events("apart", 10, 0)
        + make_host_events("topic", 20, 0)
        + make_host_events(None, 9, 0)
    )
    recorded_events = (
        make_host_events("both", 10, 10_000)
        + make_host_events("apart", 10, 10_001)
        + make_host_events(None, 20, 0)
    )
    data_dir = write_tables(
        tmp_path,
        topic_messages=map(message, topic_events),
        recorded_events=recorded_events,
    )
    assert to_multiset(detection.union_feed_bursts(spark, data_dir)) == rows(
        ("both", 20, 10, 10, 20, True),
        ("topic", 20, 20, 0, 20, False),
        (None, 20, 0, 20, 20, False),
    )


def test_subtract_written_events(spark, tmp_path):
    recorded_events = (
        make_host_events(None, 3, 0, url=None)
        + make_host_events("done", 1, 0)
        + [event("a", None, T0, url="u")]
    )
    written_events = (
        make_host_events(None, 1, 0, url=None)
        + make_host_events(None, 2, 0, url="")
        + make_host_events("done", 2, 0)
    )
    labelled_events = [result(row, True) for row in written_events]
    data_dir = write_tables(
        tmp_path, recorded_events=recorded_events, labelled_events=labelled_events
    )
    assert to_multiset(ingest.subtract_written_events(spark, data_dir)) == rows(
        ("click", None, T0, None, 2), ("click", "a", None, "u", 1)
    )


def test_subnet_bursts(spark, tmp_path):
    distributed_burst = make_host_events("10.0.1.1", 19, 0), make_host_events(
        "10.0.1.255", 1, 9_999
    )
    single_host_burst = make_host_events("10.0.2.1", 20, 0), make_host_events(
        "10.0.2.2", 1, 0
    )
    invalid_ip_events = (
        make_host_events(ip, 1, 0)
        for ip in ("10.0.3.01", "10.0.3.256", "10.0.3.2:80", "10.0.3.2\n")
    )
    below_threshold = (
        make_host_events("10.0.3.1", 19, 0),
        make_host_events("10.0.3.2", 1, 10_000),
        *invalid_ip_events,
    )
    assert run_job(
        investigation.subnet_bursts,
        spark,
        tmp_path,
        *distributed_burst,
        *single_host_burst,
        *below_threshold,
    ) == rows(("10.0.1.0/24", T0, 20, 2, 19))


def test_url_swarms(spark, tmp_path):
    def make_url_events(url, host_count, offset_ms, **fields):
        return [
            event(str(host), T0 + offset_ms, url=url, **fields)
            for host in range(host_count)
        ]

    event_groups = [
        make_url_events("sudden", 4, -1),
        make_url_events("sudden", 20, 0),
        make_url_events("sudden", 1, 9_999),
    ]
    event_groups += [
        make_url_events("popular", 5, -1),
        make_url_events("popular", 24, 0),
    ]
    event_groups += [
        make_url_events("paused", 19, -10_001),
        make_url_events("paused", 20, 0),
    ]
    event_groups += [make_url_events("viewed", 20, 0, event_type="view")]
    assert run_job(investigation.url_swarms, spark, tmp_path, *event_groups) == rows(
        ("sudden", T0, 21, 20, 4), ("paused", T0, 20, 20, 0)
    )


def test_backfill_disagreement(spark, tmp_path):
    single_batch_burst = make_host_events("a", 19, 0), make_host_events("a", 1, 1)
    late_burst = make_host_events("b", 1, 10 * MINUTE, 0), make_host_events(
        "b", 20, 0, 10 * MINUTE
    )
    assert run_job(
        tuning.backfill_disagreement, spark, tmp_path, *single_batch_burst, *late_burst
    ) == rows((T0, 21, 1, 19, 0), (T0 + 10 * MINUTE, 20, 0, 0, 20))


def test_watermark_pushers(spark, tmp_path):
    future_dated = make_host_events("fast", 1, 11 * MINUTE, 0), make_host_events(
        "second", 1, 11 * MINUTE, 1
    )
    dropped = make_host_events("a", 2, MINUTE), make_host_events(None, 1, 10_000)
    unaffected = make_host_events("spared", 1, MINUTE + 1), make_host_events(
        "late anyway", 1, 0, 10 * MINUTE
    )
    assert run_job(
        tuning.watermark_pushers, spark, tmp_path, *future_dated, *dropped, *unaffected
    ) == rows(("fast", 11 * MINUTE, 3, 2))


def test_respelled_host_bursts(spark, tmp_path):
    cross_variant_burst = (
        make_host_events("192.0.2.1", 10, 0),
        make_host_events("192.0.2.1:80", 9, 1),
        make_host_events(" 192.0.2.1, x", 1, 10_000),
    )
    single_variant_burst = make_host_events("2001:DB8::1", 20, 0), make_host_events(
        "[2001:db8::1]:443", 1, 0
    )
    below_threshold = make_host_events("192.0.2.2", 10, 0), make_host_events(
        "192.0.2.2 ", 10, 10_001
    )
    event_groups = (
        *cross_variant_burst,
        *single_variant_burst,
        *below_threshold,
        make_host_events("192.0.2.3:80", 30, 0),
    )
    assert run_job(
        investigation.respelled_host_bursts, spark, tmp_path, *event_groups
    ) == rows(
        ("192.0.2.1", 3, 20, 10, 20, True),
        ("2001:db8::1", 2, 21, 20, 21, False),
        ("192.0.2.2", 2, 20, 10, 10, False),
    )
