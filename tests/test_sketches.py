"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from burstwatch.operators import host_filter
from burstwatch.plans import investigation, reporting, tuning
from burstwatch.sources.versioned import publish
from tests.builders import T0, to_multiset, event, result, write_tables
from tests.sql_check import row_counts, run_sql

DAY = 86_400_000


def query_exact_values(sql: str, data_dir: str) -> dict:
    return dict(iter(row_counts(run_sql(sql, data_dir))))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_delay_percentiles(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    delays_by_window = query_exact_values(
        """SELECT epoch_us(arrived_at) // 600000000 * 600000,
            list(epoch_us(arrived_at) // 1000 - event_time)
        FROM recorded_events WHERE event_time NOT NULL GROUP BY 1""",
        data_dir,
    )
    windows = tuning.approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row["window_start"] for row in windows) == sorted(delays_by_window)
    for window_start, event_count, max_ms, *estimates in windows:
        delays = delays_by_window[window_start]
        assert (event_count, max_ms) == (len(delays), max(delays))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays)
                <= (quantile + 0.002) * event_count + 1
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (quantile - 0.002) * event_count - 1
            )


@pytest.mark.parametrize("order", [1, -1], ids=["heavy first", "heavy last"])
def test_finds_heavy_hitters_when_hosts_exceed_sketch_capacity(spark, tmp_path, order):
    event_counts = {"": 5_000, "at the share": 100, "under half of it": 49}
    event_counts |= {
        str(host): 1 for host in range(50_000 - sum(event_counts.values()))
    }
    event_counts[None] = 9_000
    events = [
        event(ip, None, T0) for ip, count in event_counts.items() for _ in range(count)
    ]
    data_dir = write_tables(tmp_path, recorded_events=events[::order])
    heavy_hitters = dict(investigation.approx_heavy_hosts(spark, data_dir).collect())
    assert heavy_hitters == pytest.approx({"": 5_000, "at the share": 100}, abs=50)


def test_site_reach_deduplicates_hosts_across_days(spark, tmp_path):
    visits = [(str(host), T0, "https://Big.example/a") for host in range(30_000)]
    visits += [
        (str(host), T0 + DAY, "http://big.example:80") for host in range(20_000, 40_000)
    ]
    visits += [("", T0, "x://small"), (None, T0, "x://small"), ("a", T0, "no scheme")]
    results = [result(event(ip, time, url=url), False) for ip, time, url in visits]
    results.append(result(event("bot", T0, url="x://small"), True))
    reach_df = reporting.approx_site_reach(
        spark, write_tables(tmp_path, labelled_events=results)
    )
    estimates = {
        (grain, site, str(day), n): hosts
        for grain, site, day, n, hosts in to_multiset(reach_df)
    }
    assert estimates == pytest.approx(
        {
            ("day", "big.example", "2024-01-01", 30_000): 30_000,
            ("day", "big.example", "2024-01-02", 20_000): 20_000,
            ("all", "big.example", "None", 50_000): 40_000,
            ("day", "small", "2024-01-01", 1): 1,
            ("all", "small", "None", 1): 1,
        },
        rel=0.05,
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_known_bot_filter_has_no_false_negatives(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    event_counts = query_exact_values(
        "SELECT ip, count(*) FROM recorded_events WHERE ip NOT NULL GROUP BY 1",
        data_dir,
    )
    is_bot_by_ip = query_exact_values(
        "SELECT ip, bool_or(is_bot) FROM labelled_events GROUP BY 1", data_dir
    )
    probe_rows = reporting.approx_known_bot_filter(spark, data_dir).collect()
    assert {ip: count for ip, count, _ in probe_rows} == event_counts
    assert {maybe_bot for ip, _, maybe_bot in probe_rows if is_bot_by_ip.get(ip)} == {
        True
    }
    false_positive_flags = [
        maybe_bot for ip, _, maybe_bot in probe_rows if not is_bot_by_ip.get(ip)
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


@pytest.mark.parametrize("members", [0, 1, 30, 40_000])
def test_saved_bloom_filter_has_bounded_size_and_false_positive_rate(
    spark, tmp_path, members
):
    hosts_df = spark.range(members + 20_000).select(
        col("id").cast("string").alias("ip"), (col("id") < members).alias("member")
    )
    saved_filter = publish(
        host_filter.build_bloom_filter(hosts_df.where("member")), str(tmp_path)
    )
    size_bytes = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    assert size_bytes <= 4 * members + 1_000
    confusion_matrix = to_multiset(
        host_filter.probe_bloom_filter(hosts_df, saved_filter), "member", "maybe_member"
    )
    assert confusion_matrix[True, True] == members
    assert confusion_matrix[False, True] <= (100 if members else 0)
