"""Reports and blocklists derived from the result table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from burstwatch.operators import host_filter, reports, sketches
from burstwatch.sources.folders import materialize, resolve_output_folder
from burstwatch.sources.tables import LABELLED_EVENTS, RECORDED_EVENTS
from burstwatch.sources.versioned import VersionedTable, publish


def bot_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total and flagged event and host counts by hour, by day and overall."""
    return reports.traffic_rollup(LABELLED_EVENTS.read(spark, data_dir))


def top_attacked_urls(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each day's pages by the bot traffic they received."""
    return reports.most_attacked_pages(LABELLED_EVENTS.read(spark, data_dir), places)


def site_clean_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily billable clicks and its click rate with and without bots."""
    return reports.click_rates(LABELLED_EVENTS.read(spark, data_dir))


def repeat_offenders(
    spark: SparkSession, data_dir: str, *, min_days: int = 2
) -> DataFrame:
    """List the hosts flagged on at least ``min_days`` days, as candidates for a long-term block."""
    blocklists = reports.daily_blocklists(LABELLED_EVENTS.read(spark, data_dir))
    return reports.find_recurring_bots(blocklists, min_days)


def blocklist_daily_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish daily blocklists and their day-over-day changes, partitioned by date.

    A run overwrites the blocklists for the dates in its input and preserves all other dates. The
    published changes are computed from all stored blocklists; the returned changes are computed
    from this run's blocklists only.
    """
    folder = resolve_output_folder(spark, output)
    results = LABELLED_EVENTS.read(spark, data_dir)
    result_dates = materialize(reports.get_result_dates(results))

    def overwrite_dates(
        table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        table = VersionedTable(spark, f"{folder}/{table_name}", seed=df.limit(0))
        unchanged_rows = table.read().join(result_dates, "list_date", "left_anti")
        return table.replace(df.unionByName(unchanged_rows), partition_by=partition_by)

    all_dates = overwrite_dates("blocklist_dates", result_dates)
    blocklists = overwrite_dates(
        "blocklists", reports.daily_blocklists(results), ["list_date"]
    )
    changes = reports.blocklist_changes(blocklists, all_dates)
    publish(changes, f"{folder}/blocklist_changes", ["list_date"])
    return reports.blocklist_changes(
        blocklists.join(result_dates, "list_date", "left_semi"), result_dates
    )


def approx_known_bot_filter(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of all hosts ever flagged and probe it with the recorded feed's hosts."""
    folder = resolve_output_folder(spark, output)
    bot_events = LABELLED_EVENTS.read(spark, data_dir).where("is_bot")
    known_bots = materialize(bot_events.select("ip").dropna().distinct())
    bloom_filter = publish(
        host_filter.build_bloom_filter(known_bots), f"{folder}/bot_filter"
    )
    events = RECORDED_EVENTS.read(spark, data_dir).dropna(subset="ip")
    host_counts = events.groupBy("ip").agg(count("*").alias("events"))
    return host_filter.probe_bloom_filter(host_counts, bloom_filter).withColumnRenamed(
        "maybe_member", "maybe_bot"
    )


def approx_site_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct unflagged hosts per site, daily and overall, from stored daily sketches."""
    folder = resolve_output_folder(spark, output)
    daily_sketches = sketches.build_daily_reach_sketches(
        LABELLED_EVENTS.read(spark, data_dir)
    )
    return sketches.estimate_site_reach(
        publish(daily_sketches, f"{folder}/reach_summaries")
    )
