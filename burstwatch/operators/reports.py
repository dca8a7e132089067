"""Reports on the result table, by UTC date of ``event_time``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    inline,
    lit,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
)

from burstwatch.functions.addresses import (
    lower_ascii,
    strip_query_and_fragment,
    extract_site,
)
from burstwatch.functions.times import utc_date, utc_hour
from burstwatch.operators.hot_keys import top_n_per_key


def traffic_rollup(results: DataFrame) -> DataFrame:
    """Count total and flagged events and hosts at each ``grain``: hour, day and all."""
    hourly_host_counts = results.groupBy(
        utc_date("event_time").alias("event_date"),
        utc_hour("event_time").alias("event_hour"),
        "ip",
    ).agg(count("*").alias("events"), count_if("is_bot").alias("bot_events"))
    sums = (F.sum("events").alias("events"), F.sum("bot_events").alias("bot_events"))
    host_rollup = hourly_host_counts.groupingSets(
        [["event_date", "event_hour", "ip"], ["event_date", "ip"], ["ip"]],
        "event_date",
        "event_hour",
        "ip",
    ).agg(*sums)
    # Grouping sets produce no grand total row for an empty table.
    zero_row = results.sparkSession.sql("SELECT 0 AS events, 0 AS bot_events")
    grain = when(col("event_date").isNull(), "all").when(
        col("event_hour").isNull(), "day"
    )
    return (
        host_rollup.unionByName(zero_row, allowMissingColumns=True)
        .groupBy(grain.otherwise("hour").alias("grain"), "event_date", "event_hour")
        .agg(
            *sums,
            count("ip").alias("hosts"),
            count(when(col("bot_events") > 0, col("ip"))).alias("bot_hosts"),
        )
        .withColumn("bot_share", try_divide("bot_events", "events"))
    )


def most_attacked_pages(results: DataFrame, n: int) -> DataFrame:
    """Return each date's top ``n`` pages by bot events, breaking ties by ascending ``page``."""
    pages = (
        results.select(
            utc_date("event_time").alias("event_date"),
            strip_query_and_fragment("url").alias("page"),
            "ip",
            "is_bot",
        )
        .where(col("page") != "")
        .groupBy("event_date", "page")
        .agg(
            count("*").alias("events"),
            count_if("is_bot").alias("bot_events"),
            count_distinct(when(col("is_bot"), col("ip"))).alias("bot_hosts"),
        )
        .where(col("bot_events") > 0)
    )
    ranked = top_n_per_key(pages, ["event_date"], [desc("bot_events"), "page"], n)
    return ranked.select(
        "event_date", "place", "page", "events", "bot_events", "bot_hosts"
    )


def click_rates(results: DataFrame) -> DataFrame:
    """Compute views, clicks and click-through rate per date and site, with and without bots."""
    event_type = lower_ascii(trim("event_type"))
    is_click = col("is_click")
    is_human = ~col("is_bot")
    return (
        results.where(event_type.isin("view", "click"))
        .withColumn("is_click", event_type == "click")
        .groupBy(
            utc_date("event_time").alias("event_date"),
            extract_site("url").alias("site"),
        )
        .agg(
            count_if(~is_click).alias("view_count"),
            count_if(is_click).alias("click_count"),
            count_if(~is_click & is_human).alias("clean_views"),
            count_if(is_click & is_human).alias("clean_clicks"),
        )
        .withColumns(
            {
                "raw_rate": try_divide("click_count", "view_count"),
                "clean_rate": try_divide("clean_clicks", "clean_views"),
            }
        )
    )


def daily_blocklists(results: DataFrame) -> DataFrame:
    """Return one row per ``list_date`` and flagged host, with its ``bot_events`` on that date."""
    return (
        results.where(col("is_bot") & col("ip").isNotNull())
        .groupBy(utc_date("event_time").alias("list_date"), "ip")
        .agg(count("*").alias("bot_events"))
    )


def get_result_dates(results: DataFrame) -> DataFrame:
    """Return each distinct ``list_date`` that has results, flagged or not."""
    return results.select(utc_date("event_time").alias("list_date")).distinct()


def blocklist_changes(blocklists: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the hosts added to and removed from each daily blocklist, up to the last date."""
    addition = struct(col("list_date"), lit(1).alias("step"))
    removal = struct(date_add("list_date", 1).alias("list_date"), lit(-1).alias("step"))
    last_date = dates.agg(F.max("list_date")).scalar()
    return (
        blocklists.select("ip", inline(array(addition, removal)))
        .groupBy("list_date", "ip")
        .agg(F.sum("step").alias("step"))
        .where((col("step") != 0) & (col("list_date") <= last_date))
        .withColumn("movement", when(col("step") > 0, "added").otherwise("removed"))
        .drop("step")
    )


def find_recurring_bots(blocklists: DataFrame, min_days: int) -> DataFrame:
    """Find hosts on at least ``min_days`` blocklists, with their longest daily streak."""
    row_number = F.row_number().over(Window.partitionBy("ip").orderBy("list_date"))
    return (
        blocklists.withColumn("streak", unix_date("list_date") - row_number)
        .groupBy("ip", "streak")
        .agg(
            count("*").alias("days"),
            F.min("list_date").alias("first_date"),
            F.max("list_date").alias("last_date"),
            F.sum("bot_events").alias("bot_events"),
        )
        .groupBy("ip")
        .agg(
            F.sum("days").alias("flagged_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("days").alias("longest_streak"),
            F.sum("bot_events").alias("bot_events"),
        )
        .where(col("flagged_days") >= min_days)
    )
