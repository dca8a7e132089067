"""Analysis beyond the per-host threshold: coordinated attacks and host behaviour models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from burstwatch.limits import MINUTE_MS, Limits
from burstwatch.models import anomalies, early_warning
from burstwatch.models.clusters import assign_clusters, fit_clusters
from burstwatch.operators import networks, swarms
from burstwatch.operators.profiles import compute_behaviour_features
from burstwatch.operators.result_table import results_to_events
from burstwatch.operators.sketches import find_heavy_hitters
from burstwatch.sources.folders import materialize, resolve_output_folder
from burstwatch.sources.tables import LABELLED_EVENTS, RECORDED_EVENTS
from burstwatch.sources.versioned import publish

_log = logging.getLogger(__name__)


def subnet_bursts(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Detect bursts distributed across hosts in the same subnet."""
    return swarms.detect_subnet_bursts(RECORDED_EVENTS.read(spark, data_dir), limits)


def respelled_host_bursts(
    spark: SparkSession, data_dir: str, *, limits: Limits = Limits()
) -> DataFrame:
    """Find senders counted as multiple hosts because their address varies in port or case."""
    return swarms.find_host_aliases(RECORDED_EVENTS.read(spark, data_dir), limits)


def url_swarms(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    min_hosts: int = 20,
    min_growth: int = 5,
) -> DataFrame:
    """Detect spikes in the number of hosts clicking a URL, even if each is below the threshold."""
    return swarms.detect_click_spikes(
        RECORDED_EVENTS.read(spark, data_dir), limits, min_hosts, min_growth
    )


def approx_heavy_hosts(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter hosts in bounded memory to identify hot keys and gateways."""
    return find_heavy_hitters(RECORDED_EVENTS.read(spark, data_dir), share)


def bot_rings(spark: SparkSession, data_dir: str, *, min_attacks: int = 5) -> DataFrame:
    """Group flagged hosts into rings: connected components linked by the URLs they attack."""
    return networks.find_attack_rings(
        LABELLED_EVENTS.read(spark, data_dir), min_attacks
    )


def suspicion_spread(
    spark: SparkSession, data_dir: str, *, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score unflagged hosts by propagating scores from known bots through shared URLs."""
    return networks.propagate_bot_scores(
        LABELLED_EVENTS.read(spark, data_dir), steps, damping
    )


def click_farm_core(
    spark: SparkSession, data_dir: str, *, min_clicks: int = 2, min_ties: int = 3
) -> DataFrame:
    """Find dense groups of hosts that repeatedly click the same URLs, regardless of click rate."""
    return networks.find_click_farm_core(
        RECORDED_EVENTS.read(spark, data_dir), min_clicks, min_ties
    )


def early_warning_model(
    spark: SparkSession,
    data_dir: str,
    *,
    opening_events: int = 5,
    gap_ms: int = 10 * MINUTE_MS,
    held_out_days: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Train a bot classifier on the first events of each session, and score held-out sessions.

    The model is saved with its held-out AUC and log loss, which are also logged.
    """
    model_dir = f"{resolve_output_folder(spark, output)}/early_warning"
    labelled = results_to_events(LABELLED_EVENTS.read(spark, data_dir))
    session_features = early_warning.build_session_features(
        labelled, opening_events, gap_ms
    )
    is_held_out = early_warning.is_recent(labelled, held_out_days)
    sessions = materialize(session_features.withColumn("held_out", is_held_out))
    early_warning.train(sessions.where(~col("held_out")), model_dir)
    predictions = early_warning.score(sessions.where("held_out"), model_dir)
    metrics = publish(early_warning.evaluate(predictions), f"{model_dir}/metrics")
    _log.info("early warning model on held-out sessions: %s", metrics.first().asDict())
    return predictions


def host_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    clusters: int = 5,
    min_host_events: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Cluster hosts by volume, burstiness and clicks, saving the feature scaling and centroids."""
    events = RECORDED_EVENTS.read(spark, data_dir).dropna(subset="ip")
    host_features = materialize(
        compute_behaviour_features(events, ["ip"], limits).where(
            col("events") >= min_host_events
        )
    )
    model = publish(
        fit_clusters(host_features, clusters),
        f"{resolve_output_folder(spark, output)}/host_clusters",
    )
    return assign_clusters(host_features, model).select(
        "ip", "events", "peak", "cluster_id"
    )


def host_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Limits = Limits(),
    output: str | None = None,
) -> DataFrame:
    """Fit a baseline on unflagged history and score the feed's host-hours by distance from it."""
    fitted = anomalies.fit_baseline(
        results_to_events(LABELLED_EVENTS.read(spark, data_dir)), limits
    )
    baseline = publish(
        fitted, f"{resolve_output_folder(spark, output)}/anomaly_baseline"
    )
    return anomalies.score_host_hours(
        RECORDED_EVENTS.read(spark, data_dir), baseline, limits
    )
