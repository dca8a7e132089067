"""Test the ML jobs for held-out accuracy, data leakage and agreement with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from burstwatch.models import early_warning
from burstwatch.operators.result_table import results_to_events
from burstwatch.plans import investigation
from burstwatch.sources.versioned import VersionedTable
from tests.builders import T0, to_multiset, event, make_dataframe, result, write_tables
from tests.sql_check import run_sql

DAY = 86_400_000
FEATURES = ["log_events", "log_peak", "click_share"]

SESSIONS_SQL = """
    WITH timed AS (
        SELECT *, floor(epoch_us(event_time) / 1000)::BIGINT AS t,
            t - lag(t) OVER (PARTITION BY ip ORDER BY t, id) AS gap
        FROM labelled_events
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 600000) OVER (PARTITION BY ip ORDER BY t, id) AS session
        FROM timed WHERE ip NOT NULL
    )
    SELECT ip, min(t) AS session_start, bool_or(is_bot) AS became_bot,
        list(t ORDER BY t)[5] - min(t) AS span,
        min(t) // 86400000 + 1 >= (SELECT max(t) // 86400000 FROM timed) AS held_out
    FROM numbered GROUP BY ip, session HAVING count(*) >= 5
"""


def query_behaviour_features(
    data_dir: str, events_sql: str, group_keys: str
) -> pd.DataFrame:
    sql = f"""
        SELECT {group_keys}, count(*) AS events, max(in_bucket) AS peak, ln(events) AS log_events,
            ln(peak) AS log_peak, count(*) FILTER (event_type = 'click') / events AS click_share,
            bool_or(is_bot) AS flagged
        FROM (
            SELECT *, floor(t / 3600000)::BIGINT * 3600000 AS hour_start,
                count(*) OVER (PARTITION BY ip, floor(t / 10000)) AS in_bucket
            FROM ({events_sql}) WHERE ip NOT NULL AND t NOT NULL
        )
        GROUP BY {group_keys}"""
    return run_sql(sql, data_dir).to_pandas()


RECORDED_SQL = "SELECT *, event_time AS t, false AS is_bot FROM recorded_events"
LABELLED_SQL = "SELECT *, epoch_us(event_time) / 1000 AS t FROM labelled_events"


def auc(scores: pd.Series, labels: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def log_loss(scores, labels: pd.Series) -> float:
    return -np.log(np.where(labels, scores, 1 - scores)).mean()


def best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(40):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            centroids = np.array(
                [points[nearest == k].mean(axis=0) for k in np.unique(nearest)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_early_warning_outperforms_baselines_on_held_out_sessions(
    spark, sample_dir, tmp_path
):
    sessions = run_sql(SESSIONS_SQL, sample_dir).to_pandas()
    predictions = investigation.early_warning_model(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    held_out = sessions[sessions.held_out].merge(predictions, validate="one_to_one")
    assert len(held_out) == len(predictions) == sessions.held_out.sum()

    labels = held_out.became_bot
    train_base_rate = sessions[~sessions.held_out].became_bot.mean()
    assert auc(held_out.score, labels) >= auc(-held_out.span, labels)
    assert log_loss(held_out.score, labels) < log_loss(train_base_rate, labels)
    metrics = (
        VersionedTable(spark, str(tmp_path / "early_warning/metrics")).read().first()
    )
    assert metrics["auc"] == pytest.approx(auc(held_out.score, labels))
    assert metrics["log_loss"] == pytest.approx(log_loss(held_out.score, labels))


def test_early_warning_sessionizes_edge_case_tables(spark, awkward_dir):
    sessions = run_sql(SESSIONS_SQL, awkward_dir).to_pandas()
    expected = sessions[sessions.held_out][["ip", "session_start", "became_bot"]]
    predictions = investigation.early_warning_model(spark, awkward_dir).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        expected.itertuples(index=False, name=None)
    )


def test_features_do_not_leak_labels_or_future_events(spark):
    initial_events = [event("a", T0 + 400_000 * n) for n in range(5)]
    later_events = [event("a", T0 + 1_600_000, url="other")] + [
        event("a", T0 + DAY) for _ in range(4)
    ]

    def build_features(events, is_bot):
        results_df = make_dataframe(
            spark, [result(row, is_bot) for row in events], "labelled_events"
        )
        return to_multiset(
            early_warning.build_session_features(
                results_to_events(results_df), 5, 600_000
            ),
            "features",
        )

    assert (
        build_features(initial_events, False)
        == build_features(initial_events + later_events, True)
        != {}
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], 1 / 2), ([True], 2 / 3), ([False, False], 1 / 4)]
)
def test_early_warning_uses_smoothed_prior_when_a_class_is_missing(
    spark, tmp_path, training, expected
):
    sessions = [(str(n), T0, is_bot) for n, is_bot in enumerate(training)]
    sessions.append(("new", T0 + 2 * DAY, True))
    results = [
        result(event(ip, time), is_bot)
        for ip, time, is_bot in sessions
        for _ in range(5)
    ]
    data_dir = write_tables(tmp_path, labelled_events=results)
    predictions_df = investigation.early_warning_model(spark, data_dir)
    assert [row["score"] for row in predictions_df.collect()] == [
        pytest.approx(expected, abs=0.001)
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clustering_cost_is_close_to_best_kmeans_restart(
    spark, data_dirs, tables, tmp_path
):
    data_dir = data_dirs[tables]
    hosts = query_behaviour_features(data_dir, RECORDED_SQL, "ip").query("events >= 5")
    assignments_df = investigation.host_behaviour_clusters(
        spark, data_dir, output=str(tmp_path)
    )
    clustered = hosts.merge(assignments_df.toPandas(), validate="one_to_one")
    assert len(clustered) == len(hosts) == assignments_df.count()
    assert set(clustered.cluster_id) == set(range(5))

    points = (clustered[FEATURES] - hosts[FEATURES].mean()) / hosts[FEATURES].std(
        ddof=0
    )
    cost = (
        ((points - points.groupby(clustered.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert cost <= 1.15 * best_kmeans_cost(points.to_numpy(), 5)
    saved_model = VersionedTable(spark, str(tmp_path / "host_clusters")).read().first()
    assert saved_model["mean"] == pytest.approx(list(hosts[FEATURES].mean()))
    assert len(saved_model["centres"]) == 5


@pytest.mark.parametrize("sizes", [[5, 5], [5, 5, 9, 30]])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, tmp_path, sizes):
    events = [
        event(str(host), T0) for host, size in enumerate(sizes) for _ in range(size)
    ]
    data_dir = write_tables(tmp_path, recorded_events=events)
    clustered = to_multiset(
        investigation.host_behaviour_clusters(spark, data_dir), "cluster_id", "events"
    )
    assert set(clustered) == set(enumerate(sorted(set(sizes))))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    baseline = query_behaviour_features(data_dir, LABELLED_SQL, "ip, hour_start").query(
        "not flagged"
    )[FEATURES]
    precision = np.linalg.inv(np.cov(baseline.T, bias=True) + 0.001 * np.eye(3))
    hourly_features = query_behaviour_features(data_dir, RECORDED_SQL, "ip, hour_start")
    scores = investigation.host_anomaly_scores(spark, data_dir).toPandas()
    scored = hourly_features.merge(scores, validate="one_to_one")
    assert len(scored) == len(hourly_features) == len(scores)
    deviations = (scored[FEATURES] - baseline.mean()).to_numpy()
    assert list(scored.score) == pytest.approx(
        ((deviations @ precision) * deviations).sum(axis=1), 1e-9
    )


def test_anomaly_scores_are_null_without_baseline_data(spark, tmp_path):
    bot_event = event("a", -1, T0)
    data_dir = write_tables(
        tmp_path, labelled_events=[result(bot_event, True)], recorded_events=[bot_event]
    )
    scores_df = investigation.host_anomaly_scores(spark, data_dir)
    assert to_multiset(scores_df) == {("a", -3_600_000, 1, 1, None): 1}
