"""Anomaly scoring of hourly host traffic by Mahalanobis distance from a normal-traffic baseline."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit

from burstwatch.functions.times import window_start
from burstwatch.limits import HOUR_MS, Limits
from burstwatch.operators.profiles import BEHAVIOUR_FEATURES, compute_behaviour_features

_HOST_HOUR_KEY = ["ip", "hour_start"]
# Added to the diagonal to keep the covariance matrix invertible when a feature is constant.
_RIDGE = 0.001


def fit_baseline(labelled: DataFrame, limits: Limits) -> DataFrame:
    """Fit a baseline on the host-hours that have no flagged events.

    Returns one row with their count, ``host_hours``, and the ``mean`` and flattened population
    ``covariance`` of their features.
    """
    events = _with_hour(labelled)
    flagged_hours = events.where("is_bot").select(*_HOST_HOUR_KEY).distinct()
    normal_hours = compute_behaviour_features(events, _HOST_HOUR_KEY, limits).join(
        flagged_hours, _HOST_HOUR_KEY, "left_anti"
    )
    covariances = (covar_pop(a, b) for a, b in product(BEHAVIOUR_FEATURES, repeat=2))
    return normal_hours.agg(
        count("*").alias("host_hours"),
        array(*map(avg, BEHAVIOUR_FEATURES)).alias("mean"),
        array(*covariances).alias("covariance"),
    )


def score_host_hours(
    events: DataFrame, baseline: DataFrame, limits: Limits
) -> DataFrame:
    """Score host-hours by squared Mahalanobis distance. ``score`` is null for an empty baseline."""
    stats = baseline.first()
    score = lit(None).cast("double")
    if stats["host_hours"]:
        dim = len(BEHAVIOUR_FEATURES)
        covariance = np.reshape(stats["covariance"], (dim, dim)) + _RIDGE * np.eye(dim)
        # Sum squares in whitened coordinates so that rounding errors can't make the score negative.
        whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
        deltas = [
            col(name) - mean for name, mean in zip(BEHAVIOUR_FEATURES, stats["mean"])
        ]
        score = sum(
            sum(weight * delta for weight, delta in zip(row, deltas)) ** 2
            for row in whitening
        )
    host_hours = compute_behaviour_features(_with_hour(events), _HOST_HOUR_KEY, limits)
    return host_hours.select(*_HOST_HOUR_KEY, "events", "peak", score.alias("score"))


def _with_hour(events: DataFrame) -> DataFrame:
    events_with_ip = events.where(col("ip").isNotNull())
    return events_with_ip.withColumn("hour_start", window_start("event_time", HOUR_MS))
