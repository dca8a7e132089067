"""Predict from the first few events of a session whether its host will be flagged as a bot."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    log,
    log1p,
    size,
    stddev_pop,
    try_divide,
    when,
)

from burstwatch.functions.columns import coalesce_zero
from burstwatch.functions.times import saturating_elapsed, bin_index, window_start
from burstwatch.limits import DAY_MS
from burstwatch.operators.bursts import drop_null_event_times
from burstwatch.operators.hot_keys import top_n_per_key
from burstwatch.sources.versioned import VersionedTable, publish

_SESSION_KEY = ["ip", "session_start"]
_MIN_PROBABILITY = 0.001


def build_session_features(
    labelled: DataFrame, num_early_events: int, gap_ms: int
) -> DataFrame:
    """Compute ``became_bot`` and ``features`` for sessions of at least ``num_early_events`` events.

    A session ends after more than ``gap_ms`` of inactivity. The features describe its first events
    and the host's previous sessions. They don't use labels.

    A time bin (``cell``) of width ``gap_ms`` never spans two sessions, so sessionization needs only
    one row per host and bin, and only the first events of each bin are kept.
    """
    events = (
        drop_null_event_times(labelled)
        .dropna(subset="ip")
        .withColumn("cell", bin_index("event_time", gap_ms))
    )
    host_window = Window.partitionBy("ip").orderBy("cell")
    continues_session = (
        saturating_elapsed(lag("last").over(host_window), "first") <= gap_ms
    )
    cells = (
        events.groupBy("ip", "cell")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            count("*").alias("events"),
            bool_or("is_bot").alias("flagged"),
        )
        .withColumn("opened_at", when(continues_session, None).otherwise(col("first")))
        .withColumn("session_start", F.max("opened_at").over(host_window))
    )
    history_window = Window.partitionBy("ip").orderBy("session_start")
    history_window = history_window.rangeBetween(Window.unboundedPreceding, -1)
    session_cells = cells.select(
        *_SESSION_KEY,
        "cell",
        bool_or("flagged").over(Window.partitionBy(*_SESSION_KEY)).alias("became_bot"),
        count("opened_at").over(history_window).alias("earlier_sessions"),
        coalesce_zero(F.sum("events").over(history_window)).alias("earlier_events"),
    )

    order_cols = ["event_time", "id"]
    candidates = top_n_per_key(events, ["ip", "cell"], order_cols, num_early_events)
    early_events = top_n_per_key(
        candidates.join(session_cells, ["ip", "cell"]),
        _SESSION_KEY,
        order_cols,
        num_early_events,
    )
    previous_time = lag("event_time").over(
        Window.partitionBy(*_SESSION_KEY).orderBy(*order_cols)
    )
    return (
        early_events.withColumn("gap", col("event_time") - previous_time)
        .groupBy(*_SESSION_KEY, "became_bot", "earlier_sessions", "earlier_events")
        .agg(count("*").alias("events"), _early_session_features().alias("features"))
        .where(col("events") == num_early_events)
        .select(*_SESSION_KEY, "became_bot", "features")
    )


def is_recent(labelled: DataFrame, days: int) -> Column:
    """Return whether a session starts within the last ``days`` UTC days of the event data."""
    last_day_start = labelled.agg(window_start(F.max("event_time"), DAY_MS)).scalar()
    return col("session_start") >= last_day_start - (days - 1) * DAY_MS


def train(sessions: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression and publish it as the current model in ``model_dir``.

    If either class is missing from the sessions, the model falls back to the smoothed base rate.
    """
    num_sessions, num_bots = sessions.agg(count("*"), count_if("became_bot")).first()
    classifier_name = None
    if 0 < num_bots < num_sessions:
        classifier_name = f"classifier-{uuid.uuid4().hex}"
        training_data = _with_vector(sessions).withColumn(
            "label", col("became_bot").cast("double")
        )
        estimator = LogisticRegression(featuresCol="vector", regParam=0.005, tol=1e-4)
        estimator.fit(training_data).save(f"{model_dir}/{classifier_name}")
    metadata = sessions.sparkSession.range(1, numPartitions=1).select(
        lit((num_bots + 1) / (num_sessions + 2)).alias("base_rate"),
        lit(classifier_name).cast("string").alias("classifier"),
    )
    publish(metadata, f"{model_dir}/current")


def score(sessions: DataFrame, model_dir: str) -> DataFrame:
    """Predict each session's bot probability, ``score``, with the current model in ``model_dir``."""
    metadata = (
        VersionedTable(sessions.sparkSession, f"{model_dir}/current").read().first()
    )
    probability = lit(metadata["base_rate"])
    if metadata["classifier"]:
        model = LogisticRegressionModel.load(f"{model_dir}/{metadata['classifier']}")
        sessions = model.transform(_with_vector(sessions))
        probability = vector_to_array("probability")[1]
    smoothed_probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * probability
    return sessions.select(
        *_SESSION_KEY, "became_bot", smoothed_probability.alias("score")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row: ``sessions``, ``bots``, ``log_loss``, ``auc`` (null without both classes)."""
    labelled = predictions.withColumn("label", col("became_bot").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )
    likelihood = when(col("became_bot"), col("score")).otherwise(1 - col("score"))
    return predictions.agg(
        count("*").alias("sessions"),
        count_if("became_bot").alias("bots"),
        avg(-log(likelihood)).alias("log_loss"),
        when(F.min("became_bot") < F.max("became_bot"), auc).alias("auc"),
    )


def _early_session_features() -> Column:
    return array(
        log1p(coalesce_zero(F.sum("gap"))),
        log1p(coalesce_zero(F.min("gap"))),
        coalesce_zero(stddev_pop("gap") / (avg("gap") + 1)),
        count_if(col("event_type") == "click"),
        count_if(col("event_type") == "view"),
        size(collect_set("url")),
        log1p("earlier_sessions"),
        log1p(coalesce_zero(try_divide("earlier_events", "earlier_sessions"))),
    )


def _with_vector(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("vector", array_to_vector("features"))
