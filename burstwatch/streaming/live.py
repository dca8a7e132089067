"""Production detector jobs, which read a live topic and batch by processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from burstwatch.limits import Limits
from burstwatch.streaming.detectors import (
    Outputs,
    sliding_detector,
    table_state_detector,
    tumbling_detector,
)
from burstwatch.streaming.intake import (
    with_processing_time,
    validate_lenient,
    validate_strict,
)
from burstwatch.streaming.job import StreamJob
from burstwatch.streaming.shared_state import open_state_table

DETECTORS = ("sliding", "tumbling", "table_state")


def live_detector(
    detector: str,
    messages: DataFrame,
    outputs: Outputs,
    limits: Limits,
    state_path: str,
    initial_states: DataFrame,
    by_arrival: bool = False,
) -> StreamJob:
    """Build a job that runs one of the ``DETECTORS`` on raw messages, with one batch per trigger.

    The table_state detector stores its table at ``state_path``, seeded from ``initial_states`` if
    it doesn't exist yet. The other two store their state in their checkpoint.

    Args:
        by_arrival: Assign the sliding rule's batches by broker timestamp instead. A backlog is
            then labelled as if the detector had never stopped, rather than as one large batch. Not
            supported by the tumbling detector, because its watermark advances once per trigger.
    """
    if by_arrival and detector == "tumbling":
        raise ValueError("the tumbling detector can't cut its batches by arrival")
    if not by_arrival:
        messages = with_processing_time(messages)
    if detector == "sliding":
        return sliding_detector(validate_strict(messages), outputs, limits)
    if detector == "tumbling":
        return tumbling_detector(validate_lenient(messages), outputs, limits)
    if detector == "table_state":
        state_table = open_state_table(state_path, initial_states, limits)
        return table_state_detector(
            validate_strict(messages), outputs, limits, state_table
        )
    raise ValueError(
        f"detector must be one of {', '.join(DETECTORS)}, not {detector!r}"
    )
