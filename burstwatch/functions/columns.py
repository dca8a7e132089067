"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, transform, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, weight: Column | str) -> Column:
    """Sum ``weight`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(when(condition, as_column(weight))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark re-evaluates an expression inside an array lambda for each element, which leads to
    quadratic cost on long arrays.
    """
    return transform(array(value), body)[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    With a plain projection, predicate pushdown makes Spark recompute the struct for each reference.
    """
    return inline(array(struct))
