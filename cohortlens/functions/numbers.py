"""Percentages and progress values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_ws

PROGRESS_SHAPE = r"^[0-9]{1,3}%$"


def adoption_pct(part: Column, total: Column) -> Column:
    """``part / total * 100`` to one decimal, 0.0 when total is 0.

    ``format_number`` rounds the exact binary value of the double with halves
    to even, which is how Python's ``round`` behaves (1/16 gives 6.2).  The
    value never exceeds 100, so no thousands separator appears.
    """
    ratio = F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)
    return F.coalesce(F.format_number(ratio, 1).cast("double"), F.lit(0.0))


def progress_value(text: Column) -> Column:
    """Integer percentage of a progress text like ``'75%'``; null unless 0-100 with '%'."""
    stripped = strip_ws(text)
    value = F.regexp_extract(stripped, r"^([0-9]{1,3})%$", 1)
    parsed = F.when(stripped.rlike(PROGRESS_SHAPE), value.cast("int"))
    return F.when(parsed <= 100, parsed)
