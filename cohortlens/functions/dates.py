"""Purchase-date parsing for the consumption export.

Dates arrive as ``day/month/year`` text with one- or two-digit day and month
and a four-digit year.  Anything else, including impossible calendar dates,
reads as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import is_blank

DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_TIME = r" ([01][0-9]|2[0-3]):[0-5][0-9]\z"


def purchase_day(text: Column) -> Column:
    """The date a ``d/m/yyyy`` text names, or null when it names none."""
    return F.when(text.rlike(DMY_SHAPE), F.try_to_date(text, "d/M/yyyy"))


def access_day(text: Column) -> Column:
    """The day of a last access, a date alone or with hours and minutes, or null."""
    return purchase_day(F.regexp_replace(text, DAY_TIME, ""))


def month_label(day: Column) -> Column:
    """``yyyy-MM`` of a date, or '' when the date is null."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(""))


def invalid_date_reason(text: Column) -> Column:
    """Why a non-null date text does not parse: 'empty', 'calendar' or 'format'.

    Null for null text and for texts that do parse.
    """
    return (
        F.when(text.isNull() | purchase_day(text).isNotNull(), F.lit(None).cast("string"))
        .when(is_blank(text), F.lit("empty"))
        .when(text.rlike(DMY_SHAPE), F.lit("calendar"))
        .otherwise(F.lit("format"))
    )
