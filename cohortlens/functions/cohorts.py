"""Parsing of cohort labels such as ``"3 - 014 - Acme Ltda, 7 - Open Track"``.

A cohort text is a comma-separated list of labels.  A label names a company
when it reads ``DIGITS - DIGITS - NAME`` or ``DIGITS - NAME``; the short form
is skipped when NAME is one of the generic, non-company labels.  Everything is
expressed with array higher-order functions, so the parsing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import fold_key, fold_text, strip_ws

# (?U): \d is any Unicode decimal digit; (?d): only '\n' ends a line, so '.'
# accepts carriage returns like Python's regular expressions do.
LONG_LABEL = r"(?Ud)^\d+ - \d+ - (.+)$"
SHORT_LABEL = r"(?Ud)^\d+ - (.+)$"

# Mistyped labels: a hyphen or dash with any or no white space around it, and a
# name that isn't blank.
TYPED_LONG = r"(?Ud)^\d+\s*[-–—]\s*\d+\s*[-–—]\s*(\S.*)$"
TYPED_SHORT = r"(?Ud)^\d+\s*[-–—]\s*(\S.*)$"


def cohort_pieces(cohorts: Column) -> Column:
    """The comma-separated pieces of a cohort text, each stripped; null gives []."""
    return F.coalesce(
        F.transform(F.split(cohorts, ","), strip_ws),
        F.array().cast("array<string>"),
    )


def _piece_company(piece: Column, generic: Sequence[str]) -> Column:
    short_name = strip_ws(F.regexp_extract(piece, SHORT_LABEL, 1))
    short_ok = piece.rlike(SHORT_LABEL)
    if generic:
        short_ok = short_ok & ~short_name.isin(*generic)
    return (
        F.when(piece.rlike(LONG_LABEL), strip_ws(F.regexp_extract(piece, LONG_LABEL, 1)))
        .when(short_ok, short_name)
    )


def cohort_companies(cohorts: Column, generic: Sequence[str]) -> Column:
    """Companies named by a cohort text, in order, repeats kept."""
    named = F.transform(cohort_pieces(cohorts), lambda p: _piece_company(p, generic))
    return F.filter(named, lambda x: x.isNotNull())


def repaired_cohort_companies(cohorts: Column, generic: Sequence[str]) -> Column:
    """Companies named by a cohort text, with mistyped labels read as meant.

    Labels that :func:`cohort_companies` doesn't recognise may have another dash
    or other spacing, and generic labels count as such in any case and accents.
    """
    folded = sorted({fold_text(label) for label in generic})

    def company(piece: Column) -> Column:
        short = strip_ws(
            F.when(piece.rlike(SHORT_LABEL), F.regexp_extract(piece, SHORT_LABEL, 1))
            .when(piece.rlike(TYPED_LONG), F.lit(None))
            .when(piece.rlike(TYPED_SHORT), F.regexp_extract(piece, TYPED_SHORT, 1))
        )
        long = F.when(piece.rlike(LONG_LABEL), F.regexp_extract(piece, LONG_LABEL, 1)).when(
            ~piece.rlike(SHORT_LABEL) & piece.rlike(TYPED_LONG), F.regexp_extract(piece, TYPED_LONG, 1)
        )
        named = F.when(~fold_key(short).isin(*folded), short) if folded else short
        return F.coalesce(strip_ws(long), named)

    return F.filter(F.transform(cohort_pieces(cohorts), company), lambda x: x.isNotNull())


def first_company(companies: Column) -> Column:
    """First element of a company list, or null when the list is empty."""
    return F.get(companies, 0)


def is_recognised_piece(piece: Column) -> Column:
    """True when a stripped piece has the short or long company-label form."""
    return piece.rlike(SHORT_LABEL) | piece.rlike(LONG_LABEL)
