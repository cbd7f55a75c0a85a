"""Column expressions for keys and display text.

Every function here returns a ``Column`` built from Spark built-ins, so it
runs inside whole-stage code generation on the executors.  Tables that the
expressions need (the whitespace set, the accent-folding map) are derived at
import time from Python's ``unicodedata`` rather than written out by hand.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.strip()`` removes (``str.isspace()``), which
# includes tabs, no-break spaces and the Unicode space separators.
WHITESPACE = "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())

_NON_KEY = re.compile(r"[^a-z0-9]")


def fold_text(text: str) -> str:
    """Accent-folded key of a Python string: NFKD, drop non-ASCII, lower, keep a-z0-9."""
    ascii_only = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()
    return _NON_KEY.sub("", ascii_only.lower())


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Per-character folding of every non-ASCII code point that keeps something.

    NFKD decomposes characters independently and everything non-ASCII is then
    dropped, so folding a string equals folding each character.  Characters that
    fold to one character go into a ``translate`` pair; the few that fold to
    several (ligatures, fractions, symbols such as the trade mark sign) go into
    a map applied per code point.
    """
    src: list[str] = []
    dst: list[str] = []
    multi: dict[str, str] = {}
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        # A non-ASCII character keeps something only through its
        # decomposition; without one it is dropped.
        if not unicodedata.decomposition(ch):
            continue
        folded = fold_text(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            multi[ch] = folded
    return "".join(src), "".join(dst), multi


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``)."""
    return F.btrim(col, F.lit(WHITESPACE))


def email_key(col: Column) -> Column:
    """Lower-cased email with outer Unicode whitespace removed; null stays null."""
    return strip_ws(F.lower(col))


def exact_key(col: Column) -> Column:
    """Company name with outer Unicode whitespace removed, then lower-cased."""
    return F.lower(strip_ws(col))


def fold_key(col: Column) -> Column:
    """Accent-insensitive key: NFKD, non-ASCII dropped, lower-cased, only a-z0-9 kept.

    Pure-ASCII values skip the Unicode steps.  ``translate`` works per code
    point, so supplementary-plane letters fold too.
    """
    src, dst, multi = _fold_tables()
    multi_chars = "".join(multi)
    # One JSON literal, constant-folded into a map by the optimizer.
    multi_map = F.from_json(F.lit(json.dumps(multi)), "map<string,string>")
    # A hash-set lookup per character; a regex class of these code points is
    # far slower in Java.
    has_multi = F.length(F.translate(col, multi_chars, "")) != F.length(col)
    expanded = F.when(
        has_multi,
        F.array_join(
            F.transform(
                F.regexp_extract_all(col, F.lit("(?s)."), 0),
                lambda c: F.coalesce(F.element_at(multi_map, c), c),
            ),
            "",
        ),
    ).otherwise(col)
    unicode_path = F.translate(expanded, src, dst)
    folded = F.when(col.rlike("[^\\x00-\\x7F]"), unicode_path).otherwise(col)
    return F.regexp_replace(F.lower(folded), "[^a-z0-9]", "")


def display_text(col: Column) -> Column:
    """Published text: null becomes '', every double quote becomes ``&quot;``."""
    return F.replace(F.coalesce(col.cast("string"), F.lit("")), F.lit('"'), F.lit("&quot;"))


def email_domain(key: Column) -> Column:
    """Text after the last '@' of an email key, or the whole key without one."""
    return F.substring_index(key, "@", -1)


def is_blank(col: Column) -> Column:
    """True for text that is empty once outer Unicode whitespace is removed."""
    return strip_ws(col) == F.lit("")


def sql_whitespace_literal() -> str:
    """The whitespace set as a SQL string literal, for reference queries."""
    return "'" + WHITESPACE + "'"
