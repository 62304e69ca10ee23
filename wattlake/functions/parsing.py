"""Normalisation of raw landing text into typed values.

* Times: ISO-8601 with ``T`` or a space between date and time; an offset
  (``+hh:mm`` / ``-hh:mm``) converts to UTC, ``Z`` and no offset mean UTC.
  Anything else (hour 24, month 13, words, bare times) is NULL.
* Zones: surrounding spaces, tabs, carriage returns and newlines removed,
  upper-cased; inner characters kept.
* Numbers: trimmed text; a missing marker (nan, null, none, empty, any case)
  is *missing*; a plain decimal or exponent number is *ok*; anything else
  (``12,50``, ``EUR 45``, ``inf``) is *bad*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.schemas import MISSING_MARKERS

# Accepted time text: date, T or space, hh:mm[:ss[.fraction]], optional Z/offset.
ISO_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$")
# Plain decimal or exponent number, optional sign.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# White space removed from both ends of zone codes: space, tab, CR, LF.
ZONE_EDGE_SPACE = " \t\r\n"
# White space removed from both ends of number texts (also VT and FF).
TEXT_EDGE_SPACE = " \t\n\u000b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text) -> Column:
    """ISO-8601 text -> UTC TimestampType, NULL when not a valid instant."""
    t = _col(text)
    # Once the shape is validated, an offset is a trailing Z or a sign six
    # characters from the end; text without one is UTC, made explicit so the
    # result never depends on the session time zone.
    has_offset = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    with_zone = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_TIME_PATTERN), with_zone.try_cast("timestamp"))


def normalize_zone(text) -> Column:
    """Canonical zone code: edge white space removed, upper case."""
    return F.upper(F.btrim(_col(text), F.lit(ZONE_EDGE_SPACE)))


def trim_space(text) -> Column:
    return F.btrim(_col(text), F.lit(TEXT_EDGE_SPACE))


def number_status(text) -> Column:
    """'missing', 'ok' or 'bad' for a raw number text."""
    t = trim_space(text)
    return (F.when(_col(text).isNull() | F.lower(t).isin(*MISSING_MARKERS), F.lit("missing"))
            .when(t.rlike(NUMBER_PATTERN), F.lit("ok"))
            .otherwise(F.lit("bad")))


def parse_plain_number(text) -> Column:
    """Number of a text that is one, else NULL, whether it is missing or bad."""
    t = trim_space(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_number(text) -> Column:
    """Raw number text -> double; NULL when missing or not a number."""
    t = trim_space(text)
    return F.when(number_status(text) == "ok", t.try_cast("double"))
