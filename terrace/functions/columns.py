"""Calendar, duration and text expressions.

Stored timestamps are instants. Calendar answers ("which month", "which day") are
defined on the UTC wall clock, so they are computed through ``utc_wallclock`` and hold
whatever time zone the session uses. Durations are computed from epoch microseconds
and are zone-free.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wallclock(ts) -> Column:
    """Shift an instant so that session-zone rendering shows its UTC wall clock."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def utc_month(ts) -> Column:
    """'yyyy-MM' of an instant, in UTC."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM")


def utc_date(ts) -> Column:
    """Calendar date of an instant, in UTC."""
    return F.to_date(utc_wallclock(ts))


def day_fraction(start, end) -> Column:
    """(end - start) in days, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_DAY))


def hour_fraction(start, end) -> Column:
    """(end - start) in hours, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def whole_days(start, end) -> Column:
    """Floor of (end - start) in days, as an int."""
    return F.floor(day_fraction(start, end)).cast("int")


def normalized_status(c) -> Column:
    """Order status compared without edge spaces or case."""
    return F.lower(F.trim(_col(c)))


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Unicode decomposition with the combining marks dropped (Arrow-batched)."""
    return texts.map(lambda t: None if t is None else _strip_marks(t))


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode composition (NFC), so that both ways to write an accent are equal (Arrow-batched)."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def normalized_text(c) -> Column:
    """Trim, collapse inner white space to one space, lower-case, then drop accents.

    The accent step runs in Python; call ``terrace.session.ship_package`` on the session
    first when the package is not installed on the executors.
    """
    squeezed = F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    return strip_accents(F.lower(squeezed))


def words(c) -> Column:
    """Array of lower-cased words: maximal runs of Unicode letters."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"\p{L}+"), 0), lambda w: F.lower(w))
