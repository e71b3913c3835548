"""Column expressions shared by every job.

All helpers return ``Column`` objects built from Spark's built-in functions, so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
EARTH_RADIUS_KM = 6371.0

# Layout of event times after the date-time separator is normalised.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(text: str | Column) -> Column:
    """Parse transaction time text into a UTC timestamp, null when unreadable.

    The first 'T' or space is the date-time split; the text is cut to 19
    characters (dropping fractions of a second) and read strictly as
    ``yyyy-MM-dd HH:mm:ss``. Impossible dates, other layouts and empty text
    give null. Requires the session time zone to be UTC.
    """
    normalised = F.regexp_replace(_c(text), r"^([^T ]*)[T ]", "$1 ")
    return F.try_to_timestamp(F.substring(normalised, 1, 19), F.lit(EVENT_TIME_FORMAT))


def parse_day(text: str | Column) -> Column:
    """First 10 characters read strictly as ``yyyy-MM-dd`` at 00:00 UTC, else null."""
    return F.try_to_timestamp(F.substring(_c(text), 1, 10), F.lit("yyyy-MM-dd"))


def parse_day_bounded(text: str | Column, min_year: int = 1678, max_year: int = 2261) -> Column:
    """``parse_day`` that also drops years outside ``[min_year, max_year]``.

    The default bounds are the range a nanosecond timestamp can hold, so dates
    such as 0001-01-01 or 9999-12-31 count as missing.
    """
    ts = parse_day(text)
    return F.when(F.year(ts).between(min_year, max_year), ts)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_timestamp(_c(ts))


def nan_to_null(x: str | Column) -> Column:
    """NaN becomes null, so aggregates skip it as they skip nulls."""
    x = _c(x)
    return F.when(~F.isnan(x), x)


def smoothed_ratio(a: str | Column, b: str | Column, k: float = 1.0) -> Column:
    """``a / (b + k)``; null when either side is null."""
    return _c(a) / (_c(b) + F.lit(k))


def clip(x: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into ``[lo, hi]`` keeping nulls (``greatest``/``least`` would skip them)."""
    x = _c(x)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def flag(cond: Column) -> Column:
    """0/1 integer indicator; a null condition counts as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def differs(a: str | Column, b: str | Column) -> Column:
    """True unless both values are non-null and equal (null counts as different)."""
    return F.coalesce(_c(a) != _c(b), F.lit(True))


def round_half_even(x: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, exact halves to the even digit.

    Works on the IEEE value: ``rint(x * 10^p) / 10^p``.
    """
    scale = float(10 ** places)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def haversine_km(lat1: str | Column, lon1: str | Column,
                 lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km (degrees in)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def iso_text(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a timestamp (UTC), null stays null."""
    return F.date_format(_c(ts), ISO_FORMAT)


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (negative if reversed)."""
    secs = F.unix_timestamp(_c(later)) - F.unix_timestamp(_c(earlier))
    return F.floor(secs / F.lit(SECONDS_PER_DAY))


def add_days(ts: str | Column, days: str | Column) -> Column:
    """Timestamp plus a whole number of days (exact 86400-second days, UTC)."""
    return F.timestamp_seconds(F.unix_timestamp(_c(ts)) + _c(days).cast("long") * F.lit(SECONDS_PER_DAY))


def year_month(ts: str | Column) -> Column:
    """Integer ``year * 100 + month`` of a timestamp, such as 202307."""
    ts = _c(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def right_closed_bucket(x: str | Column, edges: Sequence[float], labels: Sequence[str]) -> tuple[Column, Column]:
    """Label and 0-based ordinal of the right-closed interval ``(lo, hi]`` holding ``x``.

    Values at or below the first edge, above the last edge, and nulls fall in
    no bucket (both results null).
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    x = _c(x)
    label = F.lit(None).cast("string")
    ordinal = F.lit(None).cast("int")
    for i in reversed(range(len(labels))):
        inside = (x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1]))
        label = F.when(inside, F.lit(labels[i])).otherwise(label)
        ordinal = F.when(inside, F.lit(i)).otherwise(ordinal)
    return label, ordinal


def normal_cdf(z: str | Column) -> Column:
    """Standard normal CDF via an erf approximation (absolute error about 1.5e-7).

    Spark has no ``erf``; this is the Abramowitz-Stegun 7.1.26 polynomial,
    applied to ``|z|/sqrt(2)`` with the sign restored.
    """
    # Abramowitz-Stegun 7.1.26 coefficients.
    p = 0.3275911
    a1, a2, a3, a4, a5 = 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    z = _c(z)
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * x)
    poly = ((((F.lit(a5) * t + F.lit(a4)) * t + F.lit(a3)) * t + F.lit(a2)) * t + F.lit(a1)) * t
    erf_abs = F.lit(1.0) - poly * F.exp(-x * x)
    erf = F.when(z < 0, -erf_abs).otherwise(erf_abs)
    return F.lit(0.5) * (F.lit(1.0) + erf)
