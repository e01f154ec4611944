"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time conversions do not depend on the session time zone:
epoch seconds are turned into wall-clock values by arithmetic on
``TIMESTAMP_NTZ`` and by ``convert_timezone`` with explicit zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The network's local time zone; daylight saving applies.
LOCAL_TZ = "America/Toronto"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_ntz(epoch: str | Column) -> Column:
    """UTC wall-clock time of epoch seconds, as ``TIMESTAMP_NTZ``."""
    offset = F.make_dt_interval(secs=_col(epoch).cast("decimal(18,6)"))
    return F.expr(_EPOCH_NTZ) + offset


def local_wallclock(epoch: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of epoch seconds, as ``TIMESTAMP_NTZ``.

    Two instants around a daylight-saving fall-back share one value, so never
    order by the result.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz(epoch))


def local_date(epoch: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar date in ``tz`` of epoch seconds."""
    return F.to_date(local_wallclock(epoch, tz))


def local_hour(epoch: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Hour of day (0-23) in ``tz`` of epoch seconds."""
    return F.hour(local_wallclock(epoch, tz))


def utc_date(epoch: str | Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(86400)).cast("int"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of an instant, the fraction dropped (rounded down)."""
    return F.unix_seconds(_col(ts))


def utc_hour_start(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour, still an instant."""
    secs = epoch_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def round_half_up(x: str | Column, scale: int) -> Column:
    """Round half away from zero on the exact decimal value, returned as double.

    ``x`` must be a decimal (or integer) expression so that ties such as 0.05
    are decided exactly rather than on a binary approximation.
    """
    return F.round(_col(x), scale).cast("double")


def minutes_between(later: str | Column, earlier: str | Column, scale: int) -> Column:
    """``(later - earlier) / 60`` for epoch seconds, rounded half up to ``scale`` decimals.

    The division happens in decimal arithmetic, so rounding ties are exact.
    """
    diff = (_col(later) - _col(earlier)).cast("decimal(20,0)")
    return round_half_up(diff / F.lit(60).cast("decimal(2,0)"), scale)


def iso_utc(epoch: str | Column) -> Column:
    """Epoch seconds as ISO-8601 UTC text, ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return F.concat(
        F.date_format(utc_ntz(epoch), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00")
    )


def fixed_decimals_text(x: str | Column, scale: int = 1) -> Column:
    """A double as text with ``scale`` decimals, rounded half up; null stays null, and so do NaN and infinities.

    What is rounded is the number's shortest decimal form, so that 2.65 gives 2.7.
    """
    return F.round(_col(x).try_cast("decimal(38,18)"), scale).cast(f"decimal(38,{scale})").cast("string")


def split_list(text: str | Column) -> Column:
    """Comma-separated text as an array: empty items dropped, nothing trimmed.

    Null or empty text gives an empty array.
    """
    parts = F.split(F.coalesce(_col(text), F.lit("")), ",", -1)
    return F.filter(parts, lambda s: F.length(s) > 0)
