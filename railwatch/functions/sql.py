"""DuckDB SQL fragments used by the reference SQL that states what several queries return.

DuckDB divides decimals in floating point, so half-up rounding of a ratio of
integers is written in integer arithmetic here to decide ties exactly.
"""

from __future__ import annotations


def half_up_ratio(num: str, den: str, scale: int) -> str:
    """``round(num / den, scale)`` half away from zero, for integer ``num`` and positive integer ``den``."""
    p = 10**scale
    return (
        f"(sign({num}) * ((abs({num}) * {2 * p} + ({den})) // (2 * ({den})))"
        f")::DOUBLE / {p}"
    )


def minutes(later: str, earlier: str, scale: int) -> str:
    """``(later - earlier) / 60`` rounded half up to ``scale`` decimals."""
    return half_up_ratio(f"(({later}) - ({earlier}))", "60", scale)


def decimals_text(x: str, scale: int = 1) -> str:
    """A double as text with ``scale`` decimals, rounded half up from its shortest decimal form."""
    return f"CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {scale}) AS DECIMAL(38,{scale}))::VARCHAR"


def iso_utc(epoch: str) -> str:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return f"(strftime(make_timestamp(({epoch})::BIGINT * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00')"


def local_wallclock(epoch: str, tz: str = "America/Toronto") -> str:
    """Wall-clock time in ``tz`` of epoch seconds, as a naive timestamp."""
    return f"timezone('{tz}', to_timestamp(({epoch})::BIGINT))"


def local_date(epoch: str, tz: str = "America/Toronto") -> str:
    """Calendar date in ``tz`` of epoch seconds."""
    return f"CAST({local_wallclock(epoch, tz)} AS DATE)"


def utc_date(epoch: str) -> str:
    """UTC calendar date of epoch seconds."""
    return f"CAST(make_timestamp(({epoch})::BIGINT * 1000000) AS DATE)"


def epoch_floor(ts: str) -> str:
    """Whole epoch seconds of an instant, rounded down."""
    return f"CAST(floor(epoch({ts})) AS BIGINT)"


def lower_rank(values_list: str, n: str, num: int, den: int) -> str:
    """The value at zero-based index ``floor(num/den * (n - 1))`` of a sorted list."""
    return f"CASE WHEN {n} > 0 THEN ({values_list})[({num} * ({n} - 1)) // {den} + 1] END"


# The replay "now" of a departures table: its newest processing time.
DEPARTURES_NOW = "(SELECT CAST(floor(max(epoch(ts))) AS BIGINT) FROM departures)"
# The replay "now" of a metrics table: its newest snapshot time.
METRICS_NOW = "(SELECT max(snapshot_ts) FROM headway_metrics)"


def gap_line(typical: str = "nullif(roll_mean, 0)") -> str:
    """The alert line of one hit, as the Spark job writes it."""
    return (
        "('• `' || coalesce(" + iso_utc("dep_ts") + ", 'None') || '` — ' || coalesce(station_uri, 'None')"
        " || ' / ' || coalesce(route_uri, 'None') || ': ' || " + decimals_text("headway_mins")
        + " || 'm (typ ' || " + decimals_text(typical) + " || 'm, z=' || coalesce("
        + decimals_text("z") + ", 'nan') || ')')"
    )


def gap_hit(z: float = 3.0, factor: float = 2.0) -> str:
    """The gap rule as a predicate over a metrics row."""
    return (
        "(headway_mins IS NOT NULL AND nullif(roll_mean, 0) IS NOT NULL AND "
        f"(coalesce(abs(z) >= {z}, false) OR headway_mins >= {factor} * nullif(roll_mean, 0)))"
    )
