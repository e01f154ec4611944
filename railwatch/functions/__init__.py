"""Column expressions shared by the jobs: time conversions, rounding, text."""

from railwatch.functions.columns import (
    epoch_seconds,
    fixed_decimals_text,
    iso_utc,
    local_date,
    local_hour,
    local_wallclock,
    minutes_between,
    round_half_up,
    split_list,
    utc_date,
    utc_hour_start,
    utc_ntz,
)

__all__ = [
    "epoch_seconds",
    "fixed_decimals_text",
    "iso_utc",
    "local_date",
    "local_hour",
    "local_wallclock",
    "minutes_between",
    "round_half_up",
    "split_list",
    "utc_date",
    "utc_hour_start",
    "utc_ntz",
]
