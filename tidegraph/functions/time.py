"""Event-time conversions. Everything is computed from epoch numbers, so results
do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space

MS_PER_DAY = 86_400_000


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp (an instant)."""
    return F.timestamp_millis(ms)


def seconds_to_ts(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def ts_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC calendar date holding an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def parse_epoch_ms(text: Column) -> Column:
    """Text holding an integer of epoch milliseconds, surrounding white space allowed.

    Anything else (empty, null, formatted dates, decimals) gives null.
    """
    t = strip_space(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def tumble_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def hop_start_ms(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Start of the hopping window holding ``ms`` when the slide is at least the size.

    Windows start at every multiple of ``slide_ms`` and last ``size_ms``; a time
    in the gap between two windows gives null.
    """
    offset = F.pmod(ms, F.lit(slide_ms))
    return F.when(offset < F.lit(size_ms), ms - offset)
