"""Checkpoint timestamps: parse saved text, render watermarks, UTC calendar helpers.

All results are independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def from_micros(micros):
    """Epoch microseconds (as collected from ``unix_micros``) to an aware UTC datetime."""
    return None if micros is None else _EPOCH + _dt.timedelta(microseconds=int(micros))


def ts_literal(value) -> Column:
    """An aware datetime as a timestamp literal (NULL for None)."""
    if value is None:
        return F.lit(None).cast("timestamp")
    micros = (value - _EPOCH) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))

# Saved-state text: 'yyyy-MM-dd HH:mm:ss', an optional fraction of 1 to 6 digits and a
# required '+hh:mm' / '-hh:mm' offset.
CHECKPOINT_PARSE_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx"
# Rendered watermark: always six fraction digits, always in UTC.
CHECKPOINT_RENDER_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
UTC_OFFSET_SUFFIX = "+00:00"


def parse_checkpoint(text: Column) -> Column:
    """Saved text to a timestamp; markers and anything unparsable give NULL, never an error."""
    return F.try_to_timestamp(text, F.lit(CHECKPOINT_PARSE_PATTERN))


def to_utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def render_checkpoint(ts: Column) -> Column:
    """Watermark to text 'yyyy-MM-dd HH:mm:ss.ffffff+00:00'; NULL stays NULL."""
    return F.concat(F.date_format(to_utc_wall_clock(ts), CHECKPOINT_RENDER_PATTERN),
                    F.lit(UTC_OFFSET_SUFFIX))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def interval_end(ts: Column, seconds: int) -> Column:
    """First multiple of ``seconds`` since the epoch (UTC) at or after ``ts``."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    ceil = (F.floor((micros + F.lit(step - 1)) / F.lit(step)) * F.lit(step)).cast("long")
    return F.timestamp_micros(ceil)
