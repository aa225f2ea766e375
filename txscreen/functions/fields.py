"""Decoding, splitting and typing of delimited payment records.

All expressions are Spark SQL built-ins, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import SECONDS_PER_DAY

# Transaction times are written exactly as yyyy-MM-ddTHH:mm:ssZ (UTC).
TX_DT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Parsing pattern for the same text; X reads the trailing Z as UTC whatever
# the session time zone is, and the strict resolver rejects dates such as
# February 30 or hour 24.
TX_DT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

FIELD_SEPARATOR = ";"


def decode_utf8(value: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def strip_line_ends(text: Column) -> Column:
    """Remove every trailing CR and LF character.

    Spark's two-argument rtrim takes the set of characters to strip first
    and the string second; it needs no regular expression.
    """
    return F.call_function("rtrim", F.lit("\r\n"), text)


def strip_one_cr(text: Column) -> Column:
    """Remove a single trailing CR, as left by CRLF export files."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(text: Column) -> Column:
    """Pieces between ';' characters, no quoting; empty pieces are kept."""
    return F.split(text, FIELD_SEPARATOR, -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based field, or NULL when the record is shorter."""
    return F.get(fields, index)


def strict_tx_dt(text: Column) -> Column:
    """The UTC timestamp written exactly as yyyy-MM-ddTHH:mm:ssZ, else NULL."""
    return F.when(
        text.rlike(TX_DT_SHAPE), F.try_to_timestamp(text, F.lit(TX_DT_PATTERN))
    )


def format_tx_dt(ts: Column) -> Column:
    """A moment as messages write it, in UTC whatever the session's zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def window_start(ts: Column, origin_epoch: int, days: int = 1) -> Column:
    """Start of the [origin + k*days, origin + (k+1)*days) window holding ts.

    Computed on epoch seconds, so it does not depend on the session time zone.
    With days=1 and a midnight origin this is the UTC day of ts.
    """
    width = days * SECONDS_PER_DAY
    k = F.floor((F.unix_seconds(ts) - F.lit(origin_epoch)) / F.lit(width))
    return F.timestamp_seconds(F.lit(origin_epoch) + k * F.lit(width))


def utc_day(ts: Column) -> Column:
    """Midnight UTC of ts, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)) * F.lit(SECONDS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ts."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of ts."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def plus_seconds(ts: Column, seconds) -> Column:
    """ts plus a number of seconds, as exact elapsed time.

    Spark adds intervals to timestamps in the session time zone's calendar,
    so a day can last 23 or 25 hours; epoch arithmetic keeps every day 86,400
    seconds and keeps sub-second precision.
    """
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds).cast("bigint") * F.lit(1_000_000))


def plus_days(ts: Column, days: int) -> Column:
    return plus_seconds(ts, days * SECONDS_PER_DAY)


def time_steps(start: Column, stop: Column, step_seconds: int) -> Column:
    """Array of timestamps start, start + step, ... up to stop (inclusive),
    stepping in exact seconds; empty when stop is before start."""
    first = F.unix_seconds(start)
    last = F.unix_seconds(stop)
    n = F.floor((last - first) / F.lit(step_seconds))
    return F.when(
        last >= first,
        F.transform(
            F.sequence(F.lit(0).cast("bigint"), n.cast("bigint")),
            lambda k: F.timestamp_seconds(first + k * F.lit(step_seconds)),
        ),
    ).otherwise(F.array().cast("array<timestamp>"))
