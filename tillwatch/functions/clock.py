"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, trunc

from tillwatch.functions.numbers import as_column

EPOCH = datetime(1970, 1, 1)


def timestamp_lit(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_micros(ts: Column | str) -> Column:
    """Convert a `timestamp_ntz` column to microseconds since the Unix epoch."""
    # Casting an interval truncates to whole seconds. Scaling up the remainder avoids much slower decimal arithmetic.
    elapsed = as_column(ts) - timestamp_lit(EPOCH)
    seconds = elapsed.cast("long")
    return seconds * 1_000_000 + (
        (elapsed - seconds.cast("interval second")) * 1_000_000
    ).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to `timestamp_ntz`, the inverse of `to_micros`."""
    return timestamp_lit(EPOCH) + lit(timedelta(microseconds=1)) * micros


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of the given duration that contains the timestamp."""
    micros = to_micros(ts)
    return from_micros(micros - pmod(micros, lit(duration_to_micros(duration))))


def to_calendar_date(ts: Column | str) -> Column:
    """Return the calendar date of the timestamp."""
    return as_column(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week that contains the timestamp."""
    return trunc(to_calendar_date(ts), "week")
