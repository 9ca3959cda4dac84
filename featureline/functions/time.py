"""Arithmetic on TIMESTAMP_NTZ values, interpreted as UTC regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def moment(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal, converting timezone-aware values to UTC."""
    naive_utc = value.replace(tzinfo=None) - (value.utcoffset() or timedelta())
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch.

    A direct cast is several times faster than subtracting the epoch, but is only correct in a UTC session.
    The optimizer constant-folds the condition, so the plan contains only one of the two branches.
    """
    micros_since_epoch = (
        (time - F.expr(_EPOCH)).cast("decimal(20,6)") * MICROS_PER_SECOND
    ).cast("long")
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    return F.when(is_utc_session, F.unix_micros(time.cast("timestamp_ltz"))).otherwise(
        micros_since_epoch
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + micros * F.expr("INTERVAL '0.000001' SECOND")


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round an integer up to a multiple of `step`."""
    return value + F.pmod(-value, F.lit(step))


def multiples_between(lower: Column, upper: Column, step: int) -> Column:
    """Return an array of the multiples of `step` from `lower` to `upper` inclusive, or null if there are none."""
    start = ceil_to(lower, step)
    return F.when(start <= upper, F.sequence(start, upper, F.lit(step).cast("long")))


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return from_epoch_micros(
        floor_to(epoch_micros(time), to_micros(timedelta(hours=1)))
    )


def month_start(time: Column) -> Column:
    """Truncate `time` to the first day of its month, as a date."""
    return F.trunc(time.cast("date"), "month")
