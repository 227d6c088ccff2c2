"""Arithmetic on dump timestamps, which are timezone-naive UTC. Nothing here depends on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, expr, lit, trunc, unix_micros

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)


def time_literal(moment: datetime) -> Column:
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_naive_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a timezone-naive UTC timestamp."""
    return time_literal(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        timestamp
    )


def utc_now() -> Column:
    return to_naive_utc(current_timestamp())


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(moment: Column) -> Column:
    return micros_between(time_literal(_EPOCH), moment)


def month_start(moment: Column) -> Column:
    return trunc(moment.cast("date"), "month")


def to_bucket_date(moment: Column) -> Column:
    """Return the latest date whose midnight is strictly before ``moment``.

    A timestamp is after midnight on day D if and only if its bucket date is D or later, so counts per bucket date
    can be summed for any window that starts at midnight.
    """
    return (moment - expr("INTERVAL 1 MICROSECOND")).cast("date")
