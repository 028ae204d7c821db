"""Timestamp parsing and date/time arithmetic. Assumes the session time zone is UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.columns import ColumnOrName, as_column, floor_div

# YYYY[-MM[-DD[(T or space)hh:mm:ss[.fraction][Z or an offset]]]]
_ISO_8601_PATTERN = (
    r"\A\d{4}(-\d\d(-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?)?\z"
)
_EPOCH_SECONDS_PATTERN = r"\A\d{10}\z"
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z"


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a timestamp (UTC if it has no offset), or null if invalid.

    The format is validated first because Spark's cast is too lenient for event times: it parses
    ``10:00:00`` as a time on the current date and ``170410`` as a year.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_8601_PATTERN), text.try_cast("timestamp"))


def parse_legacy_time(text: ColumnOrName) -> Column:
    """Parse epoch seconds, epoch milliseconds or ``DD/MM/YYYY hh:mm:ss``; null if invalid."""
    text = as_column(text)
    iso_text = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return (
        F.when(
            text.rlike(_EPOCH_SECONDS_PATTERN),
            F.timestamp_seconds(text.try_cast("long")),
        )
        .when(
            text.rlike(_EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.try_cast("long"))
        )
        .when(text.rlike(_DAY_FIRST_PATTERN), iso_text.try_cast("timestamp"))
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def time_slot(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains a timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def slot_start(slot: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp for a window index from :func:`time_slot`."""
    return F.timestamp_micros(as_column(slot) * to_micros(duration))


def period_start(date: ColumnOrName, grain: str) -> Column:
    """Truncate a date to its DAY, WEEK (starting Monday), MONTH or QUARTER."""
    return as_column(date) if grain == "DAY" else F.trunc(date, grain)
