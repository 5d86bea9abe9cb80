"""Dates and times as the tracker stores them: two text columns without a zone.

A *moment* is a real, zero-padded date and time of day, cut to whole seconds. Nothing here goes
through a zoned timestamp, so results do not depend on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    get,
    lit,
    split,
    substring,
    when,
)

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z"
_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS")

# A *position* is one sortable text that places a row on its user's timeline: the timestamp, one
# of these marks, and an id. By code point "!" < "#" < "." < "~", so within one second the order
# is: opening markers, sessions without a fraction, sessions with one, conversions.
_BEFORE_SESSIONS_SEPARATOR = "!"
_SESSION_SEPARATOR = "#"
_AFTER_SESSIONS_SEPARATOR = "~"


def parse_date(date: str) -> Column:
    """The column as a date; null unless it is a real, zero-padded YYYY-MM-DD."""
    return when(col(date).rlike(_DATE_PATTERN), col(date).try_cast("date"))


def is_valid_timestamp(date: str, time: str) -> Column:
    """Whether the two columns form a valid moment. Never null."""
    return parse_date(date).isNotNull() & col(time).rlike(_TIME_PATTERN).eqNullSafe(
        True
    )


def concat_date_time(date: str, time: str) -> Column:
    """Date, a space and time, as given; null if either is."""
    return concat(date, lit(" "), time)


def truncate_to_seconds(stamp: Column | str) -> Column:
    """The YYYY-MM-DD HH:MM:SS that a timestamp text or a position starts with."""
    return substring(stamp, 1, _TIMESTAMP_LENGTH)


def parse_timestamp(stamp: Column | str) -> Column:
    """The moment of a valid timestamp text or position, as a timestamp without a zone."""
    return truncate_to_seconds(stamp).cast("timestamp_ntz")


def to_epoch_seconds(stamp: Column | str) -> Column:
    """Seconds since 1970 of a valid timestamp text or position."""
    since_epoch = parse_timestamp(stamp) - lit("1970-01-01").cast("timestamp_ntz")
    return since_epoch.cast("long")


def subtract_days(stamp: Column | str, days: Column | int) -> Column:
    """The same second of the day, that many days before a timestamp text or position."""
    date = substring(stamp, 1, 10)
    time = substring(stamp, 11, 9)
    return concat(date_sub(date.cast("date"), days).cast("string"), time)


def session_sort_key(stamp: Column | str, session_id: Column | str) -> Column:
    """A position that sorts sessions in journey order: by timestamp text, then by id."""
    return concat(stamp, lit(_SESSION_SEPARATOR), session_id)


def parse_session_sort_key(position: Column | str) -> dict[str, Column]:
    """The ``timestamp`` and ``session_id`` within a session's position.

    Taking them from there after a shuffle saves sending them twice.
    """
    parts = split(position, _SESSION_SEPARATOR, 2)
    return {"timestamp": get(parts, 0), "session_id": get(parts, 1)}


def sort_key_before_sessions(stamp: Column | str, row_id: Column | str) -> Column:
    """A position ahead of every session in the stamp's second."""
    return concat(truncate_to_seconds(stamp), lit(_BEFORE_SESSIONS_SEPARATOR), row_id)


def sort_key_after_sessions(stamp: Column | str, row_id: Column | str) -> Column:
    """A position behind every session in the stamp's second."""
    return concat(truncate_to_seconds(stamp), lit(_AFTER_SESSIONS_SEPARATOR), row_id)
