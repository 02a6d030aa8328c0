"""Column expressions for timezone-naive timestamps.

Every timestamp is a `timestamp_ntz` and no expression here converts to a timezone-aware type, so results never
depend on the session time zone or its daylight-saving gaps. That rules out `date_trunc` and `timestampdiff`.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "[0-9]{2}:[0-9]{2}"
_ISO_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}",
}
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}(?::[0-9]{{2}}(?:\.[0-9]{{1,6}})?)?\z"
)


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a `timestamp_ntz` literal, using midnight for a date. `lit` would attach the local time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def _div_by_1000(number: Column) -> Column:
    return F.call_function("div", number, F.lit(1000))


def _from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_lit(EPOCH))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to microseconds."""
    return _from_epoch_micros(_div_by_1000(nanos) - (nanos % 1000 < 0).cast("bigint"))


def parse_time_text(text: Column) -> Column:
    """Parse epoch nanoseconds or 'YYYY-MM-DD HH:MM[:SS[.ffffff]]' (space or T) as a timestamp; null if invalid."""
    # A hyphen distinguishes the two formats, so each value is matched against only one regex.
    iso_timestamp = F.when(
        text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    epoch_timestamp = F.when(
        text.rlike(r"\A[0-9]+\z"),
        _from_epoch_micros(_div_by_1000(text.try_cast("bigint"))),
    )
    return F.when(text.contains("-"), iso_timestamp).otherwise(epoch_timestamp)


def parse_iso_times(iso_strings: Column, element_type: str) -> Column:
    """Parse an array of 'YYYY-MM-DD' strings as `date`, or of 'YYYY-MM-DDTHH:MM' strings as `timestamp_ntz`.

    The whole array is null if any element has another format. A well-formed but invalid value becomes a null element.
    """
    joined = F.array_join(F.array_append(iso_strings, ""), ";", null_replacement="null")
    return F.when(
        joined.rlike(rf"\A(?:{_ISO_PATTERNS[element_type]};)*+\z"),
        iso_strings.try_cast(f"array<{element_type}>"),
    )


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, counting every day as 24 hours."""
    return F.unix_date(F.to_date(timestamp)).cast("bigint") * 24 + F.hour(timestamp)


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Convert an epoch hour (see `to_epoch_hour`) to the timestamp at the start of that hour."""
    return F.timestamp_add("HOUR", epoch_hour, timestamp_ntz_lit(EPOCH))
