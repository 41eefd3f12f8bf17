"""Scalar helpers used by snapshots, seeds and models.

Each returns a ``Column`` built from JVM-side functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

# Separator between the parts of a version hash; it is not escaped.
HASH_SEPARATOR = "|"
# The one text layout accepted for timestamps stored as strings, and its pattern.
STRING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
STRING_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"

_INTERVAL_UNITS = {
    "microsecond": "MICROSECOND", "millisecond": "MILLISECOND", "second": "SECOND",
    "minute": "MINUTE", "hour": "HOUR", "day": "DAY", "week": "WEEK",
    "month": "MONTH", "quarter": "QUARTER", "year": "YEAR",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_hash_text(c: Column, data_type: DataType | None) -> Column:
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        # From the zone-less value, so that no session time zone shifts it.
        text = c.cast("timestamp_ntz").cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def hash_key(*cols, types: list[DataType] | None = None) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``.

    A NULL part becomes empty text, so NULL and ``''`` hash alike, and the
    separator is not escaped. Timestamps are written with microseconds. Pass
    ``types`` (one per part) when the parts are expressions rather than names
    resolved later; by default every part is cast to text, and timestamps are
    recognised through ``types`` only.
    """
    parts = []
    for i, c in enumerate(cols):
        t = types[i] if types else None
        parts.append(F.coalesce(_as_hash_text(_col(c), t), F.lit("")))
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))


def string_as_time(c) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone.

    Text of any other form, or naming no real time, gives NULL. The parts are
    assembled directly as a zone-less value, so the session time zone (and its
    daylight-saving gaps) never shifts the wall time.
    """
    text = _col(c)
    parts = [F.regexp_extract(text, STRING_TIME_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(STRING_TIME_PATTERN), F.try_make_timestamp_ntz(*parts))


def timestamp_add(c, number: int = 1, interval: str = "hour") -> Column:
    """Add ``number`` intervals; months clamp to the last day of a shorter month."""
    unit = _INTERVAL_UNITS.get(interval.lower())
    if unit is None:
        raise ValueError(f"unknown interval unit {interval!r}")
    return F.timestamp_add(unit, F.lit(number), _col(c))


def string_add(c, value: str, location: str = "append") -> Column:
    """Append or prepend fixed text to a column; other locations are an error."""
    if location == "append":
        return F.concat(_col(c), F.lit(value))
    if location == "prepend":
        return F.concat(F.lit(value), _col(c))
    raise ValueError(f'location must be "append" or "prepend", not {location!r}')


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A timestamp-without-zone literal built from text, so no time zone
    (session or machine) can shift it."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def run_time(at: _dt.datetime | str | None = None) -> Column:
    """The run's timestamp; a literal when ``at`` is given, fixed once per query otherwise."""
    if at is None:
        return F.localtimestamp()
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    return ntz_literal(at)


def run_date(at: _dt.datetime | str | None = None) -> Column:
    """The run's date, derived from :func:`run_time`."""
    if at is None:
        return F.current_date()
    return F.to_date(run_time(at))


def typed_null(type_name: str | DataType) -> Column:
    """A NULL of a declared type, as a placeholder column."""
    return F.lit(None).cast(type_name)


def collated_key(c, collation: str = "UNICODE_CI_AI") -> Column:
    """The column under a collation, for joins and groupings that ignore case or accents."""
    return F.collate(_col(c), collation)
