"""UTC date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
)

from fleetwatt.functions import ColumnOrName, as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, without time zone conversion."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def epoch_hour(ts: ColumnOrName = "ts") -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(ts) / HOUR_SECONDS)


def epoch_hour_to_timestamp(epoch_hours: ColumnOrName) -> Column:
    """Return the timestamp at the start of the given epoch hour."""
    return timestamp_seconds(as_column(epoch_hours) * HOUR_SECONDS)


def truncate_to_hour(ts: ColumnOrName = "ts") -> Column:
    """Truncate the timestamp to the UTC hour."""
    return epoch_hour_to_timestamp(epoch_hour(ts))


def hour_of_day(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(epoch_hour(ts), 24).cast("int")


def date_of(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS).cast("int"))


def is_on_dates(dates: Collection[date]) -> Column:
    """Check whether ``ts`` is on any of the dates, using range predicates for Parquet pushdown."""
    epoch_days = {(day - date(1970, 1, 1)).days for day in dates}
    range_starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
    range_ends = sorted(day + 1 for day in epoch_days if day + 1 not in epoch_days)
    predicate = lit(False)
    day_micros = 24 * HOUR_MICROS
    for start, end in zip(range_starts, range_ends):
        predicate |= col("ts").between(
            timestamp_literal(start * day_micros),
            timestamp_literal(end * day_micros - 1),
        )
    return predicate


def day_of_week(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC day of the week, with Monday = 0."""
    return weekday(date_of(ts))


def add_hours(ts: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to the timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + hours * HOUR_MICROS)
