"""Date and time expressions for timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and `unix_timestamp` use the session time zone and shift timestamps
that fall into a daylight-saving gap. These helpers are independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    substring_index,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    when,
)

from saleslake.schema import HOUR_COLUMNS


def time_literal(value: datetime | None) -> Column:
    """Return a naive datetime as a literal; `F.lit` alone would apply the system time zone."""
    return lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def day_of(time_col: str) -> Column:
    """Return the date of a timestamp column."""
    return col(time_col).cast("date")


def date_key(time_col: str) -> Column:
    """Format the date of a timestamp column as `YYYY-MM-DD`."""
    return day_of(time_col).cast("string")


def week_of(time_col: str) -> Column:
    """Truncate a timestamp or date column to the Monday of its week."""
    return trunc(day_of(time_col), "week")


def weekday_of(time_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(time_col) + 1


def is_weekend(time_col: str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday_of(time_col) >= 6


def hour_parts(timestamp: Column) -> dict[str, Column]:
    """Return the year, month, day and hour of a timestamp, keyed by partition column name."""
    return dict(
        zip(
            HOUR_COLUMNS,
            (
                F.year(timestamp),
                F.month(timestamp),
                F.day(timestamp),
                F.hour(timestamp),
            ),
        )
    )


def hour_from_parts(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Build the timestamp for the start of an hour, or null if the parts are invalid."""
    return when(
        year >= 1, try_make_timestamp_ntz(year, month, day, hour, lit(0), lit(0))
    )


def hour_number(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch, for arithmetic on wall-clock hours."""
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def shift_time(timestamp: Column, delta: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return timestamp + expr(
        f"INTERVAL {delta // timedelta(microseconds=1)} MICROSECONDS"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from start to end."""
    return (end - start).cast("decimal(20,6)")


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval [`since`, `until`). None leaves that side unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        if self.since and self.until and self.since > self.until:
            raise ValueError(
                f"The range starts at {self.since}, after its end {self.until}"
            )

    def holds(self, timestamp: Column) -> Column:
        """Build a range predicate that supports pushdown. A fully unbounded range keeps nulls."""
        condition = lit(True)
        if self.since:
            condition &= timestamp >= time_literal(self.since)
        if self.until:
            condition &= timestamp < time_literal(self.until)
        return condition

    def whole_hours(self) -> "TimeRange":
        """Return the range expanded to hour boundaries."""
        last_hour = self.until and _truncate_to_hour(self.until - timedelta.resolution)
        end = last_hour and last_hour + timedelta(hours=1)
        return TimeRange(self.since and _truncate_to_hour(self.since), end)

    def touches_folder(self) -> Column:
        """Build a partition filter, since filtering on `sold_at` alone prunes no partitions."""
        return self.whole_hours().holds(hour_from_parts(*map(col, HOUR_COLUMNS)))

    def covers(self, other: "TimeRange") -> bool:
        """Return whether this range fully contains the other."""
        covers_start = (self.since or datetime.min) <= (other.since or datetime.min)
        covers_end = (self.until or datetime.max) >= (other.until or datetime.max)
        return covers_start and covers_end


ALL_TIME = TimeRange()


def _truncate_to_hour(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)
