"""UTC time arithmetic.

All calculations use epoch microseconds, so results are independent of the Spark session and
system time zones.
"""

import calendar
from datetime import UTC, datetime, timedelta

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Device timestamps outside this range indicate a clock that was never set or has rolled over.
MIN_PLAUSIBLE_TIME = datetime(2000, 1, 1, tzinfo=UTC)
MAX_PLAUSIBLE_TIME = datetime(2030, 1, 1, tzinfo=UTC)

# A gap this large between device time and reception time indicates clock skew, not late data.
CLOCK_SKEW_THRESHOLD = 30 * DAY


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def floor_to(dt: datetime, width: timedelta) -> datetime:
    """Return the last bucket boundary at or before ``dt``."""
    return EPOCH + (as_utc(dt) - EPOCH) // width * width


def ceil_to(dt: datetime, width: timedelta) -> datetime:
    """Return the first bucket boundary at or after ``dt``."""
    return floor_to(as_utc(dt) + width - MICROSECOND, width)


def subtract_months(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the end of the target month."""
    dt = as_utc(dt)
    year, month_index = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return dt.replace(year=year, month=month_index + 1, day=min(dt.day, last_day))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds, as returned by Spark's ``unix_micros``, to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a Spark SQL timestamp literal."""
    return f"timestamp_micros({to_micros(as_utc(dt) - EPOCH)})"


def shift_timestamp(timestamp: str, offset: timedelta) -> str:
    """Shift a timestamp by a fixed duration."""
    return f"timestamp_micros(unix_micros({timestamp}) + {to_micros(offset)})"


def micros_between(start: str, end: str) -> str:
    """Return ``end - start`` in microseconds; negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def bucket_start(timestamp: str, width: timedelta) -> str:
    """Return the start of the half-open, UTC-aligned bucket containing a timestamp."""
    return f"timestamp_micros({_floor_micros(timestamp, width)})"


def bucket_number(timestamp: str, width: timedelta) -> str:
    """Return a timestamp's bucket index, counted from the epoch."""
    return f"({_floor_micros(timestamp, width)} DIV {to_micros(width)})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({bucket_number(timestamp, DAY)}))"


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return f"int(pmod({bucket_number(timestamp, HOUR)}, 24))"


def in_time_range(timestamp: str, start: datetime | None, end: datetime | None) -> str:
    """Check whether a timestamp is in ``[start, end)``. ``None`` leaves that side unbounded."""
    bounds = [
        start and f"{timestamp} >= {timestamp_literal(start)}",
        end and f"{timestamp} < {timestamp_literal(end)}",
    ]
    return f"({' AND '.join(filter(None, bounds)) or 'true'})"


def is_plausible_time(timestamp: str) -> str:
    """Check whether a device timestamp is in the plausible range for an initialized clock."""
    return in_time_range(timestamp, MIN_PLAUSIBLE_TIME, MAX_PLAUSIBLE_TIME)


def _floor_micros(timestamp: str, width: timedelta) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(width)}))"
