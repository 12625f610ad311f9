"""Parse the ISO 8601 timestamp formats that devices send.

Spark's cast is unsuitable for validation: it accepts a bare year, a bare time and zone names,
and rejects the compact formats. A regex validates the input, and the cast only converts it.
"""

# Groups: 1 year, 3 month, 4 day, 5 hour, 7 minute, 8 second, 9 fraction, 10 sign, 11 and 12 the
# offset. Groups 2 and 6 enforce consistent separator use within the date and time, respectively.
_DATE_PATTERN = r"(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)"
_TIME_PATTERN = r"([01]\d|2[0-3])(:?)([0-5]\d)(?:\6([0-5]\d)(?:\.(\d+))?)?"
_ZONE_PATTERN = r"Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_ZONE_PATTERN})?)?\z"
)

# Fast path: valid formats that can be cast without normalization. Covers nearly all messages.
_COMMON_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)?\z"


def wall_clock_micros(text: str) -> str:
    """Parse a timestamp string to epoch microseconds, ignoring any offset; null if invalid."""
    normalized = (
        f"regexp_replace({text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$3-$4 $5:$7:$8.$9')"
    )
    zero_filled = rf"regexp_replace({normalized}, r'(?<=[ :.])(?!\d)', '00')"
    castable = f"""CASE
        WHEN {text} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {zero_filled}
    END"""
    since_epoch = (
        f"try_cast({castable} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return f"(({since_epoch}) DIV INTERVAL '0.000001' SECOND)"


def offset_micros(text: str) -> str:
    """Extract the signed UTC offset of a valid timestamp string in microseconds; 0 if absent."""
    offset = rf"regexp_extract({text}, r'[T ][\d:.]+([+-][\d:]+)')"
    hours_minutes = f"int(rpad(replace({offset}, ':'), 5, '0'))"
    minutes = f"({hours_minutes} DIV 100 * 60 + {hours_minutes} % 100)"
    return f"if(endswith({text}, 'Z'), 0, {minutes} * 60000000)"


def looks_like_utc(text: str) -> str:
    """Check whether a string resembles a UTC timestamp, even if it cannot be parsed."""
    return rf"""(
        {text} RLIKE r'(?:Z|\+00:00)\z' OR (contains({text}, 'T') AND NOT {text} RLIKE '[-+Z]')
    )"""
