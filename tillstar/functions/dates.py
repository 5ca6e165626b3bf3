"""Strict parsing of the timezone-naive date and timestamp strings in order lines.

Spark's casts are lenient: they parse ``2024`` as 1 January and accept one-digit months. Each cast
here is therefore guarded by a format regex, and only validates that the date or time exists.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _parse_strict(text: str, pattern: str, length: int, data_type: str) -> Column:
    cast_expr = f"try_cast(substr({text}, 1, {length}) AS {data_type})"
    return F.expr(f"if({text} RLIKE r'{pattern}', {cast_expr}, NULL)")


def parse_date(text: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return _parse_strict(text, _DATE_PATTERN, 10, "date")


def parse_timestamp(text: str, separators: str = " ") -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if missing or invalid.

    A date-only value is parsed as midnight. Fractional seconds and time zones are ignored.
    """
    return _parse_strict(
        text,
        rf"{_DATE_PATTERN}(?:[{separators}]{_TIME_PATTERN}|\z)",
        19,
        "timestamp_ntz",
    )


def normalize_timestamp(text: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Normalize a timestamp string to the staging format ``yyyy-MM-dd HH:mm:ss``, or return null.

    ISO format is always tried first. ``fallback_formats`` are Spark datetime patterns to try next,
    such as ``dd/MM/yyyy HH:mm``.
    """
    candidates = [parse_timestamp(text, separators=" T")]
    for pattern in fallback_formats:
        is_parseable = F.try_to_timestamp(F.expr(text), F.lit(pattern)).isNotNull()
        candidates.append(
            F.when(is_parseable, F.to_timestamp_ntz(F.expr(text), F.lit(pattern)))
        )
    return F.substring(F.coalesce(*candidates).cast("string"), 1, 19)


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def wall_clock_seconds(timestamp: str) -> Column:
    """Return wall-clock seconds since 1970-01-01, unaffected by daylight saving time."""
    return F.expr(
        f"unix_date(date({timestamp})) * 86400L"
        f" + hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp})"
    )
