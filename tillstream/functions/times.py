"""SQL expressions for parsing and bucketing timestamps, always in UTC."""

from datetime import UTC, datetime, timedelta

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def _parse_timestamp_parts(
    text: str, pattern: str, start_positions: tuple[int, ...]
) -> str:
    """Parse a timestamp from a four-digit year and the two-digit components at ``start_positions``."""
    parts = [
        f"substr({text}, 1, 4)",
        *(f"substr({text}, {start}, 2)" for start in start_positions),
        "0",
    ]
    timestamp_args = ", ".join(f"try_cast({part} AS int)" for part in parts[:6])
    return f"if({text} RLIKE r'^(?!0000){pattern}', try_make_timestamp({timestamp_args}, 'Z'), NULL)"


def parse_leading_minute(text: str) -> str:
    """Parse the yyyyMMddHHmm prefix of ``text`` as a timestamp, or null if invalid."""
    return _parse_timestamp_parts(text, "[0-9]{12}", (5, 7, 9, 11))


def parse_compact_time(text: str) -> str:
    """Strictly parse ``text`` as a yyyyMMddHHmmss timestamp, or null if invalid."""
    return _parse_timestamp_parts(text, r"[0-9]{12}[0-5][0-9]\z", (5, 7, 9, 11, 13))


def parse_spaced_time(text: str) -> str:
    """Strictly parse ``text`` as a yyyy-MM-dd HH:mm:ss timestamp, or null if invalid."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
    return _parse_timestamp_parts(text, pattern, (6, 9, 12, 15, 18))


def timestamp_literal(dt: datetime) -> str:
    """Convert ``dt`` to a SQL timestamp constant, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"timestamp_micros({(aware_dt - _EPOCH) // timedelta(microseconds=1)})"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add ``seconds``, which may be negative, to ``timestamp``."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * 1000000L)"


def bucket_number(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the bucket containing ``timestamp``, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def bucket_start(timestamp: str, bucket_seconds: int) -> str:
    """Truncate ``timestamp`` to the start of its bucket."""
    return f"timestamp_seconds({bucket_number(timestamp, bucket_seconds)} * {bucket_seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of ``timestamp``."""
    return f"date_from_unix_date(int({bucket_number(timestamp, DAY)}))"


def month_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the start of its calendar month."""
    return (
        f"timestamp_seconds(unix_date(trunc({utc_date(timestamp)}, 'MONTH')) * {DAY}L)"
    )


def hour_of_day(timestamp: str) -> str:
    """Return the hour of ``timestamp``, from 0 to 23."""
    return f"int(pmod({bucket_number(timestamp, HOUR)}, 24))"


def hour_key(timestamp: str) -> str:
    """Format ``timestamp`` as yyyyMMddHH."""
    day = f"date_format({utc_date(timestamp)}, 'yyyyMMdd')"
    return f"concat({day}, lpad(string({hour_of_day(timestamp)}), 2, '0'))"
