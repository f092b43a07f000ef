"""Time expressions that are independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_MAX_BIGINT = 2**63 - 1


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def period_start(timestamp: str, period_seconds: int) -> str:
    """Truncate ``timestamp`` to the start of its fixed-length period."""
    return f"timestamp_seconds({period_number(timestamp, period_seconds)} * {period_seconds})"


def utc_date(timestamp: str) -> str:
    """Return the date of ``timestamp`` in UTC."""
    return f"date_from_unix_date(CAST({period_number(timestamp, 86_400)} AS int))"


def descending_time_key(timestamp: str) -> str:
    """Return a numeric sort key whose ascending order puts the newest timestamps first and nulls last."""
    return f"coalesce(-unix_micros({timestamp}), {_MAX_BIGINT})"
