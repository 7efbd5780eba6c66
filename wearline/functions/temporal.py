"""Date and time arithmetic on timestamps without a time zone (TIMESTAMP_NTZ)."""

from datetime import datetime, timedelta

from wearline.functions.sql import literal

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)


def epoch_micros(time: str) -> str:
    """Return microseconds since the Unix epoch. Unlike `unix_micros`, this ignores the session time zone and DST."""
    return f"bigint(CAST({time} - {literal(_EPOCH)} AS DECIMAL(18, 6)) * 1000000)"


def from_epoch_micros(micros: float) -> datetime:
    """Convert a collected `epoch_micros` value to a datetime."""
    return _EPOCH + timedelta(microseconds=int(micros))


def day_start(time: str) -> str:
    """Truncate a timestamp to midnight."""
    return f"CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ)"


def hour_start(time: str) -> str:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which depends on the session time zone."""
    return f"({day_start(time)} + make_dt_interval(0, hour({time})))"


def window_suffix(hours: int) -> str:
    """Format a window length as a column name suffix, e.g. '14d' for whole days and '36h' otherwise."""
    days, remainder = divmod(hours, 24)
    return f"{hours}h" if remainder else f"{days}d"
