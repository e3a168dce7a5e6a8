"""UTC date and time bin expressions, computed from epoch microseconds."""

from datetime import timedelta

from liftwatch.periods import DAY, MICROSECOND


def bin_offset_micros(ts: str, interval: timedelta) -> str:
    """Return a timestamp's offset from the start of its bin, in microseconds."""
    return f"pmod(unix_micros({ts}), {interval // MICROSECOND}L)"


def bin_start(ts: str, interval: timedelta) -> str:
    """Floor a timestamp to the start of its bin. Bins include their start boundary."""
    return f"timestamp_micros(unix_micros({ts}) - {bin_offset_micros(ts, interval)})"


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int((unix_micros({ts}) - {bin_offset_micros(ts, DAY)}) div {DAY // MICROSECOND}L))"


def add_interval(ts: str, interval: timedelta) -> str:
    return f"timestamp_micros(unix_micros({ts}) + {interval // MICROSECOND}L)"


def seconds_between(start_ts: str, end_ts: str) -> str:
    return f"((unix_micros({end_ts}) - unix_micros({start_ts})) / 1e6)"
