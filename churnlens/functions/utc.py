"""Days and hours of timestamps in UTC, whatever time zone the session shows them in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the hour, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 3600) * 3600)
