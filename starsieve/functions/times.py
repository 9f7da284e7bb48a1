"""Truncate timestamps to UTC days and hours, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_day(timestamp: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    return expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")
