"""Dates of timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
