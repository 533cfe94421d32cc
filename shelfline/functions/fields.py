"""Splitting delimited item lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, sep: str = ":") -> Column:
    """Cut text at every separator, keeping empty fields at either end; no quoting."""
    return F.split(text, sep, -1)
