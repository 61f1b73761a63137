"""Wall-clock literals as local timestamps without a time zone.

A Python datetime literal would pass through the session time zone; writing it
as ISO text and casting keeps exactly the wall time given, whatever the
session or machine time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value: dt.datetime | str | None) -> dt.datetime:
    """A naive datetime from a datetime, ISO text, or None for the time now (whole seconds)."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def local_timestamp(value: dt.datetime | str | None) -> Column:
    """A timestamp_ntz literal holding the given wall time (or now)."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")
