"""Timestamp literals without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of any session or process time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
