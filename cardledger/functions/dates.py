"""Date and time expressions for partial dates, export timestamps and storage buckets.

Parsers never raise: text of the wrong shape gives NULL, so callers can route it to a reject
table instead of failing a whole job under ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import EARLY_BUCKET, MONTH_BUCKET_FLOOR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _lit_ts(value: dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds(c: Column) -> Column:
    """Seconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session time zone."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), c)


def from_epoch_seconds(c: Column) -> Column:
    """The ``timestamp_ntz`` that many seconds after 1970-01-01 (inverse of ``epoch_seconds``)."""
    return F.timestamp_add("SECOND", c, F.expr(_EPOCH))


def parse_month_year(c: Column) -> Column:
    """``MM/YYYY`` or ``M/YYYY`` to the first day of that month; NULL for any other text."""
    m = F.regexp_extract(c, r"^(0?[1-9]|1[0-2])/([0-9]{4})\z", 1)
    y = F.regexp_extract(c, r"^(0?[1-9]|1[0-2])/([0-9]{4})\z", 2)
    ok = c.rlike(r"^(0?[1-9]|1[0-2])/([0-9]{4})\z") & (y != "0000")
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def parse_year(c: Column, now: dt.datetime | Column) -> Column:
    """``YYYY`` to a date in that year, taking the month of ``now`` and day 1."""
    ok = c.rlike(r"^[0-9]{4}\z") & (c != "0000")
    return F.when(ok, F.make_date(c.cast("int"), F.month(_lit_ts(now)), F.lit(1)))


def parse_month(c: Column, now: dt.datetime | Column) -> Column:
    """``M`` or ``MM`` to a date in that month, taking the year of ``now`` and day 1."""
    ok = c.rlike(r"^(0?[1-9]|1[0-2])\z")
    return F.when(ok, F.make_date(F.year(_lit_ts(now)), c.cast("int"), F.lit(1)))


def parse_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL for other shapes or impossible times."""
    shape = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(shape, c.try_cast("timestamp_ntz"))


def parse_iso_date(c: Column) -> Column:
    """Exactly ``YYYY-MM-DD`` naming a real calendar date, else NULL (no blanks around it)."""
    shape = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(shape, c.try_cast("date"))


def month_bucket(c: Column, floor: dt.datetime = MONTH_BUCKET_FLOOR) -> Column:
    """Storage bucket of a transaction time: ``YYYY-MM``, or one shared bucket before ``floor``."""
    return F.when(c < _lit_ts(floor), F.lit(EARLY_BUCKET)).otherwise(F.date_format(c, "yyyy-MM"))
