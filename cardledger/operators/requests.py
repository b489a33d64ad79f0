"""Analysts' fraud-report requests: each is checked before it is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import parse_iso_date

VALID = "valid"
REJECTED = "rejected"
BAD_START = "bad start"
BAD_END = "bad end"


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: ``valid`` when both bounds are exact ``YYYY-MM-DD`` real dates.

    Otherwise ``rejected`` with reason ``bad start`` (start missing or invalid) or ``bad end``.
    An end on or before the start is valid and simply yields an empty report.
    """
    start = parse_iso_date(F.col("period_start"))
    end = parse_iso_date(F.col("period_end"))
    reason = F.when(start.isNull(), F.lit(BAD_START)).when(end.isNull(), F.lit(BAD_END))
    return requests.select(
        "request_id",
        F.when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("status"),
        reason.alias("reason"),
        start.alias("start_date"),
        end.alias("end_date"),
    )
