"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""
from cardledger.functions.dates import (
    epoch_seconds,
    from_epoch_seconds,
    month_bucket,
    parse_iso_date,
    parse_month,
    parse_month_year,
    parse_timestamp,
    parse_year,
)
from cardledger.functions.values import (
    eq_null_safe_all,
    missing_to_nan_text,
    missing_to_null,
    parse_int_lenient,
)

__all__ = [
    "epoch_seconds",
    "eq_null_safe_all",
    "from_epoch_seconds",
    "missing_to_nan_text",
    "missing_to_null",
    "month_bucket",
    "parse_int_lenient",
    "parse_iso_date",
    "parse_month",
    "parse_month_year",
    "parse_timestamp",
    "parse_year",
]
