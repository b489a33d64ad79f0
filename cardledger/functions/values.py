"""Missing-value handling, lenient number parsing and null-safe comparison."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import MISSING_TOKENS


def missing_to_null(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text is one of the missing-value spellings, else the text unchanged."""
    return F.when(~c.isin(list(tokens)), c)


def missing_to_nan_text(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text ``nan`` for a missing-value spelling, else the value unchanged (NULL stays NULL)."""
    return F.when(c.isin(list(tokens)), F.lit("nan")).otherwise(c)


def parse_int_lenient(c: Column, type_name: str = "int") -> Column:
    """Whole-number text to an integer type, accepting a zero fraction such as ``10001.0``.

    Other fractions, overflow or non-numeric text give NULL.
    """
    whole = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)(\.0*)?\s*\z", 1)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*\z"), whole.try_cast(type_name))


def eq_null_safe_all(left: str, right: str, cols: Iterable[str]) -> Column:
    """Column-wise null-safe equality of two struct columns over ``cols`` (NULL equals NULL)."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return cond
