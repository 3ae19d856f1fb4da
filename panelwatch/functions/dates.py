"""Date headers of wide tables.

A header names a calendar day in one of two spellings: ``dYYYYMMDD`` (as in
the stored Parquet tables) or month/day/year with a two- or four-digit year
(as in the published CSV files). A two-digit year ``yy`` means 19yy when
69 <= yy <= 99 and 20yy otherwise. Anything else, or an impossible day such
as February 30, names no date.

``header_date`` parses on the driver, where headers decide the shape of the
plan; ``header_date_col`` is the same rule as a Spark expression.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT = re.compile(r"^d(\d{4})(\d{2})(\d{2})$")
_MDY = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$")

# Two-digit years from this value up to 99 belong to the 1900s.
PIVOT_YEAR = 69


def _full_year(text: str) -> int:
    year = int(text)
    if len(text) == 2:
        return 1900 + year if year >= PIVOT_YEAR else 2000 + year
    return year


def header_date(header: str) -> dt.date | None:
    """The calendar date a header names, or None."""
    match = _COMPACT.match(header)
    if match:
        year, month, day = (int(g) for g in match.groups())
    else:
        match = _MDY.match(header)
        if not match:
            return None
        month, day = int(match.group(1)), int(match.group(2))
        year = _full_year(match.group(3))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def header_date_col(header: Column) -> Column:
    """Spark form of :func:`header_date`: a DATE, or null for a non-date."""
    compact = F.regexp_extract(header, _COMPACT.pattern, 0) != ""
    mdy = F.regexp_extract(header, _MDY.pattern, 0) != ""
    year_text = F.regexp_extract(header, _MDY.pattern, 3)
    short_year = year_text.cast("int")
    mdy_year = (
        F.when(F.length(year_text) == 4, short_year)
        .when(short_year >= PIVOT_YEAR, short_year + 1900)
        .otherwise(short_year + 2000)
    )
    mdy_iso = F.format_string(
        "%04d-%02d-%02d",
        mdy_year,
        F.regexp_extract(header, _MDY.pattern, 1).cast("int"),
        F.regexp_extract(header, _MDY.pattern, 2).cast("int"),
    )
    compact_iso = F.concat_ws(
        "-",
        F.regexp_extract(header, _COMPACT.pattern, 1),
        F.regexp_extract(header, _COMPACT.pattern, 2),
        F.regexp_extract(header, _COMPACT.pattern, 3),
    )
    compact_year = F.regexp_extract(header, _COMPACT.pattern, 1).cast("int")
    # Year 0 is not a calendar year (the year before 1 is 1 BC).
    return (
        F.when(compact & (compact_year >= 1), F.try_to_date(compact_iso, "yyyy-MM-dd"))
        .when(mdy & (mdy_year >= 1), F.try_to_date(mdy_iso, "yyyy-MM-dd"))
    )
