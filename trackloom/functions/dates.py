"""Strict date parsing and year filters that support Parquet predicate pushdown."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(column: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd, returning null for malformed or invalid dates.

    A plain cast would also accept `2023`, `2023-6-5` and a date followed by a time of day.
    """
    text = F.col(column)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def in_year_range(column: str, first_year: int, last_year: int = MAXYEAR) -> Column:
    """Check whether a date is within an inclusive year range. A reversed range matches nothing.

    Compares dates directly because Parquet can skip row groups by date, but not by `year(date)`.
    """
    first_year = max(first_year, MINYEAR)
    last_year = min(last_year, MAXYEAR)
    if first_year > last_year:
        return F.lit(False)
    return F.col(column).between(
        F.lit(f"{first_year:04d}-01-01").cast("date"),
        F.lit(f"{last_year:04d}-12-31").cast("date"),
    )
