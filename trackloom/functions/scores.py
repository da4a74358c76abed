"""Parse and validate raw rating scores from input feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackloom.schema import MAX_SCORE, MIN_SCORE

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_SCORE_PATTERN = rf"\A\s*\+?0*([{MIN_SCORE}-{MAX_SCORE}])\s*\z"


def parse_score(column: str) -> Column:
    """Parse a string column as an integer score, returning null if it is malformed or out of range."""
    return F.regexp_extract(column, _SCORE_PATTERN, 1).try_cast("tinyint")


def get_score_error(column: str) -> Column:
    """Return `not_integer` or `out_of_range` for an invalid score string, or null for a valid one.

    The digits are checked without casting, so a number too large for any Spark type is out of range.
    """
    text = F.col(column)
    return (
        F.when(text.rlike(_SCORE_PATTERN), F.lit(None))
        .when(text.rlike(_INTEGER_PATTERN), "out_of_range")
        .otherwise("not_integer")
    )


def truncate_score_to_string(column: str) -> Column:
    """Truncate a numeric score and format it as a string. NaN and infinities remain non-integers."""
    score = F.col(column)
    overflow_fallback = F.when(
        score.isNotNull(), F.format_string("%.0f", score.cast("double"))
    )
    return F.coalesce(score.try_cast("bigint").cast("string"), overflow_fallback)
