"""Collation, normalization and validation of names and titles."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trackloom.functions import ascii_forms

COLLATION_SETTING = "spark.trackloom.collation"
DEFAULT_COLLATION = "UNICODE_CI_AI"


def collated(name: Column | str) -> Column:
    """Return `name` as a join, grouping or sort key that ignores case and accents, but not whitespace.

    Tables and results keep plain strings in their original spelling; only keys are collated.
    Set `spark.trackloom.collation` to `UTF8_BINARY` to compare names exactly instead.
    """
    return F.collate(name, _get_collation())


def split_collation_key(name: str) -> tuple[Column, Column]:
    """Split a name into a binary key and a key to compare with `collated`. Names are equal if both match.

    Intended for grouping, where nulls compare equal. A name with an ASCII form uses only the binary
    key and bypasses the collator. Other names, and all names under a different collation, are
    returned unchanged as the second key.
    """
    if _get_collation() != ascii_forms.COLLATION:
        return F.lit(None).cast("string"), F.col(name)
    ascii_form = ascii_forms.to_ascii_form(name)
    return ascii_form, F.when(ascii_form.isNull(), F.col(name))


def _get_collation() -> str:
    return SparkSession.active().conf.get(COLLATION_SETTING, DEFAULT_COLLATION)


def is_valid_name(name: Column | str, max_chars: int) -> Column:
    """Check whether `name` is non-null and has at most `max_chars` code points. Never returns null."""
    return F.coalesce(F.char_length(name) <= max_chars, F.lit(False))


def fold_case_and_accents(name: Column | str) -> Column:
    """Lowercase and decompose a non-null `name`, and strip its combining marks.

    Edit distances need the folded text itself, which a collation does not expose. Spark has no
    decomposition function, so for non-ASCII names this calls the ICU library that backs its
    collations. Final sigma is normalized to regular sigma because its form depends on what follows.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), name, F.lit(False)
    )
    folded = F.translate(F.lower(F.regexp_replace(decomposed, r"\p{M}", "")), "ς", "σ")
    return F.when(F.octet_length(name) == F.char_length(name), F.lower(name)).otherwise(
        folded
    )
