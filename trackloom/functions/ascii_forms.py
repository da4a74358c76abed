"""Map names to their case- and accent-insensitive ASCII equivalent, where one exists.

`Straße`, `STRASSE` and `strassé` all have the ASCII form `strasse`. Two names with ASCII forms are
equal if and only if their forms match, and neither equals a name without one, such as `Кино`.
Binary comparison of the forms therefore gives the same result as the collator without calling it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"

_ALPHABET = "".join(sorted({chr(code).lower() for code in range(0x20, 0x7F)}))
# The only context-dependent mapping: Catalan `l·l` equals `ll`.
_DOT_AFTER_L = "(?<=[lL])[\N{MIDDLE DOT}\N{GREEK ANO TELEIA}]"
# The other Unicode planes contain only ideographs, private-use and unassigned code points.
_PLANES = (0, 1, 14)
_MAX_SORT_CHAR = chr(0xFFFF)
# Upper bound on the length of a single character's collation expansion.
_MAX_FORM_LENGTH = 31


def to_ascii_form(name: Column | str) -> Column:
    """Return the lowercase printable ASCII equivalent of `name` under `COLLATION`, or null if none exists."""
    forms = character_forms()
    ignorable_chars = [character for character, form in forms.items() if not form]
    replacements = {
        character: form for character, form in forms.items() if len(form) == 1
    }
    expansions = {character: form for character, form in forms.items() if len(form) > 1}
    expanded_forms = F.split(F.lit("\t".join(expansions.values())), "\t")

    def expand_segment(segment: Column) -> Column:
        form = F.get(expanded_forms, F.instr(F.lit("".join(expansions)), segment) - 1)
        return F.when(F.ascii(segment) < 0x7F, segment).otherwise(form)

    cleaned_name = F.regexp_replace(name, _DOT_AFTER_L, "")
    has_form = _is_ascii(F.translate(cleaned_name, "".join(forms), ""))
    text = F.translate(
        cleaned_name,
        "".join([*replacements, *ignorable_chars]),
        "".join(replacements.values()),
    )
    segments = F.transform(
        F.regexp_extract_all(text, F.lit("[ -~]+|[^ -~]"), 0), expand_segment
    )
    return F.when(_is_ascii(name), F.lower(name)).when(
        has_form, F.array_join(segments, "")
    )


def _is_ascii(text: Column | str) -> Column:
    return F.rlike(text, F.lit(r"\A[ -~]*+\z"))


@cache
def character_forms() -> dict[str, str]:
    """Return a lookup table of ASCII forms for the few thousand characters that differ from their form.

    The table is derived from Spark's collator once per process, so it matches Spark's Unicode version.
    Each form is built one letter at a time by binary search for the greatest letter that can be
    appended without the form sorting after the character.
    """
    character = F.collate("character", COLLATION)
    alphabet = F.sort_array(
        F.split(F.lit(_ALPHABET), "").cast(f"array<string collate {COLLATION}>")
    )

    def extend_form(form: Column, _: Column) -> Column:
        def bisect(index: Column, step: Column) -> Column:
            is_lower_bound = F.concat(form, F.get(alphabet, index + step)) <= character
            return F.when(is_lower_bound, index + step).otherwise(index)

        steps = F.lit([2**bit for bit in reversed(range(len(_ALPHABET).bit_length()))])
        next_form = F.concat(
            form, F.get(alphabet, F.aggregate(steps, F.lit(-1), bisect))
        )
        return F.when(form == character, form).when(
            F.concat(form, F.lit(_MAX_SORT_CHAR)) > character, next_form
        )

    form = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_FORM_LENGTH)),
        F.collate(F.lit(""), COLLATION),
        extend_form,
    )
    return dict(
        SparkSession.active()
        .range(0, 0x10000, numPartitions=2)
        .select(
            F.explode(
                F.array(*(F.col("id") + plane * 0x10000 for plane in _PLANES))
            ).alias("code")
        )
        .filter(~F.col("code").between(0xD800, 0xDFFF))
        .selectExpr(
            "decode(unhex('0000FEFF' || lpad(hex(code), 8, '0')), 'UTF-32') AS character"
        )
        .filter(
            (character < f"z{_MAX_SORT_CHAR}")
            & ~F.lit(_ALPHABET).contains(F.col("character"))
        )
        .select("character", F.explode(F.array(form)).alias("form"))
        .filter(F.col("form") == character)
        .collect()
    )
