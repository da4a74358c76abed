"""Test that ASCII normalization groups names as the collator does, while bypassing it for most names."""

import random
import sys

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import collect_multiset, make_df, collect_rows
from trackloom.functions.ascii_forms import to_ascii_form
from trackloom.functions.names import COLLATION_SETTING, collated, split_collation_key
from trackloom.operators.matching import deduplicate_new_keys, lookup_min_by_key


def test_only_names_without_ascii_form_fall_back_to_collator(spark):
    expected_forms = {
        "Ada  L.": "ada  l.",
        "": "",
        "Straße": "strasse",
        "Ærø…": "aero...",
        "Cafe\N{COMBINING ACUTE ACCENT}": "cafe",
        "a\0b\N{SOFT HYPHEN}": "ab",
        "Ｂｏ ٣": "bo 3",
        "CoL·legi": "collegi",
        "a·b": None,
        "ada\n": None,
        "Кино": None,
        "é🎵": None,
        None: None,
    }
    names = make_df(spark, "name string", [(name,) for name in expected_forms])
    assert set(collect_rows(names.select("name", *split_collation_key("name")))) == {
        (name, form, name if form is None else None)
        for name, form in expected_forms.items()
    }


def test_ascii_form_preserves_collation_equivalence(spark):
    characters = (
        spark.range(sys.maxunicode + 1)
        .filter(~F.col("id").between(0xD800, 0xDFFF))
        .selectExpr(
            "decode(unhex('0000FEFF' || lpad(hex(id), 8, '0')), 'UTF-32') AS character"
        )
        .filter(collated("character") < "α")
    )
    names = characters.selectExpr("explode(array(character, 'l' || character)) AS name")
    names = names.withColumn("form", to_ascii_form("name"))
    assert not collect_rows(names.filter(collated("name") != collated("form")))
    form_counts = names.groupBy(collated("name")).agg(
        F.size(F.collect_set(F.struct("form"))).alias("n_forms")
    )
    assert not collect_rows(form_counts.filter("n_forms > 1"))


@pytest.mark.parametrize("collation", ["UNICODE_CI_AI", "UTF8_BINARY", "sv_CI_AI"])
def test_deduplication_and_lookup_respect_collation(spark, settings, collation):
    settings({COLLATION_SETTING: collation})
    # Generate synthetic names from characters that merge, expand or are ignored under collation.
    alphabet = [*"aAäeÉæsSßlLŀ·.… \t\0иИйσς🎵’1½", "\N{COMBINING BREVE}", "ss", "ae"]
    rng = random.Random(1)
    rows = [
        (seq, "".join(rng.choices(alphabet, k=seq % 4)), rng.choice("xXжЖ"))
        for seq in range(6_000)
    ]
    names = make_df(spark, "seq bigint, name string, title string", rows)
    key_cols = ["name", "title"]
    expected = names.withColumn(
        "first", F.min("seq").over(Window.partitionBy(*map(collated, key_cols)))
    )
    assert collect_multiset(
        deduplicate_new_keys(names, key_cols, ["seq"])
    ) == collect_multiset(expected.filter("seq = first").drop("first"))
    assert collect_multiset(
        lookup_min_by_key(names, names, key_cols, "seq")
    ) == collect_multiset(expected.drop("seq").distinct())
