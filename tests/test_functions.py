"""Names, dates and scores. The malformed values here are made up for the tests."""

import pytest

from tests.builders import iso_date, make_df, collect_rows
from trackloom.functions.dates import in_year_range, parse_date
from trackloom.functions.names import (
    COLLATION_SETTING,
    collated,
    fold_case_and_accents,
    is_valid_name,
)
from trackloom.functions.scores import parse_score, get_score_error


def evaluate(spark, texts, *expressions) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(zip(texts, collect_rows(df.select(*expressions))))


def test_name_comparison_ignores_case_and_accents(spark):
    pairs = {
        ("Beyoncé", "BEYONCÉ"): True,
        ("Straße", "strasse"): True,
        ("Søren", "SOREN"): True,
        ("Лира", "лира"): True,
        ("", ""): True,
        ("мой", "мои"): False,
        ("Ada", "Ada "): False,
        ("a b", "a\tb"): False,
        (None, None): None,
    }
    df = make_df(spark, "a string, b string", pairs)
    assert collect_rows(df.select(collated("a") == collated("b"))) == list(
        pairs.values()
    )


def test_alphabetical_order_ignores_case_and_puts_nulls_first(spark):
    names = [None, " z", "9", "apple", "Éclair", "edge", "Zed"]
    df = make_df(spark, "name string", [(name,) for name in reversed(names)])
    assert collect_rows(df.orderBy(collated("name"))) == names


def test_binary_collation_is_case_sensitive(spark, settings):
    settings({COLLATION_SETTING: "UTF8_BINARY"})
    assert evaluate(spark, ["Ada", "ada"], collated("text") == "ada") == {
        "Ada": False,
        "ada": True,
    }


def test_length_counts_code_points(spark):
    expected = {"": True, "🎵🎵": True, "é": True, "aé": False, None: False}
    assert evaluate(spark, expected, is_valid_name("text", 2)) == expected


def test_case_and_accent_folding_preserves_whitespace(spark):
    expected = {"Zoë ": "zoe ", "ÉA": "ea", "": "", "🎵": "🎵"}
    assert evaluate(spark, expected, fold_case_and_accents("text")) == expected


def test_parse_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = ["2020-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2023-6-5",
        "2023",
        "20230101",
        " 2023-01-01",
        "2023-01-01\n",
    ]
    invalid += ["2023-01-01 10:15", "2023-13-01", "+2023-01-01", "٢٠٢٣-01-01", "", None]
    expected = {text: iso_date(text) for text in valid} | dict.fromkeys(invalid)
    assert evaluate(spark, expected, parse_date("text")) == expected


@pytest.mark.parametrize(
    ("years", "expected"),
    [
        ((2020, 2020), 2),
        ((2019, 2021), 4),
        ((2021, 2019), 0),
        ((-5, 99_999), 4),
        ((10_000, 10_001), 0),
    ],
)
def test_year_range_bounds_are_inclusive(spark, years, expected):
    dates = [
        iso_date("2019-12-31"),
        iso_date("2020-01-01"),
        iso_date("2020-12-31"),
        iso_date("2021-01-01"),
        None,
    ]
    assert (
        make_df(spark, "d date", zip(dates)).filter(in_year_range("d", *years)).count()
        == expected
    )


def test_parse_score_accepts_only_ascii_integers_in_range(spark):
    expected = {
        **dict.fromkeys(
            ["4", "04", "+4", " 4\t", "\x0b4\r\n", "0" * 40 + "4"], (4, None)
        ),
        **dict.fromkeys(
            ["0", "6", "-4", "-0", "260", "4294967299", "9" * 50],
            (None, "out_of_range"),
        ),
        **dict.fromkeys(
            ["4.5", "5.0", "4 4", "+ 4", "1e0", "٤", " 4", "", None],
            (None, "not_integer"),
        ),
    }
    assert (
        evaluate(spark, expected, parse_score("text"), get_score_error("text"))
        == expected
    )
