"""A small sound catalog, made up for the tests, whose answers can be worked out by hand."""

from tests.builders import iso_date

TABLES = {
    "artists": [(1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Dee"), (5, "Eli")],
    "genres": [
        (1, "Unknown"),
        (2, "Pop"),
        (3, "Rock"),
        (4, "Folk"),
        (5, "Jazz"),
        (6, "Soul"),
    ],
    "users": [(1, "u1"), (2, "u2"), (3, "u3")],
    "albums": [
        (1, "First", 1, iso_date("2021-04-01"), 5),
        (2, "Second", 1, iso_date("2023-04-01"), 3),
        (3, "First", 2, iso_date("2021-07-01"), 2),
        (4, "Solo", 5, iso_date("2020-08-01"), 2),
        (5, "Blank", 3, iso_date("2020-09-01"), 2),
    ],
    "songs": [
        (1, "Dawn", 1, None, iso_date("2019-01-01")),
        (2, "Dusk", 1, None, iso_date("2020-12-31")),
        (3, "Dawn", 2, None, iso_date("2020-06-01")),
        (4, "Mist", 3, None, iso_date("2020-03-03")),
        (5, "Rain", 3, None, iso_date("2021-01-01")),
        (6, "Noon", 1, 1, None),
        (7, "Eve", 1, 1, None),
        (8, "Late", 1, 2, None),
        (9, "Only", 5, 4, None),
    ],
    "song_genres": [
        (1, 2),
        (2, 3),
        (2, 2),
        (3, 3),
        (4, 5),
        (5, 5),
        (6, 5),
        (7, 5),
        (8, 3),
        (9, 2),
    ],
    "ratings": [
        (1, 1, 5, iso_date("2020-01-01")),
        (2, 1, 4, iso_date("2021-12-31")),
        (1, 3, 1, iso_date("2020-07-01")),
        (2, 3, 2, iso_date("2021-07-01")),
        (3, 7, 3, iso_date("2020-05-01")),
        (3, 5, 5, iso_date("2022-01-01")),
    ],
}

# Feed records that produce TABLES when loaded into a new catalog, each with its expected status.
FEED_CASES = {
    "single_feed": [
        (("Dawn", ["Pop"], "Ada", "2019-01-01"), "accepted"),
        (("Dusk", ["Rock", "Pop", "Rock"], "Ada", "2020-12-31"), "accepted"),
        (("Dawn", ["Folk"], "Ada", "2022-05-05"), "duplicate"),
        (("Dawn", ["Rock"], "Bo", "2020-06-01"), "accepted"),
        (("Mist", [], "Cy", "2018-03-03"), "no_genre"),
        (("Mist", ["Jazz"], "Cy", "2020-03-03"), "accepted"),
        (("Rain", ["Jazz"], "Cy", "2021-01-01"), "accepted"),
        (("Void", [], "Dee", "2020-01-01"), "no_genre"),
        (("Dusk", [], "Ada", "2020-01-01"), "no_genre"),
        (("DAWN", ["pop"], "adá", "2020-02-02"), "duplicate"),
    ],
    "album_feed": [
        (
            ("First", "Jazz", "Ada", "2021-04-01", ["Dawn", "Noon", "Noon", "Eve"]),
            "accepted",
        ),
        (("First", "Soul", "Ada", "2022-04-01", ["Late"]), "duplicate"),
        (("Second", "Rock", "Ada", "2023-04-01", ["Eve", "Late"]), "accepted"),
        (("First", "Pop", "Bo", "2021-07-01", ["Dawn"]), "accepted"),
        (("Solo", "Pop", "Eli", "2020-08-01", ["Only"]), "accepted"),
        (("Blank", "Pop", "Cy", "2020-09-01", []), "accepted"),
    ],
    "user_feed": [
        (("u1",), "accepted"),
        (("u2",), "accepted"),
        (("u3",), "accepted"),
        (("u1",), "duplicate"),
        (("U2",), "duplicate"),
    ],
    "rating_feed": [
        (("u1", ("Ada", "Dawn"), "5", "2020-01-01"), "accepted"),
        (("u1", ("Ada", "Dawn"), "3", "2019-06-01"), "duplicate"),
        (("u2", ("Ada", "Dawn"), "6", "2020-02-01"), "out_of_range"),
        (("u2", ("Ada", "Dawn"), "4", "2021-12-31"), "accepted"),
        (("u9", ("Zed", "Gone"), "9", "2020-03-01"), "unknown_user"),
        (("u1", ("Bo", "Dusk"), "4", "2020-04-01"), "unknown_song"),
        (("u1", ("Bo", "Dawn"), " 1 ", "2020-07-01"), "accepted"),
        (("u2", ("Bo", "Dawn"), "2", "2021-07-01"), "accepted"),
        (("u3", ("Ada", "Noon"), "4.5", "2021-05-01"), "not_integer"),
        (("u3", ("Ada", "Eve"), "3", "2020-05-01"), "accepted"),
        (("u3", ("Cy", "Rain"), "5", "2022-01-01"), "accepted"),
        (("u1", ("Ada", "Dawn"), "0", "2021-08-01"), "out_of_range"),
    ],
}

FEED_ROWS = {
    feed: [(seq, *record) for seq, (record, _) in enumerate(records, start=1)]
    for feed, records in FEED_CASES.items()
}


def with_extra_rows(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return a copy of TABLES with the given rows appended."""
    return {name: [*rows, *extra_rows.get(name, ())] for name, rows in TABLES.items()}
