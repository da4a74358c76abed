"""Random tables and feeds, made up for the tests, in which almost everything clashes or is faulty."""

from __future__ import annotations

import random
from datetime import date, timedelta

_BASE_NAMES = [
    "ada",
    "adas",
    "bo",
    "bo ",
    "cy",
    "",
    "eve",
    "лира",
    "a-b",
    "a b",
    "no1",
    "e" * 50,
    "e" * 101,
]
_VALID_DATES = [
    "2023-01-31",
    "2020-02-29",
    "2021-06-01",
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
]
_INVALID_DATES = [
    "2023-02-30",
    "2023-6-5",
    "0000-01-01",
    "2023-01-01 ",
    "2023-01-01\n",
    "",
    None,
]
_VALID_STARS = ["1", "2", "3", "4", "5", " 4\t", "+05"]
_INVALID_STARS = ["0", "6", "-1", "4.0", "x", "", "9" * 30, None]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the seven tables and five feeds. Only ids and `seq` are guaranteed to meet their constraints."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def name(base_names=_BASE_NAMES):
        base_name = rng.choice(base_names)
        accented = [base_name.replace("a", "á", 1), base_name.replace("e", "é", 1)]
        return maybe_null(
            rng.choice([base_name, base_name, base_name.upper(), *accented])
        )

    def feed_name():
        return name([*_BASE_NAMES, "new", "newer", "fresh", "e" * 201])

    def feed_names():
        return maybe_null([feed_name() for _ in range(rng.choice([0, 1, 1, 2, 2, 4]))])

    def table_date():
        return maybe_null(
            date(rng.randint(2018, 2022), rng.choice([1, 2, 12]), 27)
            + timedelta(rng.randint(0, 5))
        )

    def feed_date():
        return rng.choice(_VALID_DATES if rng.random() < 0.85 else _INVALID_DATES)

    def unique_ids(count):
        return rng.sample(range(-2, count + 2), count)

    def foreign_key(count):
        return rng.randint(-2, count + 3)

    def unique_seqs(count):
        return rng.sample(range(2**40, 2**40 + 10 * count), count)

    def make_song(song_id):
        album_id = foreign_key(12) if rng.random() < 0.5 else None
        has_date = (album_id is None) == (rng.random() < 0.9)
        return (
            song_id,
            name(),
            maybe_null(foreign_key(12)),
            album_id,
            table_date() if has_date else None,
        )

    def table_stars():
        return maybe_null(rng.choice([0, 1, 2, 3, 3, 4, 4, 5, 5, 6]))

    def feed_stars():
        return rng.choice(_VALID_STARS if rng.random() < 0.8 else _INVALID_STARS)

    entity_types = [
        "artist",
        "album",
        "album",
        "album",
        "song",
        "song",
        "song",
        "user",
        "genre",
        "USER",
        None,
    ]
    return {
        "artists": [(i, name()) for i in unique_ids(12)],
        "genres": [(i, name()) for i in unique_ids(10)],
        "users": [(i, name()) for i in unique_ids(16)],
        "albums": [
            (
                i,
                name(),
                maybe_null(foreign_key(12)),
                table_date(),
                maybe_null(foreign_key(10)),
            )
            for i in unique_ids(12)
        ],
        "songs": [make_song(i) for i in unique_ids(70)],
        "song_genres": [(foreign_key(70), foreign_key(10)) for _ in range(150)],
        "ratings": [
            (foreign_key(16), foreign_key(70), table_stars(), table_date())
            for _ in range(700)
        ],
        "single_feed": [
            (seq, feed_name(), feed_names(), feed_name(), feed_date())
            for seq in unique_seqs(200)
        ],
        "album_feed": [
            (seq, name(), feed_name(), feed_name(), feed_date(), feed_names())
            for seq in unique_seqs(200)
        ],
        "user_feed": [(seq, feed_name()) for seq in unique_seqs(40)],
        "rating_feed": [
            (seq, feed_name(), maybe_null((name(), name())), feed_stars(), feed_date())
            for seq in unique_seqs(2000)
        ],
        "removal_feed": [
            (seq, rng.choice(entity_types), feed_name(), name())
            for seq in unique_seqs(40)
        ],
    }
