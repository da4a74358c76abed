"""Row-by-row reference implementation of the load rules, used to verify the set-based loads."""

from __future__ import annotations

import re
import unicodedata
from datetime import date


def normalize_key(*names: str | None) -> tuple | None:
    """Return a case- and accent-insensitive key for the names, or None if any name is None."""
    if None in names:
        return None
    return tuple(
        re.sub("[̀-ͯ]", "", unicodedata.normalize("NFD", n)).lower() for n in names
    )


def within_length_limits(*name_limit_pairs: tuple[str | None, int]) -> bool:
    return all(
        name is not None and len(name) <= limit for name, limit in name_limit_pairs
    )


def is_date(text: str | None) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except (TypeError, ValueError):
        return False


class ReferenceCatalog:
    """In-memory model of a new catalog that tracks only which unique keys exist."""

    def __init__(self) -> None:
        self.claimed = {("genres", normalize_key("Unknown"))}

    def _claim(self, table: str, *names: str) -> str:
        is_new = (table, normalize_key(*names)) not in self.claimed
        self.claimed.add((table, normalize_key(*names)))
        return "accepted" if is_new else "duplicate"

    def count(self, table: str) -> int:
        return sum(entry[0] == table for entry in self.claimed)

    def _register(self, artist: str | None, genres: list) -> None:
        for table, name, limit in [
            ("artists", artist, 100),
            *(("genres", g, 50) for g in genres),
        ]:
            if within_length_limits((name, limit)):
                self._claim(table, name)

    def single_feed(self, title, genres, artist, release_date) -> str:
        self._register(artist, genres or [])
        if not genres:
            return "no_genre"
        if not (
            within_length_limits(
                (title, 200), (artist, 100), *((g, 50) for g in genres)
            )
            and is_date(release_date)
        ):
            return "invalid"
        return self._claim("songs", artist, title)

    def album_feed(self, title, genre, artist, release_date, tracks) -> str:
        self._register(artist, [genre])
        if not (
            within_length_limits((title, 150), (artist, 100), (genre, 50))
            and is_date(release_date)
        ):
            return "invalid"
        status = self._claim("albums", artist, title)
        for track in tracks or []:
            if status == "accepted" and within_length_limits((track, 200)):
                self._claim("songs", artist, track)
        return status

    def user_feed(self, username) -> str:
        return (
            self._claim("users", username)
            if within_length_limits((username, 50))
            else "invalid"
        )

    def rating_feed(self, username, song, score, rating_date) -> str:
        checks = {
            "unknown_user": lambda: ("users", normalize_key(username)) in self.claimed,
            "unknown_song": lambda: song
            and ("songs", normalize_key(*song)) in self.claimed,
            "not_integer": lambda: re.fullmatch(
                r"\s*[+-]?\d+\s*", score or "", re.ASCII
            ),
            "out_of_range": lambda: 1 <= int(score) <= 5,
            "invalid": lambda: is_date(rating_date),
        }
        error_status = next(
            (status for status, check in checks.items() if not check()), None
        )
        return error_status or self._claim("ratings", username, *song)
