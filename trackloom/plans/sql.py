"""Pieces of DuckDB SQL that the `sql` modules of all subjects share.

The library never runs this SQL. It states each job's result a second time, in the plainest way and
for another engine, so that tests can compare the two. Its folding of names agrees with the Unicode
collation on ordinary accented letters but not on special ones such as the German sharp s.
"""

from __future__ import annotations

TABLE_NAMES = (
    "artists",
    "genres",
    "users",
    "albums",
    "songs",
    "song_genres",
    "ratings",
)


def normalize_text(text: str) -> str:
    """`text` without case and accents."""
    return f"lower(strip_accents({text}))"


def alphabetical_key(text: str) -> str:
    """A sort key for `text` that ignores case and accents."""
    return f"{normalize_text(text)} COLLATE en NULLS FIRST"


def is_valid_text(text: str, max_chars: int) -> str:
    """Whether `text` is present and not too long."""
    return f"coalesce(length({text}) <= {max_chars}, false)"


def parse_strict_date(text: str) -> str:
    """The date that `text` spells exactly as yyyy-MM-dd, else null."""
    shape = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {shape} AND {text} >= '0001' THEN try_cast({text} AS DATE) END"


IS_INTEGER = r"coalesce(regexp_full_match(stars, '[\s\v]*[+-]?[0-9]+[\s\v]*'), false)"
_NUMBER = "try_cast(regexp_extract(stars, '[+-]?[0-9]+') AS DOUBLE)"
SCORE = (
    f"CASE WHEN {IS_INTEGER} AND {_NUMBER} BETWEEN 1 AND 5 THEN {_NUMBER}::TINYINT END"
)

SONG_KEYS = f"""(
    SELECT s.id, {normalize_text("a.name")} AS artist_key, {normalize_text("s.title")} AS title_key
    FROM songs s JOIN artists a ON a.id = s.artist_id)"""

ALBUM_KEYS = f"""(
    SELECT b.id, {normalize_text("a.name")} AS artist_key, {normalize_text("b.name")} AS title_key
    FROM albums b JOIN artists a ON a.id = b.artist_id)"""

RELEASED_SONGS = """(
    SELECT s.id AS song_id, s.title, s.artist_id, b.name AS album,
           if(s.album_id IS NULL, 'single', 'track') AS kind,
           if(s.album_id IS NULL, s.release_date, b.release_date) AS released
    FROM songs s LEFT JOIN albums b ON b.id = s.album_id)"""

GENRE_LINKS = """(
    SELECT DISTINCT song_id, genre_id, name AS genre FROM song_genres JOIN genres ON id = genre_id)"""

RATED_PAIRS = "(SELECT DISTINCT user_id, song_id FROM ratings)"
