"""DuckDB reference queries for the catalog and feed browse jobs."""

from __future__ import annotations

from trackloom.plans.browse.catalog_jobs import EXAMPLE_REQUESTS
from trackloom.plans.ingest.sql import (
    AFTER_ALBUMS,
    AFTER_RATINGS,
    AFTER_SINGLES,
    AFTER_USERS,
)
from trackloom.plans.reports.sql import TOP_GENRES
from trackloom.plans.sql import (
    IS_INTEGER,
    RELEASED_SONGS,
    SCORE,
    SONG_KEYS,
    alphabetical_key,
    normalize_text,
    parse_strict_date,
)

STORED_SONGS = "SELECT * FROM songs"

SONG_TITLES = "SELECT id AS song_id, title FROM songs"

STORED_SINGLES = (
    "SELECT id, title, artist_id, release_date FROM songs WHERE album_id IS NULL"
)

CREDITED_SONGS = """
SELECT s.id AS song_id, title, name AS artist FROM songs s JOIN artists a ON a.id = artist_id"""

RELEASE_YEARS = (
    f"SELECT song_id, year(released)::INT AS release_year FROM {RELEASED_SONGS}"
)

SONG_GENRE_NAMES = (
    "SELECT song_id, name AS genre FROM song_genres JOIN genres ON id = genre_id"
)

SONGS_IN_LARGEST_GENRE = f"""{SONG_TITLES}
WHERE id IN (SELECT song_id FROM ({SONG_GENRE_NAMES})
             WHERE {normalize_text("genre")} = (SELECT {normalize_text("genre")} FROM ({TOP_GENRES}) WHERE place = 1))"""

LONGEST_ALBUMS = f"""
SELECT album_id, name AS album, count(*) AS n_tracks,
       (row_number() OVER (ORDER BY n_tracks DESC, {alphabetical_key("name")}, album_id))::INT AS place
FROM albums b JOIN songs ON album_id = b.id GROUP BY 1, 2 QUALIFY place <= 100"""

ARTIST_INDEX = f"""
SELECT min(id) AS artist_id, arg_min(name, id) AS artist, count(*) AS n_rows
FROM artists WHERE name IS NOT NULL GROUP BY {normalize_text("name")}"""

ARTISTS_BY_SONGS = f"""
SELECT artist_id, name AS artist, count(*) AS n_songs,
       row_number() OVER (ORDER BY n_songs DESC, {alphabetical_key("name")}, artist_id) AS place
FROM artists a JOIN songs ON artist_id = a.id GROUP BY 1, 2"""

ARTISTS_WITH_SINGLES = """
SELECT id AS artist_id, name AS artist FROM artists
WHERE id IN (SELECT artist_id FROM songs WHERE album_id IS NULL)"""

ARTIST_IDS_IN_BOTH_FORMATS = """
SELECT artist_id FROM songs WHERE artist_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT album_id IS NULL) = 2"""

SINGLES_PER_ARTIST = """
SELECT artist_id, count(*) AS n_singles, name AS artist FROM artists a JOIN songs ON artist_id = a.id
WHERE album_id IS NULL AND year(release_date) BETWEEN 2015 AND 2020 GROUP BY ALL"""

LATEST_SINGLE_DATES = """
SELECT artist_id, max(release_date) AS latest FROM songs
WHERE album_id IS NULL AND artist_id IS NOT NULL AND release_date IS NOT NULL GROUP BY 1"""

DORMANT_ARTISTS = f"{LATEST_SINGLE_DATES} HAVING latest < DATE '2020-01-01'"

RATINGS_IN_YEARS = "SELECT * FROM ratings WHERE year(rating_date) BETWEEN 2018 AND 2021"

RATINGS_PER_SONG = (
    f"SELECT song_id, count(*) AS n_ratings FROM ({RATINGS_IN_YEARS}) GROUP BY 1"
)

RATED_PAIRS = "SELECT DISTINCT user_id, song_id FROM ratings"

NAMED_RATINGS = f"""
SELECT user_id, artist, title, rating, rating_date FROM ratings JOIN ({CREDITED_SONGS}) USING (song_id)"""

SINGLES_WITH_GENRE = (
    "SELECT seq, title, artist, release_date FROM single_feed WHERE len(genres) > 0"
)

PARSED_RELEASE_DATES = f"""
SELECT seq, release_date, {parse_strict_date("release_date")} AS released FROM single_feed"""

SINGLE_ARTIST_IDS = f"""{AFTER_SINGLES}
SELECT seq, artist, id AS artist_id FROM outcome_1 JOIN artists_entries_0 ON key = artist_key
WHERE length(artist) <= 100"""

UNSTORED_SINGLES = f"""
SELECT seq, artist, title FROM single_feed
ANTI JOIN {SONG_KEYS} ON artist_key = {normalize_text("artist")} AND title_key = {normalize_text("title")}"""

NEW_SINGLE_ROWS = f"""{AFTER_SINGLES}
SELECT id, title, artist_id, release_date::DATE AS release_date FROM singles_0"""

LISTED_TRACKS = """
SELECT seq, artist, title AS album, generate_subscripts(tracks, 1)::INT AS track_no,
       unnest(tracks) AS title
FROM album_feed"""

ALBUM_TITLE_CLAIMS = f"""{AFTER_ALBUMS}
SELECT seq, artist, title, status = 'accepted' AS is_new FROM outcome_1 WHERE problem IS NULL"""

USERS_AFTER_SIGN_UPS = f"{AFTER_USERS} SELECT * FROM users_1"

UNPACKED_RATINGS = (
    "SELECT seq, username, song.artist, song.title, stars, rating_date FROM rating_feed"
)

PARSED_SCORES = f"""
SELECT seq, stars, {SCORE} AS rating,
       CASE WHEN NOT {IS_INTEGER} THEN 'not_integer' WHEN rating IS NULL THEN 'out_of_range' END AS problem
FROM rating_feed"""

RATINGS_ON_SCALE = f"""
SELECT seq, username, song.artist, song.title, {SCORE} AS rating FROM rating_feed WHERE rating IS NOT NULL"""

FIRST_RATINGS = f"""
SELECT * FROM ({RATINGS_ON_SCALE}) WHERE username || artist || title IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY {normalize_text("username")}, {normalize_text("artist")}, {normalize_text("title")})"""

RESOLVED_RATINGS = f"{AFTER_RATINGS} SELECT seq, user_id, song_id FROM outcome_1"

RATING_REJECTS = f"""{AFTER_RATINGS}
SELECT username, song.artist, song.title, count(*) AS n_rows FROM outcome_1 JOIN rating_feed USING (seq)
WHERE status <> 'accepted' GROUP BY ALL"""

_REQUESTS = ", ".join(
    f"({request_no}, {list(request)})"
    for request_no, request in enumerate(EXAMPLE_REQUESTS, start=1)
)

LOOKED_UP_RELEASES = f"""
WITH releases AS (
    SELECT r.*, a.name AS artist FROM (
        SELECT if(album_id IS NULL, 'single', 'track') AS kind, id AS row_id, title, artist_id FROM songs
        UNION ALL SELECT 'album', id, name, artist_id FROM albums) r
    JOIN artists a ON a.id = artist_id)
SELECT request_no, coalesce(kind, 'missing') AS kind, row_id, artist, title,
       if(releases.kind <> 'album', (
           SELECT count(*) FROM ratings LEFT JOIN users ON id = user_id
           WHERE song_id = row_id AND (asked[3] IS NULL OR {normalize_text("username")} = {normalize_text("asked[3]")})
       ), NULL) AS n_ratings
FROM (VALUES {_REQUESTS}) AS requests(request_no, asked)
LEFT JOIN releases ON {normalize_text("artist")} = {normalize_text("asked[1]")} AND {normalize_text("title")} = {normalize_text("asked[2]")}"""
