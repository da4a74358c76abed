"""DuckDB SQL for the expected results of the streaming jobs, equivalent to processing a single batch."""

from __future__ import annotations

from trackloom.plans.ingest.sql import (
    AFTER_ALBUMS,
    AFTER_RATINGS,
    AFTER_SINGLES,
    AFTER_USERS,
)
from trackloom.plans.integrity.sql import AFTER_CASCADES
from trackloom.plans.sql import (
    SCORE,
    alphabetical_key,
    normalize_text,
    parse_strict_date,
)

ADDED_SINGLES = f"""{AFTER_SINGLES}
SELECT name AS artist, title, release_date::DATE AS release_date,
       (SELECT count(*) FROM links_0 WHERE song_id = s.id) AS n_genres
FROM singles_0 s JOIN artists_1 a ON a.id = artist_id"""

ADDED_ALBUMS = f"""{AFTER_ALBUMS}
SELECT artist, title AS album, genre, release_date::DATE AS release_date,
       (SELECT count(*) FROM new_tracks_0 t WHERE t.seq = b.seq) AS n_tracks
FROM new_albums_0 b"""

ADDED_USERS = f"""{AFTER_USERS}
SELECT username,
       coalesce(greatest((SELECT max(id) FROM users), (SELECT max(user_id) FROM ratings)), 0)
       + row_number() OVER (ORDER BY seq) AS id
FROM outcome_1 WHERE status = 'accepted'"""

ADDED_RATINGS = f"""{AFTER_RATINGS}
SELECT user_id, song_id, rating, day AS rating_date FROM outcome_1 WHERE status = 'accepted'"""

SURVIVING_SONGS = f"""{AFTER_CASCADES}
SELECT id AS song_id, (SELECT count(*) FROM song_genres l WHERE l.song_id = s.id) AS n_links,
       (SELECT count(*) FROM ratings r
        WHERE r.song_id = s.id AND user_id NOT IN (FROM gone_users)) AS n_ratings
FROM songs s WHERE id NOT IN (FROM gone_songs)"""

YEARLY_CHART = f"""
SELECT year(rating_date)::INT AS rating_year,
       (row_number() OVER (PARTITION BY rating_year ORDER BY count(*) DESC,
                           {alphabetical_key("title")}, {alphabetical_key("name")}, song_id))::INT AS place,
       song_id, title, name AS artist, count(*) AS n_ratings
FROM ratings JOIN songs s ON s.id = song_id JOIN artists a ON a.id = artist_id
WHERE rating_date IS NOT NULL GROUP BY rating_year, song_id, title, name QUALIFY place <= 10"""

LATEST_SINGLES = """
SELECT artist_id, count(*) OVER (PARTITION BY artist_id) AS n_singles, id AS song_id, title, release_date
FROM songs WHERE album_id IS NULL AND artist_id IS NOT NULL AND release_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY release_date DESC, id DESC) = 1"""

DAILY_SUBMISSIONS = f"""
SELECT {parse_strict_date("rating_date")} AS rating_day, count(*) AS n_rows,
       count(*) - count(user_key) AS n_unknown_user, count(*) - count({SCORE}) AS n_bad_stars,
       avg({SCORE}) AS mean_stars
FROM rating_feed LEFT JOIN (SELECT DISTINCT {normalize_text("username")} AS user_key FROM users)
  ON user_key = {normalize_text("username")}
GROUP BY 1"""
