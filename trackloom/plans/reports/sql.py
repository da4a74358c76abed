"""DuckDB reference queries for the report jobs, including exact baselines for the approximate reports."""

from __future__ import annotations

from trackloom.plans.ingest.sql import AFTER_DELIVERY, AFTER_RATINGS
from trackloom.plans.sql import (
    GENRE_LINKS,
    RATED_PAIRS,
    RELEASED_SONGS,
    alphabetical_key,
    normalize_text,
)


def _rank_sql(*sort_keys: str, per: str = "") -> str:
    partition_clause = f"PARTITION BY {per}" if per else ""
    return f"(row_number() OVER ({partition_clause} ORDER BY {', '.join(sort_keys)}))::INT AS place"


def _prolific_artists_sql(years: str, n: int, table_suffix: str = "") -> str:
    return f"""
    SELECT {_rank_sql("count(*) DESC", alphabetical_key("name"), "a.id")}, name AS artist, count(*) AS n_singles
    FROM artists{table_suffix} a JOIN songs{table_suffix} ON artist_id = a.id
    WHERE album_id IS NULL AND year(release_date) BETWEEN {years}
    GROUP BY a.id, name QUALIFY place <= {n}"""


def _last_single_in_year_sql(year: int, table_suffix: str = "") -> str:
    return f"""
    SELECT DISTINCT name AS artist FROM artists{table_suffix} a
    WHERE {year} = (SELECT max(year(release_date)) FROM songs{table_suffix}
                    WHERE artist_id = a.id AND album_id IS NULL)"""


def _top_genres_sql(n: int, table_suffix: str = "") -> str:
    return f"""
    SELECT {_rank_sql("count(*) DESC", alphabetical_key("name"), "id")}, name AS genre, count(*) AS n_songs
    FROM genres{table_suffix} JOIN song_genres{table_suffix} ON genre_id = id GROUP BY id, name QUALIFY place <= {n}"""


def _album_and_single_artists_sql(table_suffix: str = "") -> str:
    return f"""
    SELECT DISTINCT name AS artist FROM artists{table_suffix} WHERE id IN (
        SELECT artist_id FROM songs{table_suffix} GROUP BY 1 HAVING count(album_id) BETWEEN 1 AND count(*) - 1)"""


def _most_rated_songs_sql(years: str, n: int, table_suffix: str = "") -> str:
    return f"""
    SELECT {_rank_sql("n_ratings DESC", alphabetical_key("title"), alphabetical_key("name"), "song_id")},
           title, name AS artist, n_ratings
    FROM (SELECT song_id, count(*) AS n_ratings FROM ratings{table_suffix}
          WHERE year(rating_date) BETWEEN {years} GROUP BY 1)
    JOIN songs{table_suffix} s ON s.id = song_id JOIN artists{table_suffix} a ON a.id = artist_id
    QUALIFY place <= {n}"""


def _most_engaged_users_sql(years: str, n: int, table_suffix: str = "") -> str:
    return f"""
    SELECT {_rank_sql("count(*) DESC", alphabetical_key("username"), "id")}, username, count(*) AS n_rated
    FROM users{table_suffix} JOIN ratings{table_suffix} ON user_id = id WHERE year(rating_date) BETWEEN {years}
    GROUP BY id, username QUALIFY place <= {n}"""


PROLIFIC_ARTISTS = _prolific_artists_sql("2015 AND 2020", 100)
LAST_SINGLE_IN_YEAR = _last_single_in_year_sql(2020)
TOP_GENRES = _top_genres_sql(10)
ALBUM_AND_SINGLE_ARTISTS = _album_and_single_artists_sql()
MOST_RATED_SONGS = _most_rated_songs_sql("2018 AND 2021", 100)
MOST_ENGAGED_USERS = _most_engaged_users_sql("2018 AND 2021", 100)

REPORTS_AFTER_DELIVERY = f"""{AFTER_DELIVERY}
SELECT 'most_rated_songs' AS report, place, title AS name, artist, n_ratings AS total
FROM ({_most_rated_songs_sql("2021 AND 2023", 10, "_4")})
UNION ALL SELECT 'prolific_artists', place, artist, NULL, n_singles
FROM ({_prolific_artists_sql("2021 AND 2023", 10, "_4")})
UNION ALL SELECT 'most_engaged_users', place, username, NULL, n_rated
FROM ({_most_engaged_users_sql("2021 AND 2023", 10, "_4")})
UNION ALL SELECT 'top_genres', place, genre, NULL, n_songs FROM ({_top_genres_sql(10, "_4")})
UNION ALL SELECT 'last_single_in_year', NULL, artist, NULL, NULL FROM ({_last_single_in_year_sql(2023, "_4")})
UNION ALL SELECT 'album_and_single_artists', NULL, artist, NULL, NULL
FROM ({_album_and_single_artists_sql("_4")})"""

REFRESHED_SONG_TOTALS = f"""{AFTER_RATINGS},
before AS (SELECT song_id, year(rating_date)::INT AS rating_year, count(*) AS n FROM ratings GROUP BY ALL),
after AS (SELECT song_id, year(rating_date)::INT AS rating_year, count(*) AS n_ratings
          FROM ratings_1 WHERE rating_date IS NOT NULL GROUP BY ALL)
SELECT song_id, rating_year, n_ratings, n_ratings - coalesce(n, 0) AS n_added,
       CASE WHEN n IS NULL THEN 'inserted' WHEN n_ratings > n THEN 'updated' ELSE 'unchanged' END AS action
FROM after LEFT JOIN before USING (song_id, rating_year)"""

PROLIFIC_ARTISTS_BY_YEAR = f"""
SELECT year(release_date)::INT AS release_year,
       {_rank_sql("count(*) DESC", alphabetical_key("name"), "artist_id", per="release_year")},
       artist_id, name AS artist, count(*) AS n_singles
FROM songs JOIN artists a ON a.id = artist_id WHERE album_id IS NULL AND release_date IS NOT NULL
GROUP BY release_year, artist_id, name QUALIFY place <= 10"""

MOST_RATED_SONGS_BY_GENRE = f"""
SELECT genre_id, {_rank_sql("count(*) DESC", alphabetical_key("title"), "song_id", per="genre_id")},
       genre, song_id, title, count(*) AS n_ratings
FROM ratings JOIN {GENRE_LINKS} USING (song_id) JOIN songs ON id = song_id
WHERE year(rating_date) BETWEEN 2018 AND 2021
GROUP BY genre_id, genre, song_id, title QUALIFY place <= 10"""

MONTHLY_SONG_CHART = f"""
WITH chart AS MATERIALIZED (
    SELECT date_trunc('month', rating_date)::DATE AS chart_month,
           {_rank_sql("count(*) DESC", alphabetical_key("title"), "song_id", per="chart_month")},
           song_id, title, count(*) AS n_ratings
    FROM ratings JOIN songs ON id = song_id WHERE rating_date IS NOT NULL
    GROUP BY chart_month, song_id, title QUALIFY place <= 20)
SELECT *,
    (SELECT e.place FROM chart e
     WHERE e.song_id = c.song_id AND e.chart_month + INTERVAL 1 MONTH = c.chart_month) AS previous_place,
    (SELECT count(*) FROM chart e
     WHERE e.song_id = c.song_id AND e.chart_month <= c.chart_month) AS months_charted
FROM chart c"""

SONG_DIRECTORY = f"""
SELECT song_id, title, kind, name AS artist, album, released,
       coalesce((SELECT list(genre ORDER BY genre_id) FROM {GENRE_LINKS} l
                 WHERE l.song_id = s.song_id AND genre IS NOT NULL), []) AS genres
FROM {RELEASED_SONGS} s LEFT JOIN artists ON id = artist_id"""

ALBUM_RECORDS = """
SELECT row_number() OVER (ORDER BY b.id) AS seq, b.name AS title, g.name AS genre, a.name AS artist,
       strftime(b.release_date, '%Y-%m-%d') AS release_date,
       coalesce((SELECT list(s.title ORDER BY s.id) FROM songs s
                 WHERE album_id = b.id AND s.title IS NOT NULL), []) AS tracks
FROM albums b LEFT JOIN genres g ON g.id = genre_id LEFT JOIN artists a ON a.id = artist_id"""

DISCOGRAPHIES = """
WITH days AS (
    SELECT *, release_date - lag(release_date) OVER (PARTITION BY artist_id ORDER BY release_date) AS gap
    FROM (SELECT artist_id, release_date FROM songs WHERE album_id IS NULL
          UNION SELECT artist_id, release_date FROM albums)
    WHERE release_date IS NOT NULL)
SELECT a.id AS artist_id, a.name AS artist,
       (SELECT count(*) - count(album_id) FROM songs s WHERE s.artist_id = a.id) AS n_singles,
       (SELECT count(*) FROM albums b WHERE b.artist_id = a.id) AS n_albums,
       (SELECT count(album_id) FROM songs s WHERE s.artist_id = a.id) AS n_tracks,
       min(release_date) AS first_release, max(release_date) AS last_release,
       max(gap)::INT AS longest_gap_days
FROM artists a LEFT JOIN days ON days.artist_id = a.id GROUP BY a.id, a.name"""

GENRE_TRENDS = f"""
WITH taken AS MATERIALIZED (
    SELECT year(released)::INT AS release_year, song_id, genre_id, genre
    FROM {RELEASED_SONGS} JOIN {GENRE_LINKS} USING (song_id) WHERE released IS NOT NULL)
SELECT *,
    n_songs / (SELECT count(DISTINCT song_id) FROM taken t WHERE t.release_year = c.release_year) AS share,
    n_songs - (SELECT count(*) FROM taken t
               WHERE t.release_year + 1 = c.release_year AND t.genre_id = c.genre_id) AS growth
FROM (SELECT release_year, genre_id, genre, count(*) AS n_songs FROM taken GROUP BY ALL) c"""

GENRE_PAIRS = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY genre_id) AS size FROM {GENRE_LINKS})
SELECT a.genre_id AS genre_id_a, b.genre_id AS genre_id_b, a.genre AS genre_a, b.genre AS genre_b,
       count(*) AS n_songs, count(*) / (max(a.size + b.size) - count(*)) AS overlap
FROM links a JOIN links b ON a.song_id = b.song_id AND a.genre_id < b.genre_id GROUP BY ALL"""

SIMILAR_ARTIST_NAMES = f"""
WITH letters AS MATERIALIZED (
    SELECT id, name, replace({normalize_text("name")}, 'ς', 'σ') AS text, length({normalize_text("name")}) AS n FROM artists),
halves AS (
    SELECT *, unnest([(0, m, left(text, m // 2)), (1, m, right(text, m - m // 2))]) AS half
    FROM (SELECT *, unnest([n, n - 1]) AS m FROM letters) WHERE m >= 0)
SELECT DISTINCT least(a.id, b.id) AS artist_id_a, greatest(a.id, b.id) AS artist_id_b,
       if(a.id < b.id, a.name, b.name) AS name_a, if(a.id < b.id, b.name, a.name) AS name_b
FROM halves a JOIN halves b USING (half)
WHERE a.text <> b.text AND b.m = b.n AND len([
    i FOR i IN range(a.n)
    IF left(a.text, i) || a.text[i + 2:] = if(a.n = b.n, left(b.text, i) || b.text[i + 2:], b.text)]) > 0"""

RATING_AGE_PROFILE = f"""
SELECT year(released)::INT AS release_year, kind, count(*) AS n_ratings,
       count(*) FILTER (rating_date < released) AS n_early,
       list_sort(list(rating_date - released))[(count(*) + 1) // 2]::INT AS median_days,
       list_sort(list(rating_date - released))[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM ratings JOIN {RELEASED_SONGS} USING (song_id)
WHERE rating_date IS NOT NULL AND released IS NOT NULL GROUP BY 1, 2"""

SONG_RATING_SUMMARY = f"""
SELECT id AS song_id, title, count(rating) AS n_ratings,
       {", ".join(f"count(*) FILTER (rating = {score}) AS n_{score}" for score in range(1, 6))},
       avg(rating) AS mean_rating, median(rating::DOUBLE) AS median_rating
FROM songs LEFT JOIN (FROM ratings WHERE rating BETWEEN 1 AND 5) r ON r.song_id = id GROUP BY id, title"""

BEST_RATED_ALBUMS = f"""
SELECT {_rank_sql("sum(rating) / count(*) DESC", "count(*) DESC", "b.id")}, b.id AS album_id,
       b.name AS album, a.name AS artist, count(*) AS n_ratings,
       count(DISTINCT song_id) AS n_tracks_rated, avg(rating) AS mean_rating
FROM ratings JOIN songs s ON s.id = song_id JOIN albums b ON b.id = s.album_id
LEFT JOIN artists a ON a.id = b.artist_id WHERE rating BETWEEN 1 AND 5
GROUP BY b.id, b.name, a.name HAVING n_ratings >= 20 QUALIFY place <= 100"""

USER_PROFILES = f"""
WITH favorites AS (
    SELECT user_id, genre_id FROM {RATED_PAIRS} JOIN song_genres USING (song_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT song_id) DESC, genre_id) = 1)
SELECT u.id AS user_id, username, count(song_id) AS n_ratings,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating, min(rating_date) AS first_rated,
       max(rating_date) AS last_rated, count(DISTINCT artist_id) AS n_artists, genre_id AS top_genre_id
FROM users u LEFT JOIN ratings r ON r.user_id = u.id LEFT JOIN songs s ON s.id = song_id
LEFT JOIN favorites f ON f.user_id = u.id GROUP BY ALL"""

RATING_TOTALS_BY_GENRE_YEAR = """
WITH plain AS (SELECT *, year(rating_date)::INT AS y FROM ratings
               WHERE rating BETWEEN 1 AND 5 AND rating_date IS NOT NULL),
linked AS (FROM plain JOIN (SELECT DISTINCT * FROM song_genres) USING (song_id))
SELECT grain, genre_id, rating_year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM (SELECT 'genre_year' AS grain, genre_id, y AS rating_year, user_id, rating FROM linked
      UNION ALL SELECT 'genre', genre_id, NULL, user_id, rating FROM linked
      UNION ALL SELECT 'year', NULL, y, user_id, rating FROM plain
      UNION ALL SELECT 'all', NULL, NULL, user_id, rating FROM plain)
GROUP BY ALL"""

USER_RETENTION = """
WITH active AS (SELECT user_id, date_trunc('month', rating_date)::DATE AS month FROM ratings
                WHERE rating_date IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS size
            FROM active GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later,
       count(DISTINCT user_id) AS n_users, n_users / max(size) AS share
FROM active JOIN cohorts USING (user_id) GROUP BY 1, 2"""

RATING_STREAKS = """
WITH days AS (SELECT DISTINCT user_id, rating_date AS day FROM ratings WHERE rating_date IS NOT NULL),
starts AS (SELECT user_id, day AS streak_start FROM days EXCEPT SELECT user_id, day + 1 FROM days)
SELECT r.user_id, count(*) OVER (PARTITION BY r.user_id) AS n_streaks, streak_start,
       count(DISTINCT rating_date) AS streak_days, count(*) AS streak_ratings
FROM (FROM ratings WHERE rating_date IS NOT NULL) r
ASOF JOIN starts s ON s.user_id = r.user_id AND rating_date >= streak_start
GROUP BY r.user_id, streak_start
QUALIFY row_number() OVER (PARTITION BY r.user_id ORDER BY streak_days DESC, streak_start) = 1"""

EXACT_ARTIST_AUDIENCE = """
SELECT artist_id, year(rating_date)::INT AS rating_year, count(DISTINCT user_id) AS n_listeners
FROM ratings JOIN songs ON id = song_id WHERE rating_date IS NOT NULL AND artist_id IS NOT NULL
GROUP BY GROUPING SETS ((artist_id, rating_year), (artist_id))"""

EXACT_GENRE_OVERLAP = f"""
WITH listeners AS (SELECT DISTINCT genre_id, user_id FROM ratings JOIN {GENRE_LINKS} USING (song_id)),
sizes AS (SELECT genre_id, count(*) AS n FROM listeners GROUP BY 1),
shared AS (SELECT a.genre_id AS id_a, b.genre_id AS id_b, count(*) AS n_shared
           FROM listeners a JOIN listeners b USING (user_id) GROUP BY ALL)
SELECT a.genre_id AS genre_id_a, b.genre_id AS genre_id_b,
       a.n + b.n - coalesce(n_shared, 0) AS n_either, coalesce(n_shared, 0) AS n_both
FROM sizes a JOIN sizes b ON a.genre_id < b.genre_id
LEFT JOIN shared ON id_a = a.genre_id AND id_b = b.genre_id"""
