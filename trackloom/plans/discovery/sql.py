"""DuckDB reference queries for the discovery jobs that have an exact expected result."""

from __future__ import annotations

from trackloom.plans.sql import RATED_PAIRS


def _overlaps_sql(item_col: str, member_col: str, relation: str) -> str:
    return f"""(
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY item) AS size
                   FROM (SELECT DISTINCT {item_col} AS item, {member_col} AS member FROM {relation}))
    SELECT a.item, b.item AS other, count(*) AS n_shared, max(a.size + b.size) - count(*) AS n_either
    FROM sized a JOIN sized b ON a.member = b.member AND a.item <> b.item
    GROUP BY 1, 2 HAVING n_shared >= 3)"""


_ARTIST_OVERLAPS = _overlaps_sql(
    "artist_id",
    "user_id",
    "ratings JOIN songs s ON s.id = song_id JOIN artists a ON a.id = artist_id",
)
_ACTIVE_PAIRS = (
    f"(FROM {RATED_PAIRS} QUALIFY count(*) OVER (PARTITION BY user_id) >= 10)"
)

CO_RATED_SONGS = f"""
SELECT item AS song_id,
       (row_number() OVER (PARTITION BY item
                           ORDER BY n_shared / n_either DESC, n_shared DESC, other))::INT AS place,
       other AS other_song_id, n_shared, n_shared / n_either AS similarity
FROM {_overlaps_sql("song_id", "user_id", "ratings")} QUALIFY place <= 5"""

LOOKALIKE_USERS = f"""
SELECT item AS user_id_a, other AS user_id_b, n_shared, n_shared / n_either AS similarity
FROM {_overlaps_sql("user_id", "song_id", _ACTIVE_PAIRS)}
WHERE item < other AND 10 * n_shared >= 7 * n_either"""

DENSE_CORE = f"""
WITH RECURSIVE peeled(step, user_id, song_id, stays) AS (
    SELECT 0, user_id, song_id, true FROM {RATED_PAIRS}
    UNION ALL
    SELECT step + 1, user_id, song_id,
           count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY song_id) >= 5
    FROM (FROM peeled QUALIFY step = 0 OR NOT bool_and(stays) OVER ()) WHERE stays),
core AS (FROM peeled WHERE stays AND step = (SELECT max(step) FROM peeled))
SELECT 'user' AS kind, user_id AS member_id, count(*) AS degree FROM core GROUP BY 2
UNION ALL SELECT 'song', song_id, count(*) FROM core GROUP BY 2"""

ARTIST_SCENES = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_ARTIST_OVERLAPS} WHERE 100 * n_shared >= 8 * n_either),
reached(artist_id, origin) AS (
    SELECT id, id FROM artists
    UNION SELECT other, origin FROM reached JOIN links ON item = artist_id WHERE origin < other)
SELECT artist_id, min(origin) AS scene_id, count(*) OVER (PARTITION BY min(origin)) AS scene_size
FROM reached GROUP BY 1"""

ARTIST_CENTRALITY = (
    f"""
WITH links AS MATERIALIZED (
    SELECT item, other, n_shared / sum(n_shared) OVER (PARTITION BY item) AS share
    FROM {_ARTIST_OVERLAPS}),
step_0 AS MATERIALIZED (
    SELECT item, count(*) AS n_links, 1 / count(*) OVER () AS score FROM links GROUP BY 1)"""
    + "".join(f""",
step_{step + 1} AS MATERIALIZED (
    SELECT other AS item, count(*) AS n_links,
           0.15 / (SELECT count(*) FROM step_0) + 0.85 * sum(score * share) AS score
    FROM links JOIN step_{step} USING (item) GROUP BY other)""" for step in range(20))
    + " SELECT item AS artist_id, n_links, score FROM step_20"
)

ADJUSTED_SONG_SCORES = (
    """
WITH scored AS MATERIALIZED (SELECT *, avg(rating) OVER () AS m FROM ratings WHERE rating BETWEEN 1 AND 5),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM scored)"""
    + "".join(
        f""",
songs_{step + 1} AS MATERIALIZED (
    SELECT song_id, sum(rating - m - u.shift) / (count(*) + 5) AS shift
    FROM scored JOIN users_{step} u USING (user_id) GROUP BY 1),
users_{step + 1} AS MATERIALIZED (
    SELECT user_id, sum(rating - m - s.shift) / (count(*) + 5) AS shift
    FROM scored JOIN songs_{step + 1} s USING (song_id) GROUP BY 1)"""
        for step in range(10)
    )
    + """
SELECT song_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(m + shift) AS adjusted_rating
FROM scored JOIN songs_10 USING (song_id) GROUP BY 1"""
)
