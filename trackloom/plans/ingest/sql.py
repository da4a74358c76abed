"""DuckDB SQL equivalents of the load and inspection jobs.

Each load is a chain of CTEs that transforms the tables `NAME_<i>` into `NAME_<i + 1>`
and exposes the status of each record in `outcome_<i + 1>`.
"""

from __future__ import annotations

from collections.abc import Callable

from trackloom.plans.sql import (
    IS_INTEGER,
    SCORE,
    SONG_KEYS,
    TABLE_NAMES,
    is_valid_text,
    normalize_text,
    parse_strict_date,
)
from trackloom.schema import get_referencing_columns


def _next_stage_ctes(i: int, **new_rows_sql: str) -> str:
    return ", ".join(
        f"{table}_{i + 1} AS MATERIALIZED (FROM {table}_{i}"
        + (f" UNION ALL {new_rows_sql[table]})" if table in new_rows_sql else ")")
        for table in TABLE_NAMES
    )


def _next_id_sql(table: str, i: int, order_by: str) -> str:
    """Build SQL for sequential ids above the highest id in the table or any foreign key to it."""
    id_columns = [(table, "id"), *get_referencing_columns(table)]
    max_ids_sql = ", ".join(
        f"(SELECT max({column}) FROM {table_name}_{i})"
        for table_name, column in id_columns
    )
    return f"coalesce(greatest({max_ids_sql}), 0) + row_number() OVER (ORDER BY {order_by})"


def _name_entries_cte(table: str, i: int, source_sql: str) -> str:
    """Build the `<table>_entries_<i>` CTE, which maps each name to an existing or new row.

    `source_sql` must return (spelling, arrival).
    """
    return f"""{table}_entries_{i} AS MATERIALIZED (
        WITH stored AS (
            SELECT {normalize_text("name")} AS key, min(id) AS id, arg_min(name, id) AS name, false AS is_new
            FROM {table}_{i} GROUP BY 1),
        fresh AS (
            SELECT {normalize_text("spelling")} AS key, arg_min(spelling, arrival) AS name, min(arrival) AS turn
            FROM ({source_sql}) sent(spelling, arrival)
            WHERE {is_valid_text("spelling", 100 if table == "artists" else 50)} GROUP BY 1)
        FROM stored UNION ALL
        SELECT key, {_next_id_sql(table, i, "turn")}, name, true
        FROM fresh ANTI JOIN stored USING (key))"""


def _existing_titles_sql(table: str, column: str, i: int) -> str:
    return f"""(
        SELECT {normalize_text("a.name")} AS artist_key, {normalize_text(f"t.{column}")} AS title_key, min(t.id) AS held_by
        FROM {table}_{i} t JOIN artists_{i} a ON a.id = t.artist_id GROUP BY 1, 2)"""


def _status_sql(key: str, is_stored: str) -> str:
    return f"""CASE WHEN problem IS NOT NULL THEN problem
        WHEN {is_stored} OR row_number() OVER (PARTITION BY {key}, problem ORDER BY seq) > 1
        THEN 'duplicate' ELSE 'accepted' END AS status"""


def _new_entries_sql(i: int) -> dict[str, str]:
    return {
        t: f"SELECT id, name FROM {t}_entries_{i} WHERE is_new"
        for t in ("artists", "genres")
    }


def _load_singles_ctes(i: int) -> str:
    genres_sql = (
        "SELECT unnest(genres), (seq, generate_subscripts(genres, 1)) FROM single_feed"
    )
    table_ctes = _next_stage_ctes(
        i,
        **_new_entries_sql(i),
        songs=f"SELECT id, title, artist_id, NULL, release_date::DATE FROM singles_{i}",
        song_genres=f"SELECT song_id, genre_id FROM links_{i}",
    )
    return f"""
    {_name_entries_cte("artists", i, "SELECT artist, seq FROM single_feed")},
    {_name_entries_cte("genres", i, genres_sql)},
    outcome_{i + 1} AS MATERIALIZED (
        SELECT *, {_status_sql("artist_key, title_key", "held_by IS NOT NULL")}
        FROM (
            SELECT *, {normalize_text("artist")} AS artist_key, {normalize_text("title")} AS title_key,
                CASE WHEN coalesce(len(genres), 0) = 0 THEN 'no_genre'
                     WHEN NOT {is_valid_text("title", 200)} OR NOT {is_valid_text("artist", 100)}
                       OR len(list_filter(genres, lambda g: NOT {is_valid_text("g", 50)})) > 0
                       OR {parse_strict_date("release_date")} IS NULL THEN 'invalid' END AS problem
            FROM single_feed)
        LEFT JOIN {_existing_titles_sql("songs", "title", i)} USING (artist_key, title_key)),
    singles_{i} AS MATERIALIZED (
        SELECT {_next_id_sql("songs", i, "seq")} AS id, a.id AS artist_id, o.*
        FROM outcome_{i + 1} o JOIN artists_entries_{i} a ON key = artist_key
        WHERE status = 'accepted'),
    links_{i} AS (
        SELECT seq, song_id, id AS genre_id, name, is_new, min(place) AS genre_no
        FROM (SELECT seq, id AS song_id, unnest(genres) AS genre,
                     generate_subscripts(genres, 1) AS place FROM singles_{i})
        JOIN genres_entries_{i} ON key = {normalize_text("genre")} GROUP BY ALL),
    {table_ctes}"""


def _load_albums_ctes(i: int) -> str:
    table_ctes = _next_stage_ctes(
        i,
        **_new_entries_sql(i),
        albums=f"SELECT album_id, title, artist_id, release_date::DATE, genre_id FROM new_albums_{i}",
        songs=f"SELECT id, title, artist_id, album_id, NULL FROM new_tracks_{i}",
        song_genres=f"SELECT id, genre_id FROM new_tracks_{i}",
    )
    return f"""
    {_name_entries_cte("artists", i, "SELECT artist, seq FROM album_feed")},
    {_name_entries_cte("genres", i, "SELECT genre, seq FROM album_feed")},
    outcome_{i + 1} AS MATERIALIZED (
        SELECT *, {_status_sql("artist_key, title_key", "held_by IS NOT NULL")}
        FROM (
            SELECT *, {normalize_text("artist")} AS artist_key, {normalize_text("title")} AS title_key,
                CASE WHEN NOT ({is_valid_text("title", 150)} AND {is_valid_text("artist", 100)} AND {is_valid_text("genre", 50)})
                       OR {parse_strict_date("release_date")} IS NULL THEN 'invalid' END AS problem
            FROM album_feed)
        LEFT JOIN {_existing_titles_sql("albums", "name", i)} USING (artist_key, title_key)),
    new_albums_{i} AS MATERIALIZED (
        SELECT {_next_id_sql("albums", i, "seq")} AS album_id, seq, title, release_date,
               a.id AS artist_id, a.name AS artist, g.id AS genre_id, g.name AS genre
        FROM outcome_{i + 1} o JOIN artists_entries_{i} a ON a.key = artist_key
        JOIN genres_entries_{i} g ON g.key = {normalize_text("o.genre")} WHERE status = 'accepted'),
    tracks_{i} AS MATERIALIZED (
        SELECT seq, track_no, title,
            CASE WHEN status <> 'accepted' THEN 'album_rejected'
                 WHEN NOT {is_valid_text("title", 200)} THEN 'invalid'
                 WHEN held_by IS NOT NULL THEN 'already_stored'
                 WHEN row_number() OVER (PARTITION BY t.artist_key, {normalize_text("title")}, status
                                         ORDER BY seq, track_no) > 1 THEN 'repeated'
                 ELSE 'added' END AS outcome
        FROM (SELECT seq, status, artist_key, unnest(tracks) AS title,
                     generate_subscripts(tracks, 1) AS track_no FROM outcome_{i + 1}) t
        LEFT JOIN {_existing_titles_sql("songs", "title", i)} h
          ON h.artist_key = t.artist_key AND title_key = {normalize_text("title")}),
    new_tracks_{i} AS MATERIALIZED (
        SELECT {_next_id_sql("songs", i, "seq, track_no")} AS id, t.title, b.* RENAME (title AS album)
        FROM tracks_{i} t JOIN new_albums_{i} b USING (seq) WHERE outcome = 'added'),
    {table_ctes}"""


def _user_lookup_sql(i: int) -> str:
    return f"(SELECT {normalize_text('username')} AS user_key, min(id) AS user_id FROM users_{i} GROUP BY 1)"


def _users(i: int) -> str:
    accepted_sql = f"FROM outcome_{i + 1} WHERE status = 'accepted'"
    return f"""
    outcome_{i + 1} AS MATERIALIZED (
        SELECT *, {_status_sql("user_key", "user_id IS NOT NULL")}
        FROM (SELECT *, {normalize_text("username")} AS user_key,
                     CASE WHEN NOT {is_valid_text("username", 50)} THEN 'invalid' END AS problem
              FROM user_feed)
        LEFT JOIN {_user_lookup_sql(i)} USING (user_key)),
    {_next_stage_ctes(i, users=f"SELECT {_next_id_sql('users', i, 'seq')}, username {accepted_sql}")}"""


def _load_ratings_ctes(i: int, feed: str = "rating_feed") -> str:
    accepted_sql = f"SELECT user_id, song_id, rating, day FROM outcome_{i + 1} WHERE status = 'accepted'"
    return f"""
    outcome_{i + 1} AS MATERIALIZED (
        WITH resolved AS (
            SELECT seq, user_id, held_by AS song_id, {SCORE} AS score,
                {parse_strict_date("rating_date")} AS day,
                CASE WHEN user_id IS NULL THEN 'unknown_user'
                     WHEN held_by IS NULL THEN 'unknown_song'
                     WHEN NOT {IS_INTEGER} THEN 'not_integer'
                     WHEN score IS NULL THEN 'out_of_range'
                     WHEN day IS NULL THEN 'invalid' END AS problem
            FROM {feed} LEFT JOIN {_user_lookup_sql(i)} ON user_key = {normalize_text("username")}
            LEFT JOIN {_existing_titles_sql("songs", "title", i)}
              ON artist_key = {normalize_text("song.artist")} AND title_key = {normalize_text("song.title")}),
        judged AS (
            SELECT *, {_status_sql("user_id, song_id", "is_stored")} FROM resolved
            LEFT JOIN (SELECT DISTINCT user_id, song_id, true AS is_stored FROM ratings_{i})
            USING (user_id, song_id))
        SELECT *, if(status = 'accepted', score, NULL) AS rating FROM judged),
    {_next_stage_ctes(i, ratings=accepted_sql)}"""


def _retry_ratings_ctes(i: int) -> str:
    retryable_sql = "(FROM outcome_1 WHERE status IN ('unknown_user', 'unknown_song'))"
    return _load_ratings_ctes(
        i, f"(FROM rating_feed SEMI JOIN {retryable_sql} USING (seq))"
    )


def _after_loads_sql(*loads: Callable[[int], str], from_scratch: bool = False) -> str:
    initial_queries = {
        table: f"FROM {table} WHERE {not from_scratch}" for table in TABLE_NAMES
    }
    if from_scratch:
        initial_queries["genres"] = "SELECT 1::BIGINT AS id, 'Unknown' AS name"
    initial_ctes = [
        f"{table}_0 AS ({query})" for table, query in initial_queries.items()
    ]
    return "WITH " + ", ".join(
        [*initial_ctes, *(load(i) for i, load in enumerate(loads))]
    )


AFTER_SINGLES = _after_loads_sql(_load_singles_ctes)
AFTER_ALBUMS = _after_loads_sql(_load_albums_ctes)
AFTER_USERS = _after_loads_sql(_users)
AFTER_RATINGS = _after_loads_sql(_load_ratings_ctes)
AFTER_DELIVERY = _after_loads_sql(
    _load_singles_ctes, _load_albums_ctes, _users, _load_ratings_ctes
)

SINGLE_OUTCOMES = f"""{AFTER_SINGLES}
SELECT seq, title, artist, status, (SELECT count(*) FROM links_0 l WHERE l.seq = o.seq) AS n_links
FROM outcome_1 o"""

ALBUM_OUTCOMES = f"""{AFTER_ALBUMS}
SELECT seq, title, artist, status,
       (SELECT count(*) FROM new_tracks_0 t WHERE t.seq = o.seq) AS n_tracks
FROM outcome_1 o"""

USER_OUTCOMES = f"{AFTER_USERS} SELECT seq, username, status FROM outcome_1"

RATING_OUTCOMES = (
    f"{AFTER_RATINGS} SELECT seq, status, user_id, song_id, rating FROM outcome_1"
)

TABLE_GROWTH = AFTER_DELIVERY + " UNION ALL ".join(
    f""" SELECT '{table}' AS table_name, rows_before, rows_after - rows_before AS rows_added, rows_after
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_before,
                 (SELECT count(*) FROM {table}_4) AS rows_after)"""
    for table in TABLE_NAMES
)

SONGS_FROM_FEEDS = f"""{_after_loads_sql(_load_singles_ctes, _load_albums_ctes, _users, _load_ratings_ctes, from_scratch=True)}
SELECT a.name AS artist, title, b.name AS album, s.release_date,
       (SELECT count(*) FROM song_genres_4 WHERE song_id = s.id) AS n_genres,
       (SELECT count(*) FROM ratings_4 WHERE song_id = s.id) AS n_ratings,
       (SELECT coalesce(sum(rating), 0)::BIGINT FROM ratings_4 WHERE song_id = s.id) AS rating_sum
FROM songs_4 s JOIN artists_4 a ON a.id = s.artist_id LEFT JOIN albums_4 b ON b.id = s.album_id"""

REJECTED_KEYS = f"""{AFTER_DELIVERY}
SELECT feed, username, artist, title, count(*) AS n_rows FROM (
    SELECT 'single_feed' AS feed, NULL AS username, artist, title, status FROM outcome_1
    UNION ALL SELECT 'album_feed', NULL, artist, title, status FROM outcome_2
    UNION ALL SELECT 'user_feed', username, NULL, NULL, status FROM outcome_3
    UNION ALL SELECT 'rating_feed', username, song.artist, song.title, status
              FROM outcome_4 JOIN rating_feed USING (seq))
WHERE status NOT IN ('accepted', 'no_genre') GROUP BY ALL"""

RETRIED_RATINGS = f"""{_after_loads_sql(_load_ratings_ctes, _load_singles_ctes, _load_albums_ctes, _users, _retry_ratings_ctes)}
SELECT seq, a.status AS first_status, b.status AS final_status, b.rating
FROM outcome_1 a JOIN outcome_5 b USING (seq)"""

ADDED_TRACKS = f"""{AFTER_ALBUMS}
SELECT artist, title, album, release_date::DATE AS album_date, genre FROM new_tracks_0"""

NEW_USER_IDS = f"""{AFTER_USERS}
SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id, username
FROM outcome_1 WHERE status = 'accepted'"""

TRACK_OUTCOMES = f"{AFTER_ALBUMS} SELECT seq, track_no::INT AS track_no, title, outcome FROM tracks_0"

SINGLE_GENRE_LINKS = f"""{AFTER_SINGLES}
SELECT seq, genre_no::INT AS genre_no, name AS genre, is_new AS is_new_genre FROM links_0"""

REGISTERED_NAMES = f"""
WITH sent(table_name, spelling, arrival) AS (
    SELECT 'artists', artist, [0, seq, 0] FROM single_feed
    UNION ALL SELECT 'artists', artist, [1, seq, 0] FROM album_feed
    UNION ALL SELECT 'genres', unnest(genres), [0, seq, generate_subscripts(genres, 1)] FROM single_feed
    UNION ALL SELECT 'genres', genre, [1, seq, 0] FROM album_feed),
valid AS (
    SELECT *, {normalize_text("spelling")} AS key FROM sent
    WHERE length(spelling) <= if(table_name = 'artists', 100, 50)),
stored AS (
    SELECT table_name, {normalize_text("name")} AS key, min(id) AS id, arg_min(name, id) AS name, false AS is_new
    FROM (SELECT 'artists' AS table_name, * FROM artists UNION ALL SELECT 'genres', * FROM genres)
    GROUP BY 1, 2),
used(table_name, last_id) AS (
    SELECT 'artists', greatest((SELECT max(id) FROM artists), (SELECT max(artist_id) FROM albums),
                               (SELECT max(artist_id) FROM songs))
    UNION ALL
    SELECT 'genres', greatest((SELECT max(id) FROM genres), (SELECT max(genre_id) FROM albums),
                              (SELECT max(genre_id) FROM song_genres))),
fresh AS (
    SELECT table_name, key,
           coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY min(arrival)),
           arg_min(spelling, arrival), true
    FROM valid JOIN used USING (table_name) ANTI JOIN stored USING (table_name, key)
    GROUP BY table_name, key, last_id)
SELECT DISTINCT table_name, spelling, id, name, is_new
FROM valid JOIN (FROM stored UNION ALL FROM fresh) USING (table_name, key)"""

MALFORMED_VALUES = f"""
WITH names(feed, field, seq, text, max_chars) AS (
    SELECT 'single_feed', 'title', seq, title, 200 FROM single_feed
    UNION ALL SELECT 'single_feed', 'artist', seq, artist, 100 FROM single_feed
    UNION ALL SELECT 'single_feed', 'genre', seq, unnest(genres), 50 FROM single_feed
    UNION ALL SELECT 'album_feed', 'title', seq, title, 150 FROM album_feed
    UNION ALL SELECT 'album_feed', 'artist', seq, artist, 100 FROM album_feed
    UNION ALL SELECT 'album_feed', 'genre', seq, genre, 50 FROM album_feed
    UNION ALL SELECT 'album_feed', 'track', seq, unnest(tracks), 200 FROM album_feed
    UNION ALL SELECT 'user_feed', 'username', seq, username, 50 FROM user_feed
    UNION ALL SELECT 'rating_feed', 'username', seq, username, 50 FROM rating_feed
    UNION ALL SELECT 'rating_feed', 'artist', seq, song.artist, 100 FROM rating_feed
    UNION ALL SELECT 'rating_feed', 'title', seq, song.title, 200 FROM rating_feed),
dates(feed, field, seq, text) AS (
    SELECT 'single_feed', 'release_date', seq, release_date FROM single_feed
    UNION ALL SELECT 'album_feed', 'release_date', seq, release_date FROM album_feed
    UNION ALL SELECT 'rating_feed', 'rating_date', seq, rating_date FROM rating_feed),
findings(feed, field, seq, problem) AS (
    SELECT feed, field, seq,
           CASE WHEN text IS NULL THEN 'missing' WHEN length(text) > max_chars THEN 'too_long' END
    FROM names
    UNION ALL
    SELECT feed, field, seq,
           CASE WHEN text IS NULL THEN 'missing' WHEN {parse_strict_date("text")} IS NULL THEN 'bad_date' END
    FROM dates
    UNION ALL
    SELECT 'rating_feed', 'stars', seq,
           CASE WHEN stars IS NULL THEN 'missing' WHEN NOT {IS_INTEGER} THEN 'not_integer'
                WHEN {SCORE} IS NULL THEN 'out_of_range' END
    FROM rating_feed
    UNION ALL
    SELECT 'single_feed', 'genre', seq, 'no_genre' FROM single_feed WHERE coalesce(len(genres), 0) = 0)
SELECT feed, field, problem, count(*) AS n_values, min(seq) AS first_seq
FROM findings WHERE problem IS NOT NULL GROUP BY ALL"""

ARTIST_SPELLINGS = f"""
SELECT spelling, first(spelling ORDER BY n_uses DESC, spelling) OVER same_name AS usual_spelling,
       n_uses, count(*) OVER same_name AS n_spellings
FROM (SELECT artist AS spelling, count(*) AS n_uses
      FROM (SELECT artist FROM single_feed UNION ALL SELECT artist FROM album_feed
            UNION ALL SELECT song.artist FROM rating_feed)
      WHERE artist IS NOT NULL GROUP BY 1)
WINDOW same_name AS (PARTITION BY {normalize_text("spelling")})
QUALIFY n_spellings > 1"""

CHANGED_SCORES = f"""
SELECT min(seq) AS first_seq, max(seq) AS last_seq, arg_min(username, seq) AS username,
       arg_min(song.artist, seq) AS artist, arg_min(song.title, seq) AS title,
       arg_min(score, seq) AS first_rating, arg_max(score, seq) AS last_rating, count(*) AS n_rows
FROM (SELECT *, {SCORE} AS score FROM rating_feed WHERE {parse_strict_date("rating_date")} IS NOT NULL) f
WHERE score IS NOT NULL AND f.username || song.artist || song.title IS NOT NULL
GROUP BY {normalize_text("f.username")}, {normalize_text("song.artist")}, {normalize_text("song.title")}
HAVING count(DISTINCT score) > 1"""

WANTED_SONGS = f"""
SELECT first_seq, row_number() OVER (ORDER BY n_users DESC, first_seq) AS place, artist, title,
       n_rows, n_users, EXISTS (FROM artists WHERE {normalize_text("name")} = artist_key) AS artist_known
FROM (
    SELECT artist_key, min(seq) AS first_seq, arg_min(song.artist, seq) AS artist,
           arg_min(song.title, seq) AS title, count(*) AS n_rows,
           count(DISTINCT {normalize_text("username")}) AS n_users
    FROM (SELECT *, {normalize_text("song.artist")} AS artist_key, {normalize_text("song.title")} AS title_key
          FROM rating_feed WHERE song.artist || song.title IS NOT NULL)
    ANTI JOIN {SONG_KEYS} USING (artist_key, title_key)
    GROUP BY artist_key, title_key)"""

RESENT_SINGLES = f"""
WITH resent AS (
    SELECT seq, min(id) AS song_id, any_value({parse_strict_date("release_date")}) AS sent_date,
           any_value(list_distinct([{normalize_text("g")} FOR g IN coalesce(genres, [])])) AS sent
    FROM single_feed JOIN {SONG_KEYS}
      ON artist_key = {normalize_text("artist")} AND title_key = {normalize_text("title")} GROUP BY seq),
linked AS (
    SELECT song_id, list_distinct(list({normalize_text("name")})) AS names
    FROM song_genres JOIN genres ON id = genre_id GROUP BY song_id)
SELECT seq, song_id, album_id IS NOT NULL AS is_track, (sent_date - release_date)::INT AS days_apart,
       len([g FOR g IN sent IF NOT list_contains(coalesce(names, []), g)]) AS n_genres_new,
       len([g FOR g IN coalesce(names, []) IF NOT list_contains(sent, g)]) AS n_genres_absent
FROM resent JOIN songs ON id = song_id LEFT JOIN linked USING (song_id)"""

STARTED_CATALOG = f"""
WITH names(table_name, name) AS (
    SELECT 'artists', artist FROM single_feed UNION SELECT 'artists', artist FROM album_feed
    UNION SELECT 'genres', unnest(genres) FROM single_feed UNION SELECT 'genres', genre FROM album_feed
    UNION SELECT 'genres', 'Unknown')
SELECT table_name, count(DISTINCT {normalize_text("name")})
                   FILTER (length(name) <= if(table_name = 'artists', 100, 50)) AS n_rows
FROM unnest({list(TABLE_NAMES)}) tables(table_name) LEFT JOIN names USING (table_name) GROUP BY 1"""
