"""DuckDB reference queries for the audit, repair and removal jobs."""

from __future__ import annotations

from trackloom.plans.sql import ALBUM_KEYS, SONG_KEYS, TABLE_NAMES, normalize_text

_ROW_KEYS = {
    **dict.fromkeys(TABLE_NAMES, "id::VARCHAR"),
    "song_genres": "song_id || ':' || genre_id",
    "ratings": "user_id || ':' || song_id",
}
_TEXT_LIMITS = (
    ("artists", "name", 100),
    ("genres", "name", 50),
    ("users", "username", 50),
    ("albums", "name", 150),
    ("songs", "title", 200),
)
_FOREIGN_KEYS = (
    ("albums", "artist_id", "artists"),
    ("albums", "genre_id", "genres"),
    ("songs", "artist_id", "artists"),
    ("songs", "album_id", "albums"),
    ("song_genres", "song_id", "songs"),
    ("song_genres", "genre_id", "genres"),
    ("ratings", "user_id", "users"),
    ("ratings", "song_id", "songs"),
)
_REQUIRED_COLUMNS = {
    "artists": ("id", "name"),
    "genres": ("id", "name"),
    "users": ("id", "username"),
    "albums": ("id", "name", "artist_id", "release_date", "genre_id"),
    "songs": ("id", "title", "artist_id"),
    "song_genres": ("song_id", "genre_id"),
    "ratings": ("user_id", "song_id", "rating", "rating_date"),
}

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS rule, {_ROW_KEYS[table]} AS row_key
    FROM {table} WHERE {column} IS NULL"""
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)


def _duplicate_keys_sql(table: str, rule: str) -> str:
    columns = rule.split(",")
    row_key = (
        f"min({_ROW_KEYS[table]})"
        if "id" not in _REQUIRED_COLUMNS[table]
        else "min(id)::VARCHAR"
    )
    return f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule, {row_key} AS row_key, count(*) AS n_rows
    FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in columns)}
    GROUP BY {", ".join(c if c.endswith("id") else normalize_text(c) for c in columns)} HAVING n_rows > 1"""


DUPLICATE_KEYS = " UNION ALL ".join(
    [
        *(_duplicate_keys_sql(table, "id") for table, _, _ in _TEXT_LIMITS),
        _duplicate_keys_sql("artists", "name"),
        _duplicate_keys_sql("genres", "name"),
        _duplicate_keys_sql("users", "username"),
        _duplicate_keys_sql("albums", "name,artist_id"),
        _duplicate_keys_sql("songs", "artist_id,title"),
        _duplicate_keys_sql("song_genres", "song_id,genre_id"),
        _duplicate_keys_sql("ratings", "user_id,song_id"),
    ]
)

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS rule, {_ROW_KEYS[table]} AS row_key,
           {column} AS missing_id
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})"""
    for table, column, parent in _FOREIGN_KEYS
)

ALBUM_OR_DATE_VIOLATIONS = """
SELECT id AS song_id, if(album_id IS NULL, 'neither', 'both') AS problem, album_id, release_date
FROM songs WHERE (album_id IS NULL) = (release_date IS NULL)"""

OUT_OF_RANGE_RATINGS = "SELECT * FROM ratings WHERE rating < 1 OR rating > 5"

OVERLONG_NAMES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, id AS row_id, length({column})::INT AS n_chars,
           {limit} AS max_chars
    FROM {table} WHERE length({column}) > {limit}"""
    for table, column, limit in _TEXT_LIMITS
)

_AUDITS = (
    ("audit_not_null", MISSING_VALUES, TABLE_NAMES),
    ("audit_unique", DUPLICATE_KEYS, TABLE_NAMES),
    ("audit_foreign_keys", DANGLING_REFERENCES, TABLE_NAMES[3:]),
    (
        "audit_single_or_track",
        f"SELECT 'songs' AS table_name FROM ({ALBUM_OR_DATE_VIOLATIONS})",
        ["songs"],
    ),
    (
        "audit_rating_range",
        f"SELECT 'ratings' AS table_name FROM ({OUT_OF_RANGE_RATINGS})",
        ["ratings"],
    ),
    ("audit_lengths", OVERLONG_NAMES, TABLE_NAMES[:5]),
)

AUDIT_SCORECARD = " UNION ALL ".join(
    f"""SELECT '{audit}' AS audit, '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_checked,
           count(*) AS n_violations, count(*) = 0 AS passed
    FROM ({violations_sql}) found WHERE found.table_name = '{table}'"""
    for audit, violations_sql, tables in _AUDITS
    for table in tables
)

LOAD_RULE_VIOLATIONS = """
SELECT id AS song_id, 'no_genre' AS rule FROM songs WHERE id NOT IN (SELECT song_id FROM song_genres)
UNION ALL
SELECT s.id, 'album_genre_missing' FROM songs s JOIN albums b ON b.id = s.album_id
WHERE b.genre_id IS NOT NULL
  AND NOT EXISTS (FROM song_genres l WHERE l.song_id = s.id AND l.genre_id = b.genre_id)
UNION ALL
SELECT s.id, 'other_artist' FROM songs s JOIN albums b ON b.id = s.album_id
WHERE s.artist_id <> b.artist_id"""

UNUSED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id AS row_id, {text_column} AS name FROM {table} p WHERE "
    + " AND ".join(
        f"NOT EXISTS (FROM {child} c WHERE c.{column} = p.id)"
        for child, column, parent in _FOREIGN_KEYS
        if parent == table and (child, column) != ("song_genres", "song_id")
    )
    for table, text_column, _ in _TEXT_LIMITS
)


def _import_outcome_cte(
    table: str, unique_key: str, order_by: str, check: str = "true"
) -> str:
    null_condition = " OR ".join(
        f"{column} IS NULL" for column in _REQUIRED_COLUMNS[table]
    )
    length_conditions = [
        f"length({column}) > {limit}"
        for name, column, limit in _TEXT_LIMITS
        if name == table
    ]
    orphan_conditions = [
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT id FROM judged_{parent} WHERE outcome = 'kept')"
        for child, column, parent in _FOREIGN_KEYS
        if child == table
    ]
    return f"""judged_{table} AS MATERIALIZED (
        SELECT *, coalesce(fault, if(row_number() OVER (PARTITION BY fault, {unique_key} ORDER BY {order_by}) = 1,
                                     'kept', 'duplicate')) AS outcome
        FROM (SELECT *, CASE WHEN {null_condition} THEN 'missing_value'
                             WHEN {" OR ".join(length_conditions) or "false"} THEN 'too_long'
                             WHEN NOT ({check}) THEN 'failed_check'
                             WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'orphan' END AS fault
              FROM {table}))"""


IMPORT_OUTCOMES = f"""
WITH {_import_outcome_cte("artists", normalize_text("name"), "id")},
{_import_outcome_cte("genres", normalize_text("name"), "id")},
{_import_outcome_cte("users", normalize_text("username"), "id")},
{_import_outcome_cte("albums", f"artist_id, {normalize_text('name')}", "id")},
{_import_outcome_cte("songs", f"artist_id, {normalize_text('title')}", "id", "(album_id IS NULL) <> (release_date IS NULL)")},
{_import_outcome_cte("song_genres", "song_id, genre_id", "song_id")},
{_import_outcome_cte("ratings", "user_id, song_id", "rating_date, rating", "rating BETWEEN 1 AND 5")}
""" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, outcome, count(*) AS n_rows FROM judged_{table} GROUP BY outcome"
    for table in TABLE_NAMES
)


def _canonical_ids_sql(table: str, text_column: str) -> str:
    canonical_artist_id = "coalesce((SELECT kept_id FROM same_artists WHERE old_id = artist_id), artist_id)"
    owner_expr = canonical_artist_id if table in ("albums", "songs") else "'anyone'"
    return f"""SELECT '{table}' AS table_name, id AS old_id,
           min(id) OVER (PARTITION BY owner, {normalize_text(text_column)}) AS kept_id
    FROM (SELECT *, {owner_expr} AS owner FROM {table}) WHERE {text_column} IS NOT NULL AND owner IS NOT NULL"""


MERGED_IDS = f"""
WITH same_artists AS ({_canonical_ids_sql("artists", "name")})
FROM ({" UNION ALL ".join(_canonical_ids_sql(table, text_column) for table, text_column, _ in _TEXT_LIMITS)}) WHERE old_id <> kept_id"""

MISSING_ALBUM_LINKS = """
SELECT s.id AS song_id, genre_id FROM songs s JOIN albums b ON b.id = album_id
WHERE genre_id IN (SELECT id FROM genres) EXCEPT FROM song_genres"""

CLEARED_TABLES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM {table}"
    for table in TABLE_NAMES
)


def _cascade_sql(*kinds: str) -> str:
    """Build the cascade CTEs: `reached_<table>` with (seq, id) and `gone_<table>` with the deleted rows."""
    return f"""
    WITH requests AS (
        SELECT seq, kind, {normalize_text("name")} AS title_key, {normalize_text("artist")} AS artist_key
        FROM removal_feed WHERE list_contains({list(kinds)}, kind)),
    named AS MATERIALIZED (
        SELECT seq, kind, id FROM requests JOIN artists ON title_key = {normalize_text("name")}
        WHERE kind = 'artist'
        UNION ALL SELECT seq, kind, id FROM requests JOIN users ON title_key = {normalize_text("username")}
        WHERE kind = 'user'
        UNION ALL SELECT seq, kind, id FROM requests JOIN genres ON title_key = {normalize_text("name")}
        WHERE kind = 'genre'
        UNION ALL SELECT seq, kind, id FROM requests JOIN {ALBUM_KEYS} USING (artist_key, title_key)
        WHERE kind = 'album'
        UNION ALL SELECT seq, kind, id FROM requests JOIN {SONG_KEYS} USING (artist_key, title_key)
        WHERE kind = 'song'),
    reached_albums AS (
        SELECT seq, id FROM named WHERE kind = 'album'
        UNION SELECT seq, b.id FROM albums b JOIN named n ON kind = 'artist' AND n.id = artist_id),
    reached_songs AS (
        SELECT seq, id FROM named WHERE kind = 'song'
        UNION SELECT seq, s.id FROM songs s JOIN named n ON kind = 'artist' AND n.id = artist_id
        UNION SELECT seq, s.id FROM songs s JOIN reached_albums b ON b.id = album_id),
    gone_artists AS (SELECT DISTINCT id FROM named WHERE kind = 'artist'),
    gone_users AS (SELECT DISTINCT id FROM named WHERE kind = 'user'),
    gone_albums AS (SELECT DISTINCT id FROM reached_albums),
    gone_songs AS (SELECT DISTINCT id FROM reached_songs),
    gone_genres AS (
        SELECT id FROM named WHERE kind = 'genre'
        EXCEPT SELECT genre_id FROM albums WHERE id NOT IN (FROM gone_albums)),
    gone_song_genres AS (
        FROM song_genres WHERE song_id IN (FROM gone_songs) OR genre_id IN (FROM gone_genres)),
    gone_ratings AS (FROM ratings WHERE song_id IN (FROM gone_songs) OR user_id IN (FROM gone_users))
    """


_REMOVED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS row_key, count(*) AS n_rows FROM gone_{table} GROUP BY 2"
    for table, key in _ROW_KEYS.items()
)

AFTER_CASCADES = _cascade_sql("artist", "album", "song", "user")
REMOVED_WITH_ARTISTS = _cascade_sql("artist") + _REMOVED_ROWS
REMOVED_WITH_ALBUMS = _cascade_sql("album") + _REMOVED_ROWS
REMOVED_WITH_SONGS = _cascade_sql("song") + _REMOVED_ROWS

ERASED_USERS = f"""{_cascade_sql("user")}
SELECT id AS user_id, username, min(seq) AS first_seq,
       (SELECT count(*) FROM ratings r WHERE r.user_id = u.id) AS n_ratings
FROM users u JOIN named USING (id) GROUP BY id, username"""

GENRE_REMOVAL_OUTCOMES = f"""{_cascade_sql("genre")}
SELECT id AS genre_id, name AS genre, if(id IN (FROM gone_genres), 'removed', 'blocked') AS outcome,
       (SELECT count(*) FROM albums b WHERE b.genre_id = g.id) AS n_albums,
       (SELECT count(*) FROM gone_song_genres l WHERE l.genre_id = g.id) AS n_links_removed
FROM genres g WHERE id IN (SELECT id FROM named)"""

REMOVED_ROW_COUNTS = _cascade_sql(
    "artist", "album", "song", "user", "genre"
) + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, *, rows_before - rows_removed AS rows_after
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_before,
                 (SELECT count(*) FROM gone_{table}) AS rows_removed)"""
    for table in TABLE_NAMES
)

REQUEST_IMPACT = f"""{AFTER_CASCADES}
SELECT seq, kind,
       (SELECT count(*) FROM named n WHERE n.seq = q.seq) AS n_matched,
       (SELECT count(*) FROM reached_songs s WHERE s.seq = q.seq) AS n_songs,
       (SELECT count(*) FROM reached_songs s JOIN ratings ON song_id = id WHERE s.seq = q.seq)
       + (SELECT count(*) FROM named n JOIN ratings ON user_id = id
          WHERE n.kind = 'user' AND n.seq = q.seq) AS n_ratings
FROM requests q"""
