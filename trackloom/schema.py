"""Schemas and constraints for the seven catalog tables and the input feeds.

Loads, audits, imports and removals are all driven by these definitions, so each length limit and
foreign key is declared in one place only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

MIN_SCORE = 1
MAX_SCORE = 5
SEED_GENRE = "Unknown"


@dataclass(frozen=True)
class Table:
    """Schema and constraints of a catalog table.

    Attributes:
        columns: Column names and Spark types, in order.
        primary_key: The columns that identify a row.
        text: The column that holds the row's name or title, if it has one.
        max_chars: Maximum length of `text`, in code points.
        unique: The natural key. Its text column follows the name comparison rules.
        parents: Maps each foreign key column to the table whose `id` it references.
        optional: The nullable columns.
        check: A SQL check constraint, violated when it evaluates to false.
    """

    name: str
    columns: dict[str, str]
    primary_key: tuple[str, ...] = ("id",)
    text: str | None = None
    max_chars: int | None = None
    unique: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    check: str | None = None

    @property
    def has_id(self) -> bool:
        return "id" in self.columns

    @property
    def owners(self) -> dict[str, str]:
        """The id columns that deletes match on, each mapped to the table that the id belongs to."""
        return {"id": self.name} if self.has_id else self.parents

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


@dataclass(frozen=True)
class Feed:
    """An input feed that references entities by name, not id. `seq` is unique and gives arrival order.

    Attributes:
        columns: Column names and Spark types, in order.
        reject_key: The fields that identify a rejected record when it is reported to its producer.
    """

    name: str
    columns: dict[str, str]
    reject_key: tuple[str, ...] = ()


ARTISTS = Table(
    "artists",
    {"id": "bigint", "name": "string"},
    text="name",
    max_chars=100,
    unique=("name",),
)
GENRES = Table(
    "genres",
    {"id": "bigint", "name": "string"},
    text="name",
    max_chars=50,
    unique=("name",),
)
USERS = Table(
    "users",
    {"id": "bigint", "username": "string"},
    text="username",
    max_chars=50,
    unique=("username",),
)
ALBUMS = Table(
    "albums",
    {
        "id": "bigint",
        "name": "string",
        "artist_id": "bigint",
        "release_date": "date",
        "genre_id": "bigint",
    },
    text="name",
    max_chars=150,
    unique=("name", "artist_id"),
    parents={"artist_id": "artists", "genre_id": "genres"},
)
SONGS = Table(
    "songs",
    {
        "id": "bigint",
        "title": "string",
        "artist_id": "bigint",
        "album_id": "bigint",
        "release_date": "date",
    },
    text="title",
    max_chars=200,
    unique=("artist_id", "title"),
    parents={"artist_id": "artists", "album_id": "albums"},
    optional=("album_id", "release_date"),
    check="(album_id IS NULL) != (release_date IS NULL)",
)
SONG_GENRES = Table(
    "song_genres",
    {"song_id": "bigint", "genre_id": "bigint"},
    primary_key=("song_id", "genre_id"),
    parents={"song_id": "songs", "genre_id": "genres"},
)
RATINGS = Table(
    "ratings",
    {
        "user_id": "bigint",
        "song_id": "bigint",
        "rating": "tinyint",
        "rating_date": "date",
    },
    primary_key=("user_id", "song_id"),
    parents={"user_id": "users", "song_id": "songs"},
    check=f"rating BETWEEN {MIN_SCORE} AND {MAX_SCORE}",
)

# Parents first: a table references only tables in earlier levels.
DEPENDENCY_LEVELS = (
    (ARTISTS, GENRES, USERS),
    (ALBUMS,),
    (SONGS,),
    (SONG_GENRES, RATINGS),
)
TABLES = {table.name: table for level in DEPENDENCY_LEVELS for table in level}

SINGLE_FEED = Feed(
    "single_feed",
    {
        "seq": "bigint",
        "title": "string",
        "genres": "array<string>",
        "artist": "string",
        "release_date": "string",
    },
    reject_key=("title", "artist"),
)
ALBUM_FEED = Feed(
    "album_feed",
    {
        "seq": "bigint",
        "title": "string",
        "genre": "string",
        "artist": "string",
        "release_date": "string",
        "tracks": "array<string>",
    },
    reject_key=("title", "artist"),
)
USER_FEED = Feed(
    "user_feed",
    {"seq": "bigint", "username": "string"},
    reject_key=("username",),
)
RATING_FEED = Feed(
    "rating_feed",
    {
        "seq": "bigint",
        "username": "string",
        "song": "struct<artist:string,title:string>",
        "stars": "string",
        "rating_date": "string",
    },
    reject_key=("username", "song.artist", "song.title"),
)
# An optional later delivery of ratings, stored alongside the first.
NEXT_RATING_FEED = Feed("next_rating_feed", RATING_FEED.columns, RATING_FEED.reject_key)
REMOVAL_FEED = Feed(
    "removal_feed",
    {"seq": "bigint", "kind": "string", "name": "string", "artist": "string"},
)

# The order in which the feeds of one delivery are loaded.
LOAD_FEEDS = (SINGLE_FEED, ALBUM_FEED, USER_FEED, RATING_FEED)
FEEDS = {feed.name: feed for feed in (*LOAD_FEEDS, REMOVAL_FEED, NEXT_RATING_FEED)}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def get_referencing_columns(parent: str) -> list[tuple[str, str]]:
    """Return the (table, column) pairs of the foreign keys that reference `parent`."""
    return [
        (table.name, column)
        for table in TABLES.values()
        for column, referenced_table in table.parents.items()
        if referenced_table == parent
    ]
