"""The seven catalog tables as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloom.operators.frames import create_empty_df, union_all
from trackloom.operators.parallel import run_concurrently
from trackloom.schema import TABLES, to_ddl, get_referencing_columns


def table_path(folder: str, name: str) -> str:
    """Return the path of the unversioned table `name` in `folder`: a Parquet file or directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _table_property(name: str) -> property:
    return property(lambda catalog: catalog[name], doc=f"The `{name}` table.")


class Catalog:
    """An immutable catalog snapshot. Each table is opened lazily on first access."""

    artists = _table_property("artists")
    genres = _table_property("genres")
    users = _table_property("users")
    albums = _table_property("albums")
    songs = _table_property("songs")
    song_genres = _table_property("song_genres")
    ratings = _table_property("ratings")

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        get_last_id: Callable[[str], int | None] = lambda table: None,
    ) -> None:
        """Wrap tables that already match their declared schemas.

        Args:
            open_table: Returns the DataFrame for a table name.
            get_last_id: Returns the highest id ever used in a table, or None if it is not recorded.
        """
        self._open_table = cache(open_table)
        self._recorded_last_id = get_last_id

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Catalog:
        """Read the `NAME.parquet` tables in `folder` with their declared schemas."""

        def open_table(name: str) -> DataFrame:
            return spark.read.schema(to_ddl(TABLES[name].columns)).parquet(
                table_path(folder, name)
            )

        return cls(open_table)

    @classmethod
    def from_source(cls, open_table: Callable[[str], DataFrame]) -> Catalog:
        """Build a catalog from any reader, such as `spark.table` or JDBC, casting to the declared types."""

        def open_typed_table(name: str) -> DataFrame:
            casts = (
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in TABLES[name].columns.items()
            )
            return open_table(name).selectExpr(*casts)

        return cls(open_typed_table)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Catalog:
        """Build a catalog from the given DataFrames. Omitted tables are empty."""
        return cls(lambda name: create_empty_df(spark, TABLES[name].columns)).replacing(
            **tables
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **tables: DataFrame) -> Catalog:
        """Return a new catalog with the named tables replaced by the given DataFrames."""
        return Catalog(lambda name: tables[name] if name in tables else self[name])

    def last_id(self, table: str) -> int:
        """Return the id high-water mark of `table`, after which new ids are assigned.

        Ids found only in orphaned foreign keys count as used, so that a new user never inherits
        the ratings of a missing one. A published catalog records the value and skips the scan.
        """
        if (recorded_id := self._recorded_last_id(table)) is not None:
            return recorded_id
        id_columns = [(table, "id"), *get_referencing_columns(table)]
        ids_df = union_all(
            self[name].selectExpr(f"{column} AS id") for name, column in id_columns
        )
        return ids_df.agg(F.max("id")).first()[0] or 0

    def last_ids(self) -> dict[str, int]:
        """Return `last_id` for every table with ids. A commit that deletes rows must record these."""
        names = [name for name, table in TABLES.items() if table.has_id]
        return dict(
            zip(
                names,
                run_concurrently(*(partial(self.last_id, name) for name in names)),
            )
        )

    def without(self, removed_ids: Mapping[str, DataFrame]) -> Catalog:
        """Return a catalog excluding the rows in `removed_ids` and their genre links and ratings."""

        def open_table(name: str) -> DataFrame:
            df, table = self[name], TABLES[name]
            for column, owner in table.owners.items():
                if owner in removed_ids:
                    df = df.join(
                        removed_ids[owner].select(F.col("id").alias(column)),
                        column,
                        "anti",
                    )
            return df.select(*table.columns)

        return Catalog(open_table, self.last_id)

    def row_counts(self, count_col: str) -> DataFrame:
        """Return one row per table, with `table_name` and its row count in `count_col`."""
        return union_all(
            self[name].selectExpr(f"'{name}' AS table_name", f"count(*) AS {count_col}")
            for name in TABLES
        )

    def write(self, folder: str) -> None:
        """Write each table as `NAME.parquet` for any Parquet reader. Fails if a path already exists."""
        for name in TABLES:
            self[name].write.parquet(table_path(folder, name))
