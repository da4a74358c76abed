"""Load a delivery after deleting rows or truncating the catalog, without reusing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.operators.frames import count_by, union_all
from trackloom.operators.matching import lookup_min_by_key
from trackloom.operators.parallel import run_concurrently
from trackloom.plans.ingest.delivery import deliver
from trackloom.plans.integrity.maintenance import clear
from trackloom.plans.integrity.removals import apply_requests
from trackloom.plans.views import artist_names
from trackloom.schema import LOAD_FEEDS, RATINGS, REMOVAL_FEED, TABLES
from trackloom.sources.catalog import Catalog
from trackloom.sources.feeds import compute_delivery_name, read_feed
from trackloom.sources.scratch import materialize
from trackloom.sources.store import Batch, CatalogStore

_TABLES_WITH_IDS = [name for name, table in TABLES.items() if table.has_id]


def remove_then_load(store: CatalogStore, feed_dir: str) -> DataFrame:
    """Apply the removal feed, load the other four feeds, and return the new rows of tables with ids.

    The removal batch is recorded with its version, so a restart never reapplies it to the loaded rows.
    """
    delivery_name = compute_delivery_name(
        store.spark, feed_dir, [REMOVAL_FEED, *LOAD_FEEDS]
    )
    source = f"{REMOVAL_FEED.name}-{delivery_name}"
    if not store.has_applied(Batch(source)):
        apply_requests(
            store,
            read_feed(store.spark, feed_dir, REMOVAL_FEED),
            Batch(source, store.version + 1),
        )
    deliver(store, feed_dir, name=delivery_name)

    removal_version = store.last_batch(source)
    after_load = store.catalog()
    before = store.as_of(removal_version - 1).catalog()
    after_removal = store.as_of(removal_version).catalog()
    removed, added = run_concurrently(
        lambda: _get_natural_keys(
            before,
            {
                t: before[t].join(after_removal[t], "id", "anti")
                for t in _TABLES_WITH_IDS
            },
        ),
        lambda: _get_natural_keys(
            after_load,
            {
                t: after_load[t].filter(F.col("id") > after_removal.last_id(t))
                for t in _TABLES_WITH_IDS
            },
        ),
    )
    join_keys = ["table_name", "name", "owner"]
    former_ids = lookup_min_by_key(
        added, removed.withColumnRenamed("id", "former_id"), join_keys, "former_id"
    )
    rating_references = union_all(
        after_load.ratings.filter(
            F.col(column) > after_removal.last_id(table)
        ).selectExpr(f"'{table}' AS table_name", f"{column} AS id")
        for column, table in RATINGS.parents.items()
    )
    return (
        added.join(former_ids, join_keys, "left")
        .join(
            count_by(rating_references, "table_name", "id", name="n"),
            ["table_name", "id"],
            "left",
        )
        .selectExpr(
            "table_name",
            "name",
            "if(table_name IN ('albums', 'songs'), owner, NULL) AS artist",
            "id",
            "former_id",
            "if(table_name IN ('users', 'songs'), zeroifnull(n), NULL) AS n_ratings",
        )
    )


def clear_then_load(store: CatalogStore, feed_dir: str) -> DataFrame:
    """Truncate the catalog and load a delivery. Returns each table's row counts by step and lowest id."""
    before = store.catalog()
    clear(store)
    after_reset = store.catalog()
    deliver(store, feed_dir)
    after_load = store.catalog()
    metrics = union_all(
        [
            before.row_counts("rows_before"),
            after_reset.row_counts("rows_after_reset"),
            after_load.row_counts("rows_after_load"),
            *(
                after_load[name].selectExpr(
                    f"'{name}' AS table_name", "min(id) AS lowest_id"
                )
                for name in _TABLES_WITH_IDS
            ),
        ]
    )
    return metrics.groupBy("table_name").agg(
        *(F.max(column).alias(column) for column in metrics.columns[1:])
    )


def _get_natural_keys(catalog: Catalog, tables: dict[str, DataFrame]) -> DataFrame:
    """Return (table_name, name, owner, id). `owner` is the artist name for albums and songs, else empty."""

    def select_keys(table_name: str, df: DataFrame) -> DataFrame:
        if "artist_id" in df.columns:
            df = df.join(artist_names(catalog), "artist_id")
        else:
            df = df.withColumn("artist", F.lit(""))
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{TABLES[table_name].text} AS name",
            "artist AS owner",
            "id",
        )

    return materialize(union_all(select_keys(*item) for item in tables.items()))
