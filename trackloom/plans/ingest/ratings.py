"""Load ratings. A user's first valid rating of a song is kept and never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.dates import parse_date
from trackloom.functions.scores import parse_score, get_score_error
from trackloom.operators.frames import union_all
from trackloom.operators.joins import hint_hash_join
from trackloom.operators.marking import flag_rows
from trackloom.operators.matching import lookup_min_by_key
from trackloom.operators.parallel import run_concurrently
from trackloom.plans.ingest.load import LoadPlan, record_status
from trackloom.plans.views import lookup_song_ids, usernames
from trackloom.schema import RATING_FEED, RATINGS
from trackloom.sources.catalog import Catalog
from trackloom.sources.feeds import conform_to_schema
from trackloom.sources.scratch import materialize

_USER_SONG_KEY = list(RATINGS.primary_key)


def resolve_ratings(catalog: Catalog, batch: DataFrame) -> DataFrame:
    """Add each record's `user_id` and `song_id`, or null where the lookup finds no match."""
    lookup_keys = batch.select("username", "song.*")
    song_key = ["artist", "title"]
    users, songs = run_concurrently(
        lambda: lookup_min_by_key(
            lookup_keys, usernames(catalog), ["username"], "user_id"
        ),
        lambda: lookup_song_ids(catalog, lookup_keys),
    )
    # Join on the `song` struct fields to avoid shuffling a second copy of artist and title.
    join_condition = [F.col("song")[column] == F.col(column) for column in song_key]
    # Join songs first: that join orders records by their longest strings, which then compress well.
    resolved = (
        batch.join(songs, join_condition, "left")
        .drop(*song_key)
        .join(users, "username", "left")
    )
    return resolved.select("username", *batch.drop("username").columns, *_USER_SONG_KEY)


def deduplicate_new_ratings(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidate with the lowest `seq` for each user and song without a `stored` rating.

    Only the batch is aggregated. The stored ratings are filtered by its keys; if the batch is
    small enough to broadcast, this happens during the scan of their two key columns.
    """
    n_candidates = candidates.count()
    first_per_key = candidates.groupBy(*_USER_SONG_KEY).agg(F.min("seq").alias("seq"))
    existing_keys = (
        stored.join(hint_hash_join(first_per_key, n_candidates), _USER_SONG_KEY, "semi")
        .select(*_USER_SONG_KEY)
        .distinct()
    )
    new_keys = first_per_key.join(
        hint_hash_join(existing_keys, n_candidates), _USER_SONG_KEY, "anti"
    )
    return candidates.join(hint_hash_join(new_keys, n_candidates), "seq", "semi")


def plan_ratings(catalog: Catalog, batch: DataFrame) -> LoadPlan:
    """Build the load plan for a batch of ratings. Never creates users, artists or songs.

    The status is the first that applies of `unknown_user`, `unknown_song`, `not_integer`,
    `out_of_range`, `invalid` (the date), `duplicate` and `accepted`. Validation runs before
    deduplication, so a 6 followed by a 4 stores the 4. The outcome has the resolved `user_id` and
    `song_id`, and the `rating` if it was accepted.
    """
    validation_error = F.coalesce(
        F.when(F.isnull("user_id"), "unknown_user").when(
            F.isnull("song_id"), "unknown_song"
        ),
        get_score_error("stars"),
        F.when(parse_date("rating_date").isNull(), "invalid"),
    )
    validated = materialize(
        resolve_ratings(catalog, conform_to_schema(batch, RATING_FEED)).withColumns(
            {"problem": validation_error, "row_id": F.monotonically_increasing_id()}
        )
    )
    candidates = validated.filter("problem IS NULL").drop("problem")
    flagged = flag_rows(
        candidates,
        deduplicate_new_ratings(candidates, catalog.ratings),
        "row_id",
        "is_first",
    )
    flagged = flagged.withColumn(
        "rating", F.when(F.col("is_first"), parse_score("stars"))
    )
    accepted = flagged.filter("is_first").withColumn(
        "rating_date", parse_date("rating_date")
    )
    # Invalid records bypass the join, so selecting them from the outcome needs no shuffle.
    outcome = union_all([validated.filter("problem IS NOT NULL"), flagged]).select(
        *RATING_FEED.columns,
        record_status(F.col("is_first")),
        *_USER_SONG_KEY,
        "rating",
    )
    return LoadPlan(
        RATING_FEED, outcome, {"ratings": accepted.select(*RATINGS.columns)}
    )
