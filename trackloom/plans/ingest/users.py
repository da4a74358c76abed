"""Load user sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.functions.names import is_valid_name
from trackloom.operators.matching import deduplicate_new_keys, prefilter_by_keys
from trackloom.operators.numbering import NumberedRows, number_rows
from trackloom.plans.ingest.load import LoadPlan, record_status
from trackloom.schema import USER_FEED, USERS
from trackloom.sources.catalog import Catalog
from trackloom.sources.feeds import conform_to_schema


def assign_new_user_ids(catalog: Catalog, batch: DataFrame) -> NumberedRows:
    """Return (seq, username, id) for the first sign-up per new username, with ids in `seq` order."""
    valid_signups = batch.select("seq", "username").filter(
        is_valid_name("username", USERS.max_chars)
    )
    existing_users = prefilter_by_keys(catalog.users, valid_signups, ["username"])
    new_users = deduplicate_new_keys(
        valid_signups, ["username"], ["seq"], existing_users
    )
    return number_rows(new_users, ["seq"], "id", catalog.last_id("users"))


def plan_users(catalog: Catalog, batch: DataFrame) -> LoadPlan:
    """Build the load plan for a batch of sign-ups, accepting only the first per new username."""
    batch = conform_to_schema(batch, USER_FEED)
    new_users = assign_new_user_ids(catalog, batch)
    outcome = (
        batch.withColumn(
            "problem", F.when(~is_valid_name("username", USERS.max_chars), "invalid")
        )
        .join(new_users.rows.select("seq", "id"), "seq", "left")
        .select(*USER_FEED.columns, record_status(F.isnotnull("id")))
    )
    new_rows = {"users": new_users.rows.select(*USERS.columns)}
    return LoadPlan(USER_FEED, outcome, new_rows, {"users": new_users.last})
