"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import make_catalog, make_df, collect_rows
from trackloom.operators import joins, marking, matching
from trackloom.plans.ingest import delivery
from trackloom.plans.ingest.ratings import (
    deduplicate_new_ratings,
    plan_ratings,
    resolve_ratings,
)
from trackloom.plans.integrity.removals import RemovalPlan
from trackloom.plans.reports import estimates, jobs, listening
from trackloom.sources.catalog import Catalog


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_ranking_prunes_columns_pushes_down_filters_and_avoids_global_sort(
    spark, data_dir, plan_of
):
    plan = plan_of(jobs.most_rated_songs(spark, data_dir))
    assert (
        "GreaterThanOrEqual(rating_date,2018-01-01), LessThanOrEqual(rating_date,2021-12-31)"
        in plan
    )
    assert "ReadSchema: struct<song_id:bigint,rating_date:date>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.prolific_artists_by_year,
        jobs.most_rated_songs_by_genre,
        jobs.monthly_song_chart,
    ],
)
def test_charts_apply_window_group_limit_before_shuffle(spark, data_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, data_dir)))


@pytest.mark.parametrize(
    "job",
    [
        jobs.most_rated_songs,
        jobs.top_genres,
        jobs.user_profiles,
        jobs.rating_totals_by_genre_year,
    ],
)
def test_reports_do_not_force_broadcast_joins(spark, settings, data_dir, plan_of, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|EvalPython", plan_of(job(spark, data_dir))
    )


def test_stored_ratings_are_semi_joined_before_aggregation(
    spark, settings, data_dir, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    catalog = Catalog.read(spark, data_dir)
    ids_df = spark.range(9)
    incoming_df = ids_df.selectExpr(
        "id AS seq", "id % 3 AS user_id", "id % 2 AS song_id"
    )
    for df in (
        deduplicate_new_ratings(incoming_df, catalog.ratings),
        RemovalPlan(catalog, {"users": ids_df}).removed_rows(),
    ):
        df.explain()
        plan = capsys.readouterr().out
        nearest_above_scan = re.findall(
            r"LeftSemi|Aggregate", plan.partition("FileScan")[0]
        )[-1]
        assert nearest_above_scan == "LeftSemi" and "SortAggregate" not in plan


@pytest.fixture
def low_skew_thresholds(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.mark.usefixtures("low_skew_thresholds")
@pytest.mark.parametrize(
    "report",
    [
        listening.user_profiles,
        listening.rating_totals_by_genre_year,
        estimates.artist_audience,
    ],
)
def test_ratings_to_songs_join_splits_skewed_partition(spark, plan_of, report):
    catalog = Catalog.of(
        spark,
        users=spark.range(100).selectExpr("id", "'someone' AS username"),
        songs=spark.range(5_000).selectExpr("id", "id % 50 AS artist_id"),
        song_genres=spark.range(5_000).selectExpr(
            "id AS song_id", "id % 7 AS genre_id"
        ),
        ratings=spark.range(0, 60_000, 1, 8).selectExpr(
            "id AS user_id",
            "if(id % 2 = 0, 0, id % 5000) AS song_id",
            "3Y AS rating",
            "DATE '2020-01-01' AS rating_date",
        ),
    )
    result_df = report(catalog)
    assert result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.usefixtures("low_skew_thresholds")
def test_skew_join_splits_hot_key_when_joined_with_own_aggregate(spark, plan_of):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key", "hash(id) AS value"
    )
    counts_df = df.groupBy("key").agg(F.count("*"))
    joined_df = joins.skew_join(
        df, counts_df, "key", lookup_rows=joins.BROADCAST_ROWS + 1
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)
    assert "BroadcastHashJoin" in plan_of(
        joins.skew_join(df, counts_df, "key", lookup_rows=2_501)
    )


def test_names_are_presorted_by_lowercase_before_collated_sort(spark, plan_of):
    names_df = spark.range(9).selectExpr("id", "'name ' || id AS name")
    plan = plan_of(matching.min_by_collated_key(names_df, ["name"], "id"))
    operators = re.findall(r"(Window|Sort|Exchange) \(\d+\)", plan)
    assert (
        operators == ["Window", "Sort", "Sort", "Exchange", "Exchange"]
        and "[lower(name" in plan
    )


def test_retryable_ratings_are_selected_without_join(spark, plan_of):
    batch_df = make_df(
        spark,
        "rating_feed",
        [(1, "ada", {"artist": "Bo", "title": "Up"}, "4", "2020-01-01")],
    )
    retryable_df = (
        plan_ratings(make_catalog(spark), batch_df)
        .rejected_rows()
        .filter(delivery._RETRYABLE_CONDITION)
    )
    assert not re.search("Join|Exchange", plan_of(retryable_df))
    assert collect_rows(retryable_df, "seq", "status") == [(1, "unknown_user")]


def test_ratings_are_shuffled_with_single_copy_of_song_title(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = make_df(
        spark,
        "rating_feed",
        [(1, "ada", {"artist": "Bo", "title": "Up"}, "4", "2020-01-01")],
    )
    catalog = make_catalog(
        spark, users=[(1, "ada")], artists=[(2, "Bo")], songs=[(3, "Up", 2, None, None)]
    )
    plan = plan_of(resolve_ratings(catalog, batch_df))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*stars#.*)", plan)
    assert len(shuffle_inputs) == 2 and not any(
        "title#" in columns for columns in shuffle_inputs
    )


def test_names_are_shuffled_without_collated_copy(spark, plan_of):
    names_df = spark.range(9).selectExpr("id", "'name ' || id AS name")
    plan = plan_of(matching.min_by_collated_key(names_df, ["name"], "id"))
    assert re.findall(r"\) Exchange\nInput \[(\d)\]", plan) == ["2", "2"]


def test_rejected_ratings_are_identified_without_shuffle(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = [
        (seq, "ada", {"artist": "Bo", "title": "Up"}, "4", "2020-01-01")
        for seq in (2, 1, 3)
    ]
    catalog = make_catalog(
        spark, users=[(1, "ada")], artists=[(2, "Bo")], songs=[(3, "Up", 2, None, None)]
    )
    load_plan = plan_ratings(catalog, make_df(spark, "rating_feed", records))
    assert ") Exchange" not in plan_of(load_plan.rejected_rows())
    assert sorted(collect_rows(load_plan.rejected_rows(), "seq", "status")) == [
        (2, "duplicate"),
        (3, "duplicate"),
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_flag_rows_gives_same_result_with_broadcast_and_sort_merge_joins(
    spark, monkeypatch, plan_of, limit, join
):
    monkeypatch.setattr(marking, "BROADCAST_BITMAPS", limit)
    ids = [*range(-9, 20), *range(32_760, 32_780), 2**33, 2**33 + 1, 2**40]
    df = make_df(spark, "id bigint", [(row_id,) for row_id in ids])
    flagged_df = marking.flag_rows(
        df, df.union(df).filter("id % 3 = 0"), "id", "is_chosen"
    )
    assert join in plan_of(flagged_df)
    assert sorted(collect_rows(flagged_df)) == [
        (row_id, row_id % 3 == 0) for row_id in ids
    ]


def test_resolve_ratings_joins_songs_before_users(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = make_df(
        spark,
        "rating_feed",
        [(1, "ada", {"artist": "Bo", "title": "Up"}, "4", "2020-01-01")],
    )
    catalog = make_catalog(
        spark, users=[(1, "ada")], artists=[(2, "Bo")], songs=[(3, "Up", 2, None, None)]
    )
    resolved_df = resolve_ratings(catalog, batch_df)
    last_shuffle_input = re.findall(
        r"\) Exchange\nInput (.*stars#.*)", plan_of(resolved_df)
    )[-1]
    assert "song_id#" in last_shuffle_input and "user_id#" not in last_shuffle_input
    assert collect_rows(resolved_df, "user_id", "song_id") == [(1, 3)]


def test_deduplication_and_lookup_avoid_collating_every_name(spark, plan_of):
    names_df = spark.range(9).selectExpr("id", "'name ' || id AS name")
    deduplicated_df = matching.deduplicate_new_keys(
        names_df, ["name"], ["id"], names_df
    )
    for df in (
        deduplicated_df,
        matching.lookup_min_by_key(names_df, names_df, ["name"], "id"),
    ):
        assert "collate(name#" not in plan_of(df) and "name_form#" in plan_of(df)


@pytest.mark.parametrize(
    ("task_rows", "join"), [(100, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_rating_deduplication_uses_sort_merge_join_only_for_large_batches(
    spark, settings, monkeypatch, plan_of, task_rows, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "TASK_ROWS", task_rows)
    incoming_df = spark.range(9).selectExpr(
        "id AS seq", "id % 3 AS user_id", "id % 2 AS song_id"
    )
    deduplicated_df = deduplicate_new_ratings(
        incoming_df, spark.range(2).selectExpr("1L AS user_id", "id AS song_id")
    )
    assert set(re.findall(r"\w+Join", plan_of(deduplicated_df))) == {join}
    assert sorted(collect_rows(deduplicated_df, "seq")) == [0, 2, 3, 5]
