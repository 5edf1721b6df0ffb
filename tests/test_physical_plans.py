"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from review_lakehouse.plans.discovery import all_queries
from tests.support import get_data_folder, get_physical_plan


@pytest.fixture
def plan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name, run=False: get_physical_plan(
        all_queries()[name](spark, get_data_folder("sf0.001")), run
    )


def get_scanned_columns(plan_text: str) -> set[str]:
    return {
        column
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
        for column in re.findall(r"(\w+):", schema)
    }


def test_small_customer_table_is_broadcast_to_avoid_shuffling_reviews(plan):
    plan_text = plan("silver_reviews")
    assert (
        "BroadcastHashJoin" in plan_text
        and "Exchange hashpartitioning" not in plan_text
    )


def test_salted_join_preserves_column_pruning_and_predicate_pushdown(
    plan, as_if_large, configure
):
    configure({"spark.reviewLakehouse.hotKeyRows": "5"})
    plan_text = plan("rating_by_age_band")
    assert (
        "_lane" in plan_text
        and "Broadcast" not in plan_text
        and "EqualNullSafe(verified_purchase,Y)" in plan_text
    )
    expected_columns = {
        "customer_id",
        "verified_purchase",
        "purchase_date",
        "star_rating",
        "gender",
        "date_of_birth",
    }
    assert {
        column for column in get_scanned_columns(plan_text) if "row_index" not in column
    } == expected_columns


@pytest.mark.parametrize("name", ["silver_reviews", "enrich_left", "star_join"])
def test_filter_after_large_join_is_pushed_down_to_scan(
    spark, plan, as_if_large, configure, name
):
    configure({"spark.reviewLakehouse.hotKeyRows": "5"})
    plan_text = get_physical_plan(
        all_queries()[name](spark, get_data_folder("sf0.001")).filter(
            "purchase_date >= DATE '2023-01-01'"
        )
    )
    scans = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "product_id:" in line and "date:" in line
    ]
    assert ("_lane" in plan_text) == (name != "silver_reviews")
    assert scans and all(
        "GreaterThanOrEqual(purchase_date,2023-01-01)" in scan for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["silver_reviews", "top_products_by_state", "topic_rating_by_state"]
)
def test_large_join_scans_each_input_once_without_probing(
    plan, as_if_large, no_probes, name
):
    assert plan(name).count("FileScan") == 2


def test_count_reads_no_columns(plan):
    assert get_scanned_columns(plan("record_count")) == set()


@pytest.mark.parametrize(
    "name", ["top_helpful_reviews", "most_helpful_review", "top_by_string_key"]
)
def test_global_top_n_avoids_full_sort_and_shuffle(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "top_products_by_state",
        "game_leaderboard",
        "validate_bronze_layer",
        "co_reviewed_products",
    ],
)
def test_top_n_per_group_applies_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_top_helpful_reviews_uses_predicate_pushdown(plan):
    assert "GreaterThanOrEqual(helpful_votes" in plan("top_helpful_reviews")


def test_message_parsing_splits_once_without_shuffle(plan):
    plan_text = plan("bronze_reviews_batch")
    assert plan_text.count("split(") == 1 and "Exchange" not in plan_text


def test_grand_total_reuses_group_totals_exchange(plan):
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(gender",
        plan("reviews_by_gender", run=True),
    )


@pytest.mark.parametrize(
    "name",
    [
        "explore_review_file",
        "rating_labels_from_rows",
        "bronze_quality_rules",
        "topic_partition_audit",
    ],
)
def test_plan_has_no_cross_join_or_python_execution(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|ExistingRDD", plan(name))
