"""Test each built-in query against its reference SQL, or against invariants where the result is not fully specified."""

import re
import sys
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from threading import Lock

import pytest

from review_lakehouse.plans import exploration, exports, models, reports, scores, topics
from review_lakehouse.plans.discovery import all_queries
from tests.awkward import write_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_data_folder,
    rows_of,
    run_sql,
)

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
BRONZE_ROWS_SQL = "SELECT * EXCLUDE (delivery_no) FROM bronze_reviews"

# The sample tables use the default session config; the edge-case tables use a deliberately different one.
SPARK_CONFS = {
    "sample": {},
    "awkward": LARGE_DATA_CONF
    | {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
    },
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward tables")
    write_edge_case_tables(edge_case_dir)
    return {"sample": get_data_folder("sf0.01"), "awkward": str(edge_case_dir)}


@pytest.fixture(params=SPARK_CONFS)
def tables(request, configure, folders):
    configure(SPARK_CONFS[request.param])
    return folders[request.param]


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Start the selected comparisons concurrently in separate sessions, since a small query leaves most cores idle."""
    # Sessions share one catalog, so two runs of a query that registers tables must not overlap.
    query_locks = {name: Lock() for name in SQL_STATEMENTS}

    def compare(kind: str, name: str) -> None:
        session = spark.newSession()
        for setting in SPARK_CONFS[kind].items():
            session.conf.set(*setting)
        with query_locks[name]:
            assert_matches_sql(
                QUERIES[name](session, folders[kind]),
                folders[kind],
                SQL_STATEMENTS[name],
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {(case["kind"], case["name"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def get_single_value(df, column):
    (value,) = {row[0] for row in rows_of(df.select(column))}
    return value


def is_recent(timestamp: datetime) -> bool:
    return abs(datetime.now(timezone.utc) - timestamp) < timedelta(minutes=10)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("kind", SPARK_CONFS)
def test_query_matches_reference_sql(comparisons, kind, name):
    comparisons[kind, name].result()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (exports.bronze_reviews_static_load, exports.TYPED_EXPORT_SQL),
        (topics.bronze_reviews_ingest, topics.PARSED_MESSAGES_SQL),
    ],
    ids=["files", "topic"],
)
def test_bronze_has_typed_columns_and_load_timestamp(spark, tables, query, statement):
    bronze_df = query(spark, tables)
    assert_matches_sql(bronze_df.drop("review_timestamp"), tables, statement)
    assert is_recent(get_single_value(bronze_df, "review_timestamp"))


def test_titles_include_formatted_load_timestamp(spark, tables):
    titles_df = exports.stamped_titles_json(spark, tables)
    assert_matches_sql(
        titles_df.select("product_title"), tables, exports.EXPORTED_TITLES_SQL
    )
    timestamp_text = get_single_value(titles_df, "review_timestamp")
    assert re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d [AP]M", timestamp_text)
    assert is_recent(
        datetime.strptime(timestamp_text, "%d/%m/%Y %I:%M %p").replace(
            tzinfo=timezone.utc
        )
    )


def test_scores_include_bonus_and_run_timestamp(spark, tables):
    scores_df = scores.scores_derived_columns(spark, tables)
    assert_matches_sql(
        scores_df.drop("run_date", "run_time"), tables, scores.BONUS_SCORES_SQL
    )
    ((run_date, run_time),) = set(rows_of(scores_df.select("run_date", "run_time")))
    assert is_recent(run_time) and run_date == run_time.astimezone(timezone.utc).date()


def test_derives_one_complete_customer_per_reviewer(spark, tables):
    customers_df = exports.derive_customers(spark, tables)
    assert_matches_sql(
        customers_df.select("customer_id"), tables, exports.EXPORTED_REVIEWERS_SQL
    )
    assert all(all(row) for row in rows_of(customers_df))


def test_equal_keys_share_a_partition(spark, tables):
    published_df = topics.publish_keyed(spark, tables)
    assert_matches_sql(
        published_df.drop("msg_partition"), tables, topics.KEYED_MESSAGES_SQL
    )
    key_partitions = set(rows_of(published_df.select("msg_key", "msg_partition")))
    assert len(key_partitions) == 2 and all(
        0 <= partition < 6 for _, partition in key_partitions
    )


def test_stream_deduplication_keeps_one_source_record_per_message(spark, tables):
    deduplicated_df = topics.stream_drop_repeated_messages(spark, tables)
    assert_matches_sql(
        deduplicated_df.select("value_text"), tables, topics.DISTINCT_MESSAGES_SQL
    )
    source_records = run_sql(tables, topics.INSPECT_TOPIC_SQL).select(
        deduplicated_df.columns
    )
    assert set(rows_of(deduplicated_df)) <= set(rows_of(source_records))


def test_rate_limited_stream_delivers_every_record_in_order(spark, tables):
    output_df = topics.stream_rate_limit(spark, tables)
    assert_matches_sql(
        output_df.select("msg_partition", "msg_offset"),
        tables,
        topics.RECORD_POSITIONS_SQL,
    )
    rows = rows_of(output_df)
    assert max(Counter(batch for _, _, batch, _ in rows).values()) <= 1_000
    assert all(
        row[2] <= next_row[2]
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )
    batches, timestamps = zip(
        *sorted({(batch, timestamp) for _, _, batch, timestamp in rows})
    )
    assert len(set(batches)) == len(batches) and list(timestamps) == sorted(timestamps)


def test_preview_returns_five_unmodified_reviews(spark, tables):
    preview = Counter(rows_of(exploration.first_rows(spark, tables)))
    assert preview.total() == 5 and preview <= Counter(
        rows_of(run_sql(tables, BRONZE_ROWS_SQL))
    )


def test_sample_returns_up_to_ten_unmodified_reviews_per_rating(spark, tables):
    sample_df = exploration.spot_check_sample(spark, tables)
    assert Counter(rows_of(sample_df)) <= Counter(
        rows_of(run_sql(tables, BRONZE_ROWS_SQL))
    )
    expected_counts_sql = "SELECT star_rating, least(count(*), 10) AS count FROM bronze_reviews GROUP BY 1"
    assert_matches_sql(
        sample_df.groupBy("star_rating").count(), tables, expected_counts_sql
    )


def test_approx_distinct_reviewers_is_within_tolerance(spark, tables):
    estimates = {
        row[:3]: row[3]
        for row in rows_of(reports.approx_distinct_reviewers(spark, tables))
    }
    exact_counts = {
        row[:3]: row[3]
        for row in rows_of(run_sql(tables, reports.EXACT_DISTINCT_REVIEWERS_SQL))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_vote_quantiles_are_within_rank_tolerance(spark, tables):
    votes = defaultdict(list)
    for category, value in rows_of(
        run_sql(tables, "SELECT product_category, helpful_votes FROM bronze_reviews")
    ):
        if value is not None:
            votes[category].append(value)
    estimates = rows_of(exploration.approx_vote_quantiles(spark, tables))
    assert {row[:2] for row in estimates} == {
        (category, percentile) for category in votes for percentile in (50, 90, 99)
    }
    for category, percentile, count, estimate in estimates:
        values, rank_tolerance = votes[category], 0.002 * count + 1
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= count * percentile / 100 + rank_tolerance
        )
        assert (
            sum(value <= estimate for value in values)
            >= count * percentile / 100 - rank_tolerance
        )


def test_approx_frequent_values_finds_all_heavy_hitters_and_no_rare_values(
    spark, tables
):
    frequent_values = rows_of(exploration.approx_frequent_values(spark, tables))
    for column in ("product_id", "customer_id"):
        counts = Counter(
            run_sql(tables, f"SELECT {column} FROM bronze_reviews")[column].to_pylist()
        )
        total = counts.total()
        estimates = {
            value: count for name, value, count in frequent_values if name == column
        }
        assert {value for value, count in counts.items() if count >= 0.005 * total} - {
            None
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert value is not None and counts[value] >= 0.004 * total
            assert abs(estimate - counts[value]) <= 0.001 * total


@pytest.mark.parametrize(
    ("query", "statement", "column", "low", "high"),
    [
        (
            models.predict_rating_from_text,
            models.UNSEEN_RATINGS_SQL,
            "predicted_rating",
            1,
            5,
        ),
        (
            models.predict_review_helpfulness,
            models.RECENT_HELPFUL_SHARES_SQL,
            "predicted_share",
            0,
            1,
        ),
        (models.reviewer_segments, models.REVIEWER_HABITS_SQL, "segment_no", 0, 4),
    ],
    ids=["rating", "helpfulness", "segment"],
)
def test_predictions_cover_expected_rows_and_are_within_range(
    spark, tables, query, statement, column, low, high
):
    result_df = query(spark, tables)
    assert_matches_sql(result_df.drop(column), tables, statement)
    assert all(low <= value <= high for (value,) in rows_of(result_df.select(column)))


def test_recommends_up_to_ten_unreviewed_products_per_customer(spark, tables):
    training_filter = f"purchase_date < DATE '{models.TRAINING_CUTOFF_DATE}' AND customer_id <> '' AND product_id <> ''"
    history = set(
        rows_of(
            run_sql(
                tables,
                f"SELECT customer_id, product_id FROM bronze_reviews WHERE {training_filter}",
            )
        )
    )
    all_products = {product for _, product in history}
    recommendations = rows_of(models.recommend_products(spark, tables))
    assert [row[:2] for row in recommendations] == [
        (customer, i + 1)
        for customer, reviewed_count in sorted(
            Counter(customer for customer, _ in history).items()
        )
        for i in range(min(10, len(all_products) - reviewed_count))
    ]
    unreviewed_pairs = {
        (customer, product)
        for customer, _, product in recommendations
        if product in all_products
    } - history
    assert len(unreviewed_pairs) == len(recommendations)


def test_every_identified_account_in_silver_is_scored_once(spark, tables):
    scored_df = models.suspicious_reviewers(spark, tables)
    assert_matches_sql(
        scored_df.select("customer_id", "review_count"),
        tables,
        models.VERIFIED_REVIEW_COUNTS_SQL,
    )
    assert all(
        0 <= score < 1 for (score,) in rows_of(scored_df.select("suspicion_score"))
    )


def test_theme_weights_cover_all_complaints_in_each_category(spark):
    tables = get_data_folder("sf0.01")
    weights_df = models.complaint_themes(spark, tables)
    assert_matches_sql(
        weights_df.select("product_category", "complaint_count").distinct(),
        tables,
        models.COMPLAINTS_SQL,
    )
    assert all(
        total >= 1 - 1e-9
        for _, total in rows_of(weights_df.groupBy("product_category").sum("weight"))
    )
