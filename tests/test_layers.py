from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from review_lakehouse.analytics import explore, reports, scores
from review_lakehouse.jobs import outbound, personas, refresh, upkeep
from review_lakehouse.jobs.batch import run_batch
from review_lakehouse.layers import bronze, gold, star
from review_lakehouse.layers.silver import (
    bucket_customers,
    build_silver,
    enrich_reviews,
    read_customers,
    silver_reviews,
)
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import (
    BRONZE_REVIEW,
    CUSTOMER,
    GOLD_FACT,
    REVIEW,
    SILVER_REVIEW,
    TOPIC_RECORD,
)
from review_lakehouse.sources.catalog import declare_layers
from review_lakehouse.sources.tables import RowCountError, read_table
from review_lakehouse.streaming.refine import start_silver
from tests.support import (
    append,
    assert_same_rows,
    at,
    customer,
    get_data_file_mtimes,
    get_data_folder,
    create_df,
    line,
    get_physical_plan,
    record,
    review,
    rows_of,
    write_export,
)


def make_customer_line(**overrides) -> str:
    return "\t".join(customer(**overrides).values())


@pytest.mark.parametrize(
    ("message", "changes", "reason"),
    [
        (line(), {}, None),
        (
            line(star_rating=" 4.7 ", vine="") + "\n",
            {"star_rating": 4, "vine": ""},
            None,
        ),
        (
            line(total_votes="", purchase_date=""),
            {"total_votes": None, "purchase_date": None},
            None,
        ),
        (None, dict.fromkeys(REVIEW.names), "null_value"),
        ("US\tc1\tr1", dict.fromkeys(REVIEW.names[3:]), "field_count"),
        (line() + "\textra", {}, "field_count"),
        (
            line(review_body="cut\there"),
            {"review_body": "cut", "purchase_date": None},
            "field_count",
        ),
        (
            line(star_rating="x", purchase_date="y"),
            {"star_rating": None, "purchase_date": None},
            "bad_integer",
        ),
        (line(purchase_date="2013-02-30"), {"purchase_date": None}, "bad_date"),
    ],
)
def test_parses_message_and_reports_error_reason(spark, message, changes, reason):
    records = create_df(spark, TOPIC_RECORD, [record(0, message)])
    assert_same_rows(
        bronze.parse_messages(records, clock=at(0)),
        create_df(spark, BRONZE_REVIEW, [review(**changes)]),
    )
    assert bronze.diagnose_messages(records).first().reason == reason


def test_silver_keeps_verified_reviews_once_per_matching_customer_row(spark):
    reviews = [
        review(review_id=str(flag), verified_purchase=flag)
        for flag in ("Y", "y", "Y ", "N", None)
    ]
    reviews += [
        review(review_id=str(key), customer_id=key)
        for key in ("twice", "unknown", None)
    ]
    reviews = create_df(spark, BRONZE_REVIEW, reviews)
    customers = create_df(
        spark,
        CUSTOMER,
        [customer(customer_id=key) for key in ("c1", "twice", "twice", None)],
    )
    silver = silver_reviews(reviews, customers)
    assert silver.schema == SILVER_REVIEW
    assert rows_of(silver.select("review_id")) == [("Y",), ("twice",), ("twice",)]
    assert Counter(
        rows_of(enrich_reviews(reviews, customers, "left").select("state"))
    ) == {("OH",): 7, (None,): 2}


def test_run_batch_is_idempotent(spark, path):
    review_export = write_export(
        path("reviews"),
        REVIEW,
        [line(), line(star_rating=2), line(verified_purchase="N")],
    )
    customer_export = write_export(path("customers"), CUSTOMER, [make_customer_line()])
    for _ in range(2):
        dashboard = run_batch(
            spark, review_export, customer_export, path("lake"), clock=at(9)
        )
        assert rows_of(dashboard) == [
            ("gender", "F", 2, 3.5),
            ("state", "US-OH", 2, 3.5),
            ("year", "2022", 2, 3.5),
        ]
    assert (
        rows_of(
            spark.read.parquet(path("lake/bronze/reviews_static")).select(
                "review_timestamp"
            )
        )
        == [(at(9),)] * 3
    )


def test_gold_backfill_supports_custom_grouping_keys(spark, path):
    silver_path = append(
        spark,
        path("silver"),
        SILVER_REVIEW,
        [review(star_rating=n) | customer() for n in (1, 4, None)],
    )
    assert rows_of(
        gold.backfill_gold(spark, silver_path, path("gold"), keys=["state"])
    ) == [("OH", 2.5)]


@pytest.mark.parametrize(
    ("arrivals", "streamed", "expected"),
    [
        (
            [
                (0, 5),
                (0, 2),
                (1, None),
                (2, 4),
                (2, 4),
                (3, None),
                (3.0001, 1),
                (13.0009, 1),
            ],
            [(0, 5.0), (2, 4.0), (3, None)],
            [(0, 3.5, 5.0, "changed"), (1, None, None, "missing")],
        ),
        ([(0, 5), (100, 5), (50, 3)], [(0, 5.0)], [(50, 3.0, None, "missing")]),
        ([(100, 5), (90, 3)], [], [(90, 3.0, None, "missing")]),
    ],
    ids=["partial and open groups", "lost after gold's newest", "empty gold"],
)
def test_gold_corrections_include_missing_and_partial_groups_but_skip_open_groups(
    spark, arrivals, streamed, expected
):
    silver = create_df(
        spark,
        SILVER_REVIEW,
        [review(review_timestamp=at(s), star_rating=n) for s, n in arrivals],
    )
    stored_gold = create_df(
        spark,
        GOLD_FACT,
        [review(review_timestamp=at(s), average_star_rating=n) for s, n in streamed],
    )
    corrections = gold.gold_corrections(stored_gold, silver)
    corrections = corrections.select(
        "review_timestamp", "average_star_rating", "streamed_average", "correction"
    )
    assert rows_of(corrections) == [(at(second), *rest) for second, *rest in expected]


def test_star_schema_weights_all_ratings_equally(spark, path):
    rows = [
        review(star_rating=5),
        *[review(star_rating=1, product_id=None, purchase_date=None)] * 3,
    ]
    silver_path = append(
        spark, path("silver"), SILVER_REVIEW, [row | customer() for row in rows]
    )
    for _ in range(2):
        star.build_star(spark, silver_path, path("star"))
    star_tables = star.Star.read(spark, path("star"))
    assert rows_of(star_tables.subtotals().filter("rolled_up = 6")) == [
        (6, None, None, "OH", 4, 2.0)
    ]
    assert rows_of(
        star_tables.reporting_dataset().select(
            "product_title", "purchase_year", "review_count"
        )
    ) == [
        (None, None, 3),
        ("Paper Kite", 2022, 1),
    ]
    assert rows_of(
        reports.average_rating_by_state(spark.read.parquet(silver_path))
    ) == [("US-OH", 4, 2.0)]


def test_product_history_adds_version_when_title_reverts(spark):
    titles = {0: "A", 1: "A", 700: "A", 701: "B", 5_000: "B", 9_000: "A", 9_001: None}
    reviews = [
        review(review_timestamp=at(second), product_title=title)
        for second, title in titles.items()
    ]
    history = star.dim_product_history(create_df(spark, BRONZE_REVIEW, reviews))
    assert rows_of(
        history.select("version_no", "product_title", "valid_from", "valid_to")
    ) == [
        (1, "A", at(0), at(701)),
        (2, "B", at(701), at(9_000)),
        (3, "A", at(9_000), None),
    ]


def test_synthetic_customers_are_varied_and_deterministic_per_id_and_seed(spark):
    as_of = date(2024, 2, 29)
    reviewers = spark.range(1_000).select(col("id").cast("string").alias("customer_id"))
    customers = rows_of(personas.generate_customers(reviewers, as_of=as_of))
    _, names, genders, birth_dates, cities, states = zip(*customers)

    assert set(genders) == {"F", "M"} and 400 <= genders.count("F") <= 600
    assert (
        len(set(names)) >= 200
        and len(set(cities)) >= 40
        and len(set(states)) == len(personas.US_STATES) == 51
    )
    first_names = {
        (name.split(" ", 1)[0], gender) for name, gender in zip(names, genders)
    }
    assert len(first_names) == len(dict(first_names)) and all(
        " " in name for name in names
    )
    assert all(
        date(1908, 3, 1) <= date.fromisoformat(birth_date) <= as_of
        for birth_date in birth_dates
    )

    subset = reviewers.limit(50).union(reviewers.limit(10)).repartition(3)
    assert set(rows_of(personas.generate_customers(subset, as_of=as_of))) <= set(
        customers
    )
    assert not set(
        rows_of(personas.generate_customers(subset, seed=1, as_of=as_of))
    ) & set(customers)


def test_customer_upsert_is_idempotent(spark, path):
    bronze_path = append(
        spark,
        path("bronze"),
        CUSTOMER,
        [customer(customer_id=key) for key in ("c1", "gone")],
    )
    export = write_export(
        path("export"),
        CUSTOMER,
        [make_customer_line(state="TX"), make_customer_line(customer_id="new")],
    )

    def run_upsert():
        return rows_of(
            refresh.refresh_customers(
                spark, export, bronze_path, path("merged")
            ).select("state", "change_kind")
        )

    assert run_upsert() == [("OH", "inserted"), ("OH", "retained"), ("TX", "updated")]
    assert run_upsert() == [
        ("OH", "retained"),
        ("OH", "unchanged"),
        ("TX", "unchanged"),
    ]
    reviews_path = append(spark, path("reviews"), BRONZE_REVIEW, [review()])
    assert rows_of(
        build_silver(spark, reviews_path, path("merged"), path("silver")).select(
            "state"
        )
    ) == [("TX",)]
    declare_layers(spark, reviews_path, path("merged"), path("silver"))
    assert spark.table("bronze.customers").count() == 3


def test_review_upsert_is_idempotent(spark, path):
    bronze_reviews = [
        review(review_id="kept", total_votes=9),
        review(review_id="kept", review_timestamp=at(1)),
        review(),
    ]
    bronze_reviews = append(spark, path("bronze"), BRONZE_REVIEW, bronze_reviews)
    export = write_export(
        path("export"),
        REVIEW,
        [line(total_votes=7, star_rating=""), line(total_votes=3)],
    )
    for change_kind in ("updated", "unchanged"):
        merged = refresh.refresh_reviews(spark, export, bronze_reviews, path("merged"))
        assert rows_of(merged) == [
            ("kept", 5, 1, 2, "retained"),
            ("r1", None, 1, 7, change_kind),
        ]


def test_reloading_one_year_leaves_other_partitions_unchanged(spark, path):
    days = [date(2022, 12, 31)] * 5 + [date(2023, 1, 1), date(2023, 12, 31), None]
    silver_path = append(
        spark,
        path("silver"),
        SILVER_REVIEW,
        [review(purchase_date=day) for day in days],
    )
    upkeep.compact_silver(spark, silver_path, path("years"), rows_per_file=2)
    other_year_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(path("years")).items()
        if "=2023" not in file
    }
    assert sum("=2022" in file for file in other_year_mtimes) == 3

    append(
        spark,
        silver_path,
        SILVER_REVIEW,
        [review(purchase_date=day) for day in (date(2023, 5, 5), date(2022, 5, 5))],
    )
    reloaded = upkeep.compact_silver(spark, silver_path, path("years"), year=2023)
    assert rows_of(reloaded.groupBy("purchase_year").count()) == [
        (None, 1),
        (2022, 5),
        (2023, 3),
    ]
    assert other_year_mtimes.items() <= get_data_file_mtimes(path("years")).items()


@pytest.mark.parametrize("target", ["lake/silver", "lake/silver/years", "lake"])
def test_compaction_rejects_target_overlapping_source(spark, path, target):
    silver_path = append(spark, path("lake/silver"), SILVER_REVIEW, [review()])
    with pytest.raises(ValueError, match="overlaps the source"):
        upkeep.compact_silver(spark, silver_path, path(target))
    assert spark.read.parquet(silver_path).count() == 1


def test_reloading_year_missing_from_source_raises_row_count_error(spark, path):
    upkeep.compact_silver(
        spark, append(spark, path("full"), SILVER_REVIEW, [review()]), path("years")
    )
    with pytest.raises(RowCountError, match="expected 0 rows, found 1"):
        upkeep.compact_silver(
            spark,
            append(spark, path("empty"), SILVER_REVIEW, []),
            path("years"),
            year=2022,
        )


@pytest.fixture
def late_customer(spark, path):
    """Return paths to bronze reviews, existing customers and an export adding a late customer with three reviews."""
    reviews = [
        review(),
        *(review(customer_id="late", review_id=key) for key in (None, None, "stored")),
    ]
    return (
        append(
            spark,
            path("reviews"),
            BRONZE_REVIEW,
            [*reviews, review(customer_id="never")],
        ),
        append(spark, path("customers"), CUSTOMER, [customer()]),
        write_export(
            path("export"),
            CUSTOMER,
            [make_customer_line(), make_customer_line(customer_id="late")],
        ),
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_silver_backfill_appends_only_missing_rows(
    spark, path, late_customer, compacted
):
    silver_path = append(
        spark,
        path("flat"),
        SILVER_REVIEW,
        [review(), review(customer_id="late", review_id="stored")],
    )
    if compacted:
        upkeep.compact_silver(spark, silver_path, silver_path := path("years"))
    mtimes_before = get_data_file_mtimes(silver_path)
    assert rows_of(
        upkeep.backfill_silver(spark, *late_customer, silver_path).select("review_id")
    ) == [(None,), (None,)]
    assert upkeep.backfill_silver(spark, *late_customer, silver_path).count() == 0
    assert (
        read_table(spark, silver_path, SILVER_REVIEW).count() == 4
        and mtimes_before.items() <= get_data_file_mtimes(silver_path).items()
    )


def test_silver_backfill_supports_streaming_sink(spark, path, late_customer):
    def run_stream():
        start_silver(
            spark, *late_customer[:2], path("silver"), path("checkpoint"), drain=True
        ).awaitTermination()
        return read_table(spark, path("silver"), SILVER_REVIEW).count()

    def run_backfill():
        return upkeep.backfill_silver(spark, *late_customer, path("silver")).count()

    assert [
        run_stream(),
        run_backfill(),
        run_backfill(),
        run_stream(),
        run_backfill(),
        run_stream(),
    ] == [1, 3, 0, 4, 0, 4]


def test_upsert_includes_bronze_rows_added_since_previous_run(spark, path):
    review_export = write_export(path("review export"), REVIEW, [line(total_votes=1)])
    customer_export = write_export(
        path("customer export"), CUSTOMER, [make_customer_line(state="AK")]
    )
    for suffix in ("1", "2"):
        append(spark, path("reviews"), BRONZE_REVIEW, [review(review_id=f"r{suffix}")])
        append(spark, path("customers"), CUSTOMER, [customer(customer_id=f"c{suffix}")])
        merged_reviews = refresh.refresh_reviews(
            spark, review_export, path("reviews"), path("votes")
        )
        merged_customers = refresh.refresh_customers(
            spark, customer_export, path("customers"), path("people")
        )
        review_export = write_export(path("no reviews"), REVIEW, [])
        customer_export = write_export(path("nobody"), CUSTOMER, [])
    assert rows_of(merged_reviews.select("review_id", "total_votes")) == [
        ("r1", 1),
        ("r2", 2),
    ]
    assert rows_of(merged_customers.select("customer_id", "state")) == [
        ("c1", "AK"),
        ("c2", "OH"),
    ]


def test_join_does_not_shuffle_bucketed_customers(spark, path, as_if_large):
    customers_path = append(
        spark,
        path("customers"),
        CUSTOMER,
        [customer(customer_id=f"c{n}") for n in range(9)],
    )
    for _ in range(2):
        bucket_customers(
            spark, customers_path, "layouts.customers", path("bucketed"), buckets=8
        )
    reviews = create_df(
        spark, BRONZE_REVIEW, [review(customer_id=f"c{n}") for n in range(12)]
    )
    silver = silver_reviews(reviews, read_customers(spark, "table:layouts.customers"))
    assert get_physical_plan(silver).count("Exchange") == 1 and silver.count() == 9


def test_export_quarantines_rows_containing_delimiters(spark, path):
    bodies = ['"quoted" \\ é ', "tab\t", "line\n", "return\r"]
    reviews_path = append(
        spark,
        path("reviews"),
        REVIEW,
        [{}, *(review(review_body=body) for body in bodies)],
    )
    for _ in range(2):
        lines = outbound.export_reviews(
            spark, reviews_path, path("out"), path("rejects")
        )
    assert rows_of(lines) == [("\t" * 14,), (line(review_body=bodies[0]),)]
    assert {
        row.review_body for row in spark.read.parquet(path("rejects")).collect()
    } == set(bodies[1:])


def test_csv_to_parquet_does_not_overwrite_existing_archive(spark, tmp_path, path):
    (tmp_path / "scores.csv").write_text("player,score\na,1\n")
    outbound.csv_to_parquet(spark, path("scores.csv"), path("archive"))
    mtimes_before = get_data_file_mtimes(path("archive"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        outbound.csv_to_parquet(spark, path("scores.csv"), path("archive"))
    assert get_data_file_mtimes(path("archive")) == mtimes_before


@pytest.mark.parametrize("use_sql", [True, False])
@pytest.mark.parametrize(
    ("lines", "answers"),
    [
        ([], (0, None, None, None, 0, None, None)),
        (["US"], (1, None, None, None, 0, None, None)),
        (
            [
                line(
                    review_id="r2",
                    helpful_votes="10",
                    product_title="Second",
                    star_rating="5.0",
                ),
                line(
                    review_id="r1",
                    helpful_votes="10",
                    product_title="First",
                    product_category="Games",
                ),
                *[
                    line(
                        review_id="",
                        helpful_votes="10",
                        product_category="",
                        purchase_date="",
                        star_rating=9,
                    )
                ]
                * 3,
            ],
            (5, "Games", "First", 10, 2, date(2022, 6, 1), 2),
        ),
    ],
    ids=["empty", "nulls", "ties"],
)
def test_explore_export_matches_across_sql_and_dataframe_apis(
    spark, path, use_sql, lines, answers
):
    assert rows_of(
        explore.explore_export(spark, write_export(path("in"), REVIEW, lines), use_sql)
    ) == [answers]


@pytest.mark.parametrize(
    ("count", "expected"), [(2, "ab"), (3, "abc"), (5, "abcde"), (9, "abcdef")]
)
def test_top_voted_prefilter_preserves_ties_and_nulls(spark, count, expected):
    votes = {"f": None, "e": None, "d": -1, "c": 7, "b": 7, "a": 9}
    reviews = create_df(
        spark,
        REVIEW,
        [review(review_id=key, helpful_votes=n) for key, n in votes.items()],
    )
    top_reviews = explore.top_helpful_reviews(
        explore.top_voted_candidates(reviews, count), count
    )
    assert "".join(row.review_id for row in top_reviews.collect()) == expected


def test_display_reports_are_sorted_and_use_readable_headers(spark):
    reviews = Dataset(spark, get_data_folder("sf0.001")).reviews()
    counts = [
        row.vote_count for row in explore.vote_count_by_product(reviews).collect()
    ]
    assert counts == sorted(counts, reverse=True)
    assert explore.purchases_by_date(reviews, for_display=True).columns == [
        "date",
        "# of purchases",
    ]


def test_multi_player_filter_equals_union_of_single_player_filters(spark):
    scores_df = Dataset(spark, get_data_folder("sf0.001")).scores()
    players = ("quenfox", "zephlin", "it's nobody")
    expected = [
        row
        for player in players
        for row in rows_of(scores.filter_by_players(scores_df, player))
    ]
    assert (
        expected and rows_of(scores.filter_by_players(scores_df, *players)) == expected
    )
    assert rows_of(scores.filter_by_players_sql(scores_df, *players)) == expected
