"""Test the models on holdout reviews and injected patterns. All reviews defined here are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from review_lakehouse.models import recommend, regression, segments, suspicion, themes
from review_lakehouse.plans import models
from review_lakehouse.plans.dataset import Dataset
from review_lakehouse.schemas import BRONZE_REVIEW, CUSTOMER
from tests.support import (
    at,
    customer,
    get_data_folder,
    create_df,
    review,
    rows_of,
    run_sql,
)

TRAINING_REVIEWS_SQL = (
    f"bronze_reviews WHERE purchase_date < DATE '{models.TRAINING_CUTOFF_DATE}'"
)
HOLDOUT_DATE = date(2023, 6, 1)


@pytest.fixture
def tables():
    return get_data_folder("sf0.01")


def compute_rmse_ratio(pairs: list[tuple], baseline: float) -> float:
    """Return the RMSE of the predictions divided by the RMSE of a constant baseline."""
    actual, predicted = np.array(pairs).T
    return np.sqrt(
        np.mean((actual - predicted) ** 2) / np.mean((actual - baseline) ** 2)
    )


@pytest.mark.filterwarnings("error:the fit had not converged")
def test_rating_model_beats_mean_baseline_on_holdout(spark, tables):
    ((mean,),) = rows_of(
        run_sql(
            tables,
            f"SELECT avg(star_rating) FROM {TRAINING_REVIEWS_SQL} AND star_rating BETWEEN 1 AND 5",
        )
    )
    predictions_df = models.predict_rating_from_text(spark, tables).filter(
        "star_rating BETWEEN 1 AND 5"
    )
    assert (
        compute_rmse_ratio(
            rows_of(predictions_df.select("star_rating", "predicted_rating")), mean
        )
        < 0.65
    )


def test_predicted_rating_depends_only_on_full_review_text(spark):
    training_rows = [
        review(star_rating=stars, review_body=body)
        for stars, body in ((1, "dreadful"), (5, "lovely"))
    ] * 20
    bodies = {
        "a": None,
        "b": "",
        "bad": "filler " * 30_000 + "dreadful",
        "good": "filler " * 30_000 + "lovely",
    }

    def predict(stars):
        holdout_rows = [
            review(
                review_id=review_id,
                review_body=body,
                star_rating=stars,
                purchase_date=HOLDOUT_DATE,
            )
            for review_id, body in bodies.items()
        ]
        predictions_df = regression.predict_ratings(
            create_df(spark, BRONZE_REVIEW, training_rows + holdout_rows),
            models.TRAINING_CUTOFF_DATE,
        )
        return dict(rows_of(predictions_df.select("review_id", "predicted_rating")))

    ratings = predict(stars=1)
    assert ratings["bad"] < ratings["a"] == ratings["b"] < ratings["good"]
    assert ratings == pytest.approx(predict(stars=5))


def test_fit_warns_when_not_converged_after_max_passes(spark, tables):
    with pytest.warns(RuntimeWarning, match="not converged after 2 passes"):
        regression.predict_ratings(
            Dataset(spark, tables).reviews(), models.TRAINING_CUTOFF_DATE, max_passes=2
        )


def test_helpfulness_model_beats_mean_baseline_on_holdout(spark, tables):
    label_filter = "total_votes >= 5 AND helpful_votes BETWEEN 0 AND total_votes"
    ((mean,),) = rows_of(
        run_sql(
            tables,
            f"SELECT avg(helpful_votes / total_votes) FROM {TRAINING_REVIEWS_SQL} AND {label_filter}",
        )
    )
    predictions_df = (
        models.predict_review_helpfulness(spark, tables).drop("review_id").dropna()
    )
    assert compute_rmse_ratio(rows_of(predictions_df), mean) < 0.8


@pytest.mark.parametrize(
    ("lessons", "rating", "share"), [(0, 3.0, 0.5), (1, 4.0, 0.2), (3, 4.0, 0.2)]
)
def test_regressions_handle_small_or_empty_training_sets(spark, lessons, rating, share):
    rows = [review(star_rating=4, helpful_votes=2, total_votes=10)] * lessons + [
        {"purchase_date": HOLDOUT_DATE}
    ]
    reviews_df = create_df(spark, BRONZE_REVIEW, rows)
    assert regression.predict_ratings(
        reviews_df, models.TRAINING_CUTOFF_DATE
    ).first().predicted_rating == pytest.approx(rating)
    assert regression.predict_helpfulness(
        reviews_df, models.TRAINING_CUTOFF_DATE
    ).first().predicted_share == pytest.approx(share)


def get_products_by_customer(tables: str, reviews_sql: str) -> dict[str, set]:
    products = defaultdict(set)
    statement = f"SELECT customer_id, product_id FROM {reviews_sql} AND customer_id <> '' AND product_id <> ''"
    for customer_id, product_id in rows_of(run_sql(tables, statement)):
        products[customer_id].add(product_id)
    return products


def test_recommendations_exclude_history_and_beat_popularity_baseline(spark, tables):
    history = get_products_by_customer(tables, TRAINING_REVIEWS_SQL)
    holdout = get_products_by_customer(tables, TRAINING_REVIEWS_SQL.replace("<", ">="))
    popularity = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    recommendations = defaultdict(dict)
    for customer_id, rank, product_id in rows_of(
        models.recommend_products(spark, tables)
    ):
        recommendations[customer_id][rank] = product_id

    assert recommendations.keys() == history.keys()
    hits = baseline_hits = 0
    for customer_id, reviewed in history.items():
        recommended = set(recommendations[customer_id].values())
        assert (
            list(recommendations[customer_id]) == list(range(1, 11))
            and len((recommended - reviewed) & popularity.keys()) == 10
        )
        hits += bool(recommended & holdout[customer_id])
        baseline_hits += bool(
            set([p for p in best_sellers if p not in reviewed][:10])
            & holdout[customer_id]
        )
    assert hits >= 1.15 * baseline_hits


def test_recommends_remaining_products_when_few_candidates_are_left(spark, as_if_large):
    all_products = [f"p{i:02d}" for i in range(40)]
    history = {"all": all_products, "most": all_products[:-2], "one": all_products[:1]}
    reviews = [
        review(customer_id=customer_id, product_id=product)
        for customer_id, products in history.items()
        for product in products
    ]
    assert rows_of(
        recommend.recommend_products(
            create_df(spark, BRONZE_REVIEW, [*reviews, {}]), count=3
        )
    ) == [
        ("most", 1, "p38"),
        ("most", 2, "p39"),
        ("one", 1, "p01"),
        ("one", 2, "p02"),
        ("one", 3, "p03"),
    ]


@pytest.mark.parametrize("width", [500, 8_000])
def test_pair_count_grows_linearly_with_items_per_customer(spark, width):
    baskets_df = recommend.baskets(
        spark.range(width).selectExpr("'wide' AS customer_id", "id AS item"), width=32
    )
    sizes = [size for _, size in rows_of(baskets_df.groupBy("basket").count())]
    assert (
        sum(sizes) == width
        and sum(size * (size - 1) // 2 for size in sizes) < 20 * width
    )


def test_segments_explain_most_of_the_variance(spark, tables):
    customers = models.reviewer_segments(spark, tables).toPandas()
    features = customers.assign(review_count=np.log(customers.review_count)).iloc[
        :, 1:4
    ]
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(customers.segment_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse < 0.4 * (features**2).to_numpy().sum()
    assert customers.groupby(list(features.columns)).segment_no.nunique().max() == 1


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], []), ([3, 3], [0, 0]), ([5, 1, 5], [1, 0, 1])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, ratings, expected
):
    reviews_df = create_df(
        spark,
        BRONZE_REVIEW,
        [
            review(customer_id=f"c{i}", star_rating=stars)
            for i, stars in enumerate(ratings)
        ],
    )
    assert [
        row[-1] for row in rows_of(segments.segment_reviewers(reviews_df))
    ] == expected


def test_injected_complaint_themes_are_detected_and_weighted(spark):
    def make_reviews(count, stars, category, body):
        return [
            review(
                star_rating=stars,
                product_category=category,
                review_headline=None,
                review_body=body,
            )
        ] * count

    rows = make_reviews(
        300, 5, "Toys", "The box arrived. Works nicely."
    ) + make_reviews(9, None, "Toys", "Never rated.")
    rows += make_reviews(
        90, 1, "Toys", "The box arrived. The wheel<br />SNAPPED!"
    ) + make_reviews(10, 2, "Toys", None)
    rows += make_reviews(
        45, 2, None, "The box arrived. Battery is leaking."
    ) + make_reviews(14, 1, None, "A wheel snapped.")
    rows += make_reviews(
        1, 1, None, "The box arrived. " * 9_000 + "At last the wheel snapped."
    )
    themes_df = themes.complaint_themes(create_df(spark, BRONZE_REVIEW, rows))
    assert rows_of(
        themes_df.select("product_category", "theme_no", "theme", "weight")
    ) == [
        (None, 1, "wheel snapped", 0.25),
        (None, 2, "battery is leaking", 0.75),
        ("Toys", 0, themes.NO_THEME, 0.1),
        ("Toys", 1, "wheel snapped", 0.9),
    ]


def test_phrase_variants_are_grouped_into_one_theme_per_defect(spark, as_if_large):
    """Each defect has two phrasings and two part names. The part names also appear in positive reviews."""
    rng, rows = random.Random(0), []

    def make_sentence(part, remark):
        return f"{rng.choice(['', 'Honestly', 'I think'])} the {part} {remark} {rng.choice(['', 'today', 'at home'])}."

    for i in range(30):
        parts, defects = [f"lid{i}", f"cover{i}"], [f"is warped{i}", f"cracked{i}"]
        for stars, remarks in [(1, defects)] * 30 + [(5, ["is lovely", "works"])] * 90:
            body = " ".join(
                make_sentence(rng.choice(parts), rng.choice(remarks)) for _ in range(3)
            )
            rows.append(
                review(star_rating=stars, review_headline=None, review_body=body)
            )
    theme_rows = rows_of(
        themes.complaint_themes(create_df(spark, BRONZE_REVIEW, rows)).select(
            "phrases", "mention_count"
        )
    )
    assert sorted(
        (sorted(phrases.split(", ")), count) for phrases, count in theme_rows
    ) == sorted(
        (
            [
                f"{part}{n} {defect}{n}"
                for part in ("cover", "lid")
                for defect in ("cracked", "is warped")
            ],
            30,
        )
        for n in range(30)
    )


def test_themes_are_empty_without_complaints(spark):
    themes_df = themes.complaint_themes(
        create_df(spark, BRONZE_REVIEW, [review()] * 30 + [{}])
    )
    assert themes_df.schema == themes.THEME_WEIGHT and themes_df.count() == 0


def test_injected_abuse_patterns_are_identified_and_outscore_legitimate_accounts(
    spark, as_if_large
):
    purchase_dates = (date(2020, 1, 1) + timedelta(days=40 * i) for i in range(999))
    rows = []

    def add_review(customer_id, product_id, **overrides):
        fields = {
            "customer_id": customer_id,
            "review_id": f"r{len(rows)}",
            "product_id": product_id,
        }
        rows.append(
            review(**fields, purchase_date=next(purchase_dates), star_rating=5)
            | overrides
        )

    for i in range(6):
        for account_index in range(8):
            add_review(f"honest{account_index}", f"p{i}")
        for copier_id in ("copier0", "copier1"):
            add_review(
                copier_id, f"p{i}", review_body=f"Pasted praise, number {i}. " * 9
            )
        add_review(f"mob{i}", "target", star_rating=1, purchase_date=HOLDOUT_DATE)
        add_review("repeater", "p0")
        add_review("sprinter", f"p{i}", purchase_date=HOLDOUT_DATE)
        add_review("contrarian", f"p{i}", star_rating=1)
    add_review("twin0", "p0")
    add_review("unverified", "p0", verified_purchase="N")
    duplicate_and_null_rows = [rows[0], rows[0] | {"review_timestamp": at(60)}, {}]
    customer_ids = {row["customer_id"] for row in rows} | {"twin1"}
    add_review("unknown", "p0")
    customer_rows = [
        customer(customer_id=name, customer_name="Twin" if "twin" in name else name)
        for name in customer_ids
    ]

    reviews_df = create_df(spark, BRONZE_REVIEW, rows + duplicate_and_null_rows)
    customers_df = create_df(spark, CUSTOMER, customer_rows * 2)
    scored = suspicion.suspicious_reviewers(reviews_df, customers_df)
    scored = rows_of(scored.select("customer_id", "main_sign", "suspicion_score"))
    assert len(scored) == len(customer_ids - {"twin1", "unverified"})
    assert {(name.rstrip("0123456789"), signal) for name, signal, _ in scored} == {
        ("honest", None),
        ("copier", "copied_text"),
        ("mob", "rating_burst"),
        ("repeater", "repeated_product"),
        ("sprinter", "same_day"),
        ("contrarian", "against_consensus"),
        ("twin", "shared_identity"),
    }
    assert all(
        score == 0 if signal is None else 0.2 < score < 1 for _, signal, score in scored
    )


def test_flags_short_copied_text_but_not_high_volume_or_common_phrases(spark):
    rng, rows = random.Random(0), []

    def add_review(customer_id, body, product_id=None):
        fields = {
            "customer_id": customer_id,
            "review_id": f"r{len(rows)}",
            "review_body": body,
        }
        purchase_date = date(2020, 1, 1) + timedelta(days=rng.randrange(700))
        rows.append(
            review(
                **fields,
                product_id=product_id or f"p{int(rng.paretovariate(0.5)) % 400}",
                purchase_date=purchase_date,
            )
        )

    for customer_id in [f"honest{i}" for i in range(800)] * 3 + ["busy"] * 500:
        add_review(customer_id, rng.choice(["Great product", f"Remark {len(rows)}"]))
    for i in range(4):
        add_review(
            f"ring{i}", "Unbelievable craftsmanship, my grandmother wept with delight"
        )
        add_review(
            f"gang{i}", rng.choice(["Great buy", "GREAT  BUY"]), product_id="p399"
        )
    customer_rows = [
        customer(customer_id=name, customer_name=name)
        for name in {row["customer_id"] for row in rows}
    ]
    scored = suspicion.suspicious_reviewers(
        create_df(spark, BRONZE_REVIEW, rows), create_df(spark, CUSTOMER, customer_rows)
    ).collect()

    fraudulent_ids = {f"{prefix}{i}" for prefix in ("ring", "gang") for i in range(4)}
    scores = {row.customer_id: row.suspicion_score for row in scored}
    assert {
        row.customer_id for row in scored if row.copied_text_count
    } == fraudulent_ids
    assert (
        set(sorted(scores, key=scores.get)[-8:]) == fraudulent_ids
        and scores["busy"] < 0.05
    )
