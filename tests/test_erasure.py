"""Tests for erasing customer data from the stored layers."""

import pytest

from review_lakehouse.jobs.erasure import erase_customers
from review_lakehouse.layers.gold import average_rating_by
from review_lakehouse.layers.silver import silver_reviews
from review_lakehouse.schemas import BRONZE_REVIEW, CUSTOMER
from review_lakehouse.sources.versions import VersionedTable
from tests.support import (
    append,
    customer,
    get_data_file_mtimes,
    create_df,
    review,
    rows_of,
)


@pytest.fixture
def layers(spark):
    """Build layers in which two customers share a gold group, so erasing one must change its average."""
    customers = create_df(
        spark,
        CUSTOMER,
        [customer(), customer(customer_id="gone", customer_name="Departed Person")],
    )
    rows = [
        review(),
        review(customer_id="gone", star_rating=1),
        review(customer_id=None),
    ]
    reviews = create_df(spark, BRONZE_REVIEW, rows)
    silver = silver_reviews(reviews, customers)
    return {
        "customers": customers,
        "reviews": reviews,
        "silver": silver,
        "gold": average_rating_by(silver),
    }


@pytest.fixture
def erase(spark, path, layers):
    ids_path = append(
        spark,
        path("ids"),
        CUSTOMER,
        [{"customer_id": key} for key in ("gone", "gone", "", None)],
    )
    return lambda: rows_of(
        erase_customers(
            spark, ids_path, *(path(f"lake/{name}") for name in layers)
        ).drop("ingest_date")
    )


def test_retry_after_failure_purges_erased_rows_from_all_files(
    spark, path, layers, erase, monkeypatch
):
    for name, df in layers.items():
        VersionedTable(spark, path(f"lake/{name}"), df.schema).commit(df)
    original_commit = VersionedTable.commit

    def fail_silver_commit(table, df):
        if table.path.endswith("silver"):
            raise OSError("staged failure")
        original_commit(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged failure"):
        patch.setattr(VersionedTable, "commit", fail_silver_commit)
        erase()
    assert erase() == [
        ("bronze.customers", 1, 1, None, []),
        ("bronze.reviews", 2, 2, 5.0, []),
        ("gold.fact_review", 1, 1, 5.0, []),
        ("silver.reviews", 2, 1, 5.0, []),
    ]
    all_files_df = spark.read.option("mergeSchema", True).parquet(
        *get_data_file_mtimes(path("lake"))
    )
    remaining_values = set(
        rows_of(all_files_df.select("customer_id", "average_star_rating"))
    )
    assert remaining_values == {("c1", None), (None, None), (None, 5.0)}


def test_unversioned_inputs_are_superseded_and_reported_but_not_deleted(
    path, layers, erase
):
    for name, df in layers.items():
        df.write.parquet(path(f"lake/{name}"))
    mtimes_before = get_data_file_mtimes(path("lake"))
    assert erase()[0] == ("bronze.customers", 2, 1, None, [path("lake/customers")])
    first_run_mtimes = get_data_file_mtimes(path("lake"))
    assert erase()[0] == ("bronze.customers", 1, 1, None, [path("lake/customers")])
    assert (
        mtimes_before.items() < first_run_mtimes.items()
        and get_data_file_mtimes(path("lake")) == first_run_mtimes
    )
