import shlex

import pytest

from review_lakehouse import cli
from review_lakehouse.plans.discovery import all_queries
from review_lakehouse.schemas import CUSTOMER, GOLD_FACT, REVIEW, TOPIC_RECORD
from tests.support import (
    append,
    at,
    customer,
    get_data_file_mtimes,
    get_data_folder,
    line,
    record,
    rows_of,
    write_export,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout. ``@`` expands to the test's temp directory."""

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("job", ["--help", *cli.JOBS])
def test_help_prints_usage_for_every_job(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "usage: review-lakehouse" in capsys.readouterr().out


def test_list_queries_prints_every_query_with_description(capsys):
    cli.main(["list-queries"])
    assert (
        dict(
            text.split(": ", 1) for text in capsys.readouterr().out.splitlines()
        ).keys()
        == all_queries().keys()
    )


def test_review_export_is_ingested_via_topic_into_catalog_tables(spark, path, run):
    write_export(
        path("export"),
        REVIEW,
        [line(customer_id=f"c{n}", verified_purchase="YN"[n % 2]) for n in range(6)],
    )
    run(
        "derive-customers --source @export --target @people --seed 7 --as-of 2024-01-01"
    )
    run("load-customers --source @people --target @customers")
    run("load-reviews --source @export --target @reviews --clock 2024-03-04T12:00:05")
    run("publish-reviews --source @reviews --topic-folder @topic")
    run(
        "stream-all-layers --topic-folder @topic --customers @customers --root @lake --table-format parquet --drain"
    )
    ddl = run(
        "declare-layers --bronze-reviews @lake/bronze/reviews --bronze-customers @customers"
        " --silver-reviews @lake/silver/reviews"
    )
    assert (
        "CREATE TABLE spark_catalog.silver.reviews" in ddl and "star_rating INT" in ddl
    )
    assert rows_of(spark.table("silver.reviews").select("customer_id")) == [
        ("c0",),
        ("c2",),
        ("c4",),
    ]
    assert set(
        rows_of(spark.read.parquet(path("reviews")).select("review_timestamp"))
    ) == {(at(5),)}


def test_streamed_lake_supports_declare_report_check_and_stream_sql(spark, path, run):
    append(spark, path("customers"), CUSTOMER, [customer()])
    for minute, rating in enumerate([2, 5]):
        append(
            spark,
            path("topic"),
            TOPIC_RECORD,
            [record(minute, line(star_rating=rating))],
        )
        run(
            "stream-all-layers --topic-folder @topic --customers @customers --root @lake --table-format parquet"
            f" --clock 2024-03-04T12:0{minute}:00 --drain"
        )
    gold_with_uncommitted_file = append(
        spark, path("lake/gold/fact_review"), GOLD_FACT, [{"state": "TX"}]
    )
    mtimes_before = get_data_file_mtimes(path("lake"))

    assert "USING parquet" in run(
        f"declare-gold --location '{gold_with_uncommitted_file}' --table-format parquet"
    )
    assert rows_of(
        spark.table("gold.fact_review").select("state", "average_star_rating")
    ) == [("OH", 2.0)]
    report_output = run("report-lake --root @lake --table-format parquet").replace(
        " ", ""
    )
    assert all(
        f"|{label}|2|3.5|" in report_output
        for label in ("year|2022", "gender|F", "state|US-OH", "layer|silver")
    )
    check_output = run(
        "check-lake --root @lake --table-format parquet --target @checks"
    ).replace(" ", "")
    assert (
        check_output.count("|product_title|1|PaperKite|2|") == 2
        and "|OH|1|0|0|2.0|2.0|" in check_output
    )
    run(
        "stream-sql --statements 'low=SELECT state FROM silver WHERE star_rating <= 2' --layer silver"
        " --streams silver=@lake/silver/reviews --target @sinks --checkpoint @state --drain"
    )
    assert (
        rows_of(spark.read.parquet(path("sinks/low"))) == [("OH",)]
        and get_data_file_mtimes(path("lake")) == mtimes_before
    )


def test_query_writes_to_configured_lake_root(spark, path, run, configure):
    configure({"spark.reviewLakehouse.lakeRoot": path("lasting")})
    run(f"query --name validate_gold_layer --tables '{get_data_folder('sf0.001')}'")
    assert all(
        path("lasting") in file for file in spark.table("checked_gold").inputFiles()
    ) and get_data_file_mtimes(path(""))


def test_sql_command_reads_saved_query_result(spark, path, capsys):
    cli.main(
        [
            "query",
            "--name",
            "reviews_by_gender",
            "--tables",
            get_data_folder("sf0.001"),
            "--target",
            path("out"),
        ]
    )
    cli.main(
        [
            "sql",
            "--statement",
            "SELECT round(sum(share) * 12345) FROM shares",
            "--views",
            f"shares={path('out')}",
        ]
    )
    assert "|12345.0" in capsys.readouterr().out


def test_topic_requires_folder_or_brokers(monkeypatch, capsys):
    monkeypatch.delenv("KAFKA_BROKERS", raising=False)
    with pytest.raises(SystemExit, match="2"):
        cli.main(["inspect-topic"])
    assert "set KAFKA_BROKERS" in capsys.readouterr().err
