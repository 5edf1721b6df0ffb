"""Streaming restart and recovery tests. Crashes are simulated by deleting the last micro-batch's commit file."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from review_lakehouse.jobs.statements import run_sql, start_sql_streams
from review_lakehouse.layers.silver import bucket_customers, enrich_reviews
from review_lakehouse.plans.quality import STREAM_LATENESS_AUDIT_SQL
from review_lakehouse.schemas import (
    BRONZE_REVIEW,
    CUSTOMER,
    DELIVERED_REVIEW,
    GOLD_FACT,
    GOLD_VOTES,
    SILVER_REVIEW,
    TOPIC_RECORD,
)
from review_lakehouse.sources.tables import read_table, read_table_stream
from review_lakehouse.sources.topics import FolderTopic
from review_lakehouse.sources.versions import BatchLog, VersionedTable, read_current
from review_lakehouse.streaming import ingest, monitors, refine, upserts
from review_lakehouse.streaming.replay import build_backlog_replayer
from review_lakehouse.streaming.sinks import await_all, start_append_stream
from tests.support import (
    append,
    assert_matches_sql,
    assert_same_rows,
    at,
    customer,
    get_data_file_mtimes,
    get_data_folder,
    create_df,
    line,
    record,
    review,
    rows_of,
)


def simulate_crash_before_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit, as if the job crashed after writing a batch but before committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def send(spark, path):
    """Return a function that appends a file of records to the test topic and returns the topic."""
    return lambda *records: FolderTopic(
        append(spark, path("topic"), TOPIC_RECORD, records)
    )


@pytest.fixture
def customers(spark, path):
    return append(spark, path("customers"), CUSTOMER, [customer()])


def test_bronze_ingests_exactly_once_with_per_batch_timestamps(spark, path, send):
    def run_stream():
        topic = FolderTopic(path("topic"), max_files=1)
        ingest.start_bronze(
            spark, topic, path("bronze"), path("checkpoint"), drain=True
        ).awaitTermination()

    send(
        record(0, line(review_id="a")),
        record(1, None),
        record(0, line(review_id="no"), topic="smoke-test"),
    )
    send(record(2, b"US\tc1\tb\xff"))
    run_stream()
    simulate_crash_before_commit(path("checkpoint"))
    send(record(3, line(review_id="a")))
    run_stream()
    bronze_df = read_table(spark, path("bronze"), BRONZE_REVIEW)
    assert rows_of(bronze_df.select("review_id")) == [
        (None,),
        ("a",),
        ("a",),
        ("b\ufffd",),
    ]
    assert [
        count for _, count in rows_of(bronze_df.groupBy("review_timestamp").count())
    ] == [2, 1, 1]


def test_routes_each_message_to_bronze_or_quarantine(spark, path, send):
    for offset in (0, 2):
        topic = send(record(offset, line()), record(offset + 1, b"\xffjunk"))
        await_all(
            ingest.start_screened_bronze(
                spark, topic, path("good"), path("bad"), path("checkpoint"), drain=True
            )
        )
        simulate_crash_before_commit(path("checkpoint/quarantine"))
    assert rows_of(spark.read.parquet(path("good")).select("review_id")) == [
        ("r1",),
        ("r1",),
    ]
    assert rows_of(
        spark.read.parquet(path("bad")).select("msg_offset", "msg_value", "reason")
    ) == [
        (1, b"\xffjunk", "field_count"),
        (3, b"\xffjunk", "field_count"),
    ]


def test_raw_records_are_ingested_exactly_once_and_parsed_on_read(spark, path, send):
    for message in (record(0, "US\tc1"), record(1, None)):
        ingest.start_raw(
            spark, send(message), path("raw"), path("checkpoint"), drain=True
        ).awaitTermination()
        simulate_crash_before_commit(path("checkpoint"))
    parsed_df = ingest.query_raw_reviews(spark, "raw_records", path("raw"))
    assert rows_of(parsed_df.select("msg_offset", "customer_id", "review_id")) == [
        (0, "c1", ""),
        (1, None, None),
    ]


def test_deduplicates_across_batches_and_restarts(spark, path, send):
    for start_offset, values in (
        (0, [b"a"] * 50 + [b"", None, b"\xfe"]),
        (100, [b"a", b"a ", b"", b"\xff"]),
    ):
        topic = send(
            *(
                record(start_offset + n, value, msg_partition=n % 3)
                for n, value in enumerate(values)
            )
        )
        ingest.start_deduplicated(
            spark, topic, path("kept"), path("checkpoint"), drain=True
        ).awaitTermination()
        simulate_crash_before_commit(path("checkpoint"))
    deduplicated_rows = rows_of(spark.read.parquet(path("kept")).select("msg_value"))
    assert deduplicated_rows == [(b"",), (b"a",), (b"a ",), (b"\xfe",), (b"\xff",)]


@pytest.mark.parametrize(("size", "cap"), [(25, 7), (70_000, 30_000)])
def test_backlog_replay_respects_max_batch_size_and_offset_order(
    spark, path, configure, size, cap
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    backlog_df = create_df(
        spark,
        TOPIC_RECORD,
        [record(size - n, "x", msg_partition=n % 3 // 2) for n in range(size)],
    )
    replayer = build_backlog_replayer(backlog_df, cap)
    topic = FolderTopic(replayer.source)
    while replayer.waiting:
        replayer.release(replayer.waiting[:1])
        ingest.start_numbered_batches(
            spark, topic, path("out"), path("checkpoint"), drain=True
        ).awaitTermination()
        simulate_crash_before_commit(path("checkpoint"))
    ingested_df = BatchLog(spark, path("out"), ingest.BATCHED_RECORD).read()
    assert_same_rows(ingested_df.select(TOPIC_RECORD.names), backlog_df)
    batch_ids = [
        batch_id
        for _, _, batch_id in rows_of(
            ingested_df.select("msg_partition", "msg_offset", "batch_no")
        )
    ]
    assert batch_ids == sorted(batch_ids) and max(Counter(batch_ids).values()) <= cap


def test_silver_restart_reloads_customers_without_reprocessing_reviews(
    spark, path, customers
):
    def run_stream():
        query = refine.start_silver(
            spark,
            path("bronze"),
            customers,
            path("silver"),
            path("checkpoint"),
            drain=True,
        )
        query.awaitTermination()
        return rows_of(
            spark.read.parquet(path("silver")).select("review_id", "customer_id")
        )

    append(
        spark,
        path("bronze"),
        BRONZE_REVIEW,
        [review(), review(customer_id="c2"), review(verified_purchase="N")],
    )
    assert run_stream() == [("r1", "c1")]
    append(spark, customers, CUSTOMER, [customer(customer_id="c2")])
    append(
        spark, path("bronze"), BRONZE_REVIEW, [review(review_id="r2", customer_id="c2")]
    )
    assert run_stream() == run_stream() == [("r1", "c1"), ("r2", "c2")]


def test_sql_streams_append_each_row_exactly_once(spark, path, customers):
    statements = [
        "known=SELECT review_id, state FROM arrivals JOIN people USING (customer_id) WHERE star_rating = 5",
        "everything=SELECT review_id FROM arrivals",
    ]
    for n, customer_id in enumerate(["c1", "c2", "c1"]):
        bronze_path = append(
            spark,
            path("bronze"),
            BRONZE_REVIEW,
            [review(review_id=str(n), customer_id=customer_id)],
        )
        options = {"views": [f"people={customers}"], "drain": True}
        await_all(
            start_sql_streams(
                spark,
                statements,
                [f"arrivals={bronze_path}"],
                path("out"),
                path("state"),
                **options,
            )
        )
        simulate_crash_before_commit(path("state/known"))
    assert rows_of(spark.read.parquet(path("out/known"))) == [("0", "OH"), ("2", "OH")]
    assert rows_of(spark.read.parquet(path("out/everything"))) == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_skewed_customer_key_bypasses_bucketed_join(
    spark, path, as_if_large, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.files.minPartitionNum": "32"}
    )
    customers_path = append(
        spark,
        path("people"),
        CUSTOMER,
        [customer(customer_id=f"c{n}") for n in range(3_000)],
    )
    bucket_customers(
        spark, customers_path, "layouts.busy", path("bucketed"), buckets=32
    )
    reviews = [review(customer_id=f"c{n if n % 3 else 0}") for n in range(3_000)]
    create_df(spark, BRONZE_REVIEW, reviews).repartition(32).write.parquet(
        path("bronze")
    )
    stream_paths = (path("silver"), path("checkpoint"))
    refine.start_silver(
        spark, path("bronze"), "table:layouts.busy", *stream_paths, drain=True
    ).awaitTermination()
    row_counts = [
        count
        for _, count in rows_of(
            spark.read.parquet(path("silver")).groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(row_counts) == 3_000 and max(row_counts) < 300


def test_pipeline_applies_silver_max_files_and_trigger_interval(
    spark, path, send, customers
):
    for offset in range(2):
        topic = send(record(offset, line()))
    options = {
        "silver_max_files": 1,
        "silver_trigger_seconds": 2,
        "table_format": "parquet",
    }
    bronze_query, silver_query, gold_query = refine.start_all_layers(
        spark, topic, customers, path("lake"), **options
    )
    gold_query.stop()
    for query in (bronze_query, silver_query):
        query.processAllAvailable()
        query.stop()
    nonempty_batches = [
        progress for progress in silver_query.recentProgress if progress.numInputRows
    ]
    assert [progress.numInputRows for progress in nonempty_batches] == [1, 1]
    assert (
        len(
            {
                datetime.fromisoformat(progress.timestamp).timestamp() // 2
                for progress in nonempty_batches
            }
        )
        == 2
    )


def test_streaming_left_join_matches_batch_result(spark, path, customers):
    bronze_path = append(
        spark,
        path("bronze"),
        BRONZE_REVIEW,
        [review(customer_id=key) for key in ("c1", "c2", None)],
    )
    customers_df = read_table(spark, customers, CUSTOMER)
    enriched_df = enrich_reviews(
        read_table_stream(spark, bronze_path, BRONZE_REVIEW), customers_df, "left"
    )
    start_append_stream(
        enriched_df, path("out"), path("checkpoint"), drain=True
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(path("out")),
        enrich_reviews(
            read_table(spark, bronze_path, BRONZE_REVIEW), customers_df, "left"
        ),
    )


def test_skewed_join_partition_is_split_within_micro_batch(
    spark, path, customers, configure, as_if_large
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    create_df(
        spark, BRONZE_REVIEW, [review(review_id=str(n)) for n in range(4_000)]
    ).write.parquet(path("bronze"))
    query = refine.start_silver(
        spark, path("bronze"), customers, path("silver"), path("checkpoint"), drain=True
    )
    query.awaitTermination()
    row_counts = [
        count
        for _, count in rows_of(
            spark.read.parquet(path("silver")).groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(row_counts) == 4_000 and len(row_counts) > 1


def test_gold_emits_each_group_once_after_watermark_and_drops_late_rows(spark, path):
    def run_stream(*events):
        if events:
            rows = [
                review(review_timestamp=at(second), star_rating=rating)
                for second, rating in events
            ]
            append(spark, path("silver"), SILVER_REVIEW, rows)
        options = {"table_format": "parquet", "drain": True}
        refine.start_gold(
            spark, path("silver"), path("gold"), path("checkpoint"), **options
        ).awaitTermination()
        gold_df = read_table(spark, path("gold"), GOLD_FACT).select(
            "review_timestamp", "average_star_rating"
        )
        return [
            ((timestamp - at(0)).seconds, avg_rating)
            for timestamp, avg_rating in rows_of(gold_df)
        ]

    assert run_stream((0, 5), (20, 1), (21, 1), (30, 2)) == [(0, 5.0), (20, 1.0)]
    initial_mtimes = get_data_file_mtimes(path("gold"))
    assert (
        run_stream() == [(0, 5.0), (20, 1.0)]
        and get_data_file_mtimes(path("gold")) == initial_mtimes
    )
    simulate_crash_before_commit(path("checkpoint"))
    assert run_stream((1, 3), (20, 5), (21, 4), (40, 3)) == [
        (0, 5.0),
        (20, 1.0),
        (21, 2.5),
        (30, 2.0),
    ]


def test_vote_aggregation_state_is_restored_after_restart(spark, path):
    for events in ([(0, 3), (1, None)], [(0, -1), (11, 7)]):
        rows = [
            review(review_timestamp=at(second), helpful_votes=votes)
            for second, votes in events
        ]
        silver_path = append(spark, path("silver"), SILVER_REVIEW, rows)
        options = {"table_format": "parquet", "drain": True}
        refine.start_gold_votes(
            spark, silver_path, path("gold"), path("checkpoint"), **options
        ).awaitTermination()
    assert rows_of(read_table(spark, path("gold"), GOLD_VOTES)) == [
        (None, at(0), 2),
        (None, at(1), None),
    ]


def test_unavailable_table_format_raises_without_fallback(spark, path):
    silver_path = append(spark, path("silver"), SILVER_REVIEW, [review()])
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        refine.start_gold(
            spark,
            silver_path,
            path("gold"),
            path("checkpoint"),
            table_format="uninstalled",
            drain=True,
        )
    assert not get_data_file_mtimes(path("gold"))


def test_all_layers_run_concurrently_and_recover_from_crash(
    spark, path, send, customers
):
    def start_pipeline(*seconds, drain):
        topic = send(
            *(record(second, line(), msg_timestamp=at(second)) for second in seconds)
        )
        options = {
            "clock": col("msg_timestamp"),
            "table_format": "parquet",
            "drain": drain,
        }
        return refine.start_all_layers(spark, topic, customers, path("lake"), **options)

    for query in start_pipeline(0, 15, drain=False):
        query.processAllAvailable()
        query.stop()
    for layer in ("bronze", "silver", "gold"):
        simulate_crash_before_commit(path(f"lake/checkpoints/{layer}"))
    start_pipeline(30, drain=True)
    assert spark.read.parquet(path("lake/silver/reviews")).count() == 3
    gold_df = spark.read.parquet(path("lake/gold/fact_review"))
    assert rows_of(gold_df.select("review_timestamp")) == [(at(0),), (at(15),)]


def test_stops_upstream_queries_when_downstream_layer_fails_to_start(
    spark, path, send, customers
):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        refine.start_all_layers(
            spark,
            send(record(0, line())),
            customers,
            path("lake"),
            table_format="uninstalled",
        )
    assert not spark.streams.active


def test_await_all_raises_and_stops_all_queries_on_first_failure(spark, path, send):
    records_df = send(record(0, "x")).stream(spark)
    failing_df = records_df.select(raise_error("broken stage").cast("int").alias("n"))
    healthy_query = start_append_stream(
        records_df, path("sound"), path("sound checkpoint"), drain=False
    )
    failing_query = start_append_stream(
        failing_df, path("broken"), path("broken checkpoint"), drain=False
    )
    with pytest.raises(StreamingQueryException, match="broken stage"):
        await_all([healthy_query, failing_query])
    assert not spark.streams.active


def test_dashboard_totals_are_idempotent_on_batch_replay(
    spark, path, customers, as_if_large, no_probes
):
    for ratings in ([5], [1, 1, 1, None]):
        bronze_path = append(
            spark,
            path("bronze"),
            BRONZE_REVIEW,
            [review(star_rating=rating) for rating in ratings],
        )
        query = upserts.start_dashboard_totals(
            spark, bronze_path, customers, path("out"), path("checkpoint"), drain=True
        )
        query.awaitTermination()
        simulate_crash_before_commit(path("checkpoint"))
    assert rows_of(read_current(spark, path("out"), upserts.DASHBOARD_TOTALS)) == [
        (2022, "F", "OH", 5, 4, 8, 2.0)
    ]


def test_upsert_keeps_latest_version_when_updates_arrive_out_of_order(spark, path):
    latest_second = 0
    for batch_id, second in enumerate([5, 3, 8, 1, 2, 9]):
        rows = [
            review(review_timestamp=at(second), total_votes=second),
            review(review_id=f"new{batch_id}"),
        ]
        bronze_path = append(spark, path("bronze"), BRONZE_REVIEW, rows)
        upserts.start_current_reviews(
            spark, bronze_path, path("out"), path("checkpoint"), drain=True
        ).awaitTermination()
        simulate_crash_before_commit(path("checkpoint"))
        latest_second = max(latest_second, second)
        current_rows = rows_of(
            upserts.CurrentReviews(spark, path("out"))
            .read()
            .select("review_id", "total_votes")
        )
        assert current_rows == [
            *((f"new{n}", 2) for n in range(batch_id + 1)),
            ("r1", latest_second),
        ]
    assert VersionedTable(
        spark, path("out/snapshots"), upserts.CURRENT_REVIEW
    ).versions == [3]
    assert rows_of(
        run_sql(spark, "SELECT count(*) FROM latest", [f"latest={path('out')}"])
    ) == [(7,)]


def test_upsert_rejects_new_checkpoint_for_existing_table(spark, path):
    bronze_path = append(spark, path("bronze"), BRONZE_REVIEW, [review()])
    upserts.start_current_reviews(
        spark, bronze_path, path("out"), path("checkpoint"), drain=True
    ).awaitTermination()
    with pytest.raises(ValueError, match="not written under the checkpoint"):
        upserts.start_current_reviews(
            spark, bronze_path, path("out"), path("new checkpoint"), drain=True
        )


def test_topic_monitor_appends_each_closed_window_once(spark, path, send):
    for records in ([(0, line()), (609, None)], [(599.5, ""), (610, line())]):
        topic = send(
            *(record(0, value, msg_timestamp=at(second)) for second, value in records)
        )
        monitors.start_topic_monitor(
            spark, topic, path("out"), path("checkpoint"), drain=True
        ).awaitTermination()
        simulate_crash_before_commit(path("checkpoint"))
    msg_size = len(line())
    assert rows_of(spark.read.parquet(path("out"))) == [
        (at(-300), at(300), 1, 0, msg_size),
        (at(0), at(600), 2, 1, msg_size),
    ]


def test_lateness_audit_retains_late_rows_and_watermark_is_monotonic(spark, path):
    for delivery_no, seconds in enumerate(
        [[0, 30.0005], [], [20, 20.0001, 5], [19, 50]]
    ):
        rows = [
            review(delivery_no=delivery_no, review_timestamp=at(second))
            for second in seconds
        ]
        bronze_path = append(spark, path("bronze"), DELIVERED_REVIEW, rows)
        stream_paths = (path("audit"), path("late"), path("checkpoint"))
        monitors.start_lateness_audit(
            spark, bronze_path, *stream_paths, drain=True
        ).awaitTermination()
        simulate_crash_before_commit(path("checkpoint"))
    audit_df = (
        BatchLog(spark, path("audit"), monitors.LATENESS)
        .read()
        .drop("next_watermark_time")
    )
    assert rows_of(audit_df) == [
        (0, 2, None, 0, None),
        (2, 3, at(20), 2, at(5)),
        (3, 2, at(20), 1, at(19)),
    ]
    late_df = BatchLog(spark, path("late"), DELIVERED_REVIEW).read()
    assert rows_of(late_df.select("review_timestamp")) == [
        (at(5),),
        (at(19),),
        (at(20),),
    ]


def test_lateness_audit_groups_by_delivery_no_and_falls_back_to_batch_id(spark, path):
    backlog = [
        review(delivery_no=n, review_timestamp=at(second))
        for n, second in ((7, 0), (7, 100), (8, 50), (9, 95))
    ]
    for schema, rows in (
        (DELIVERED_REVIEW, backlog),
        (BRONZE_REVIEW, [review(review_timestamp=at(90))]),
    ):
        stream_paths = (
            append(spark, path("bronze"), schema, rows),
            path("audit"),
            path("late"),
            path("checkpoint"),
        )
        monitors.start_lateness_audit(
            spark, *stream_paths, drain=True
        ).awaitTermination()
    assert rows_of(
        BatchLog(spark, path("audit"), monitors.LATENESS)
        .read()
        .drop("next_watermark_time")
    ) == [
        (1, 1, at(90), 1, at(90)),
        (7, 2, None, 0, None),
        (8, 1, at(90), 1, at(50)),
        (9, 1, at(90), 0, None),
    ]


def test_lateness_audit_single_run_matches_per_delivery_results(spark, path):
    data_dir = get_data_folder("sf0.01")
    stream_paths = (path("audit"), path("late"), path("checkpoint"))
    monitors.start_lateness_audit(
        spark, f"{data_dir}/bronze_reviews.parquet", *stream_paths, drain=True
    ).awaitTermination()
    audit_df = (
        BatchLog(spark, path("audit"), monitors.LATENESS)
        .read()
        .drop("next_watermark_time")
    )
    assert_matches_sql(audit_df, data_dir, STREAM_LATENESS_AUDIT_SQL)
