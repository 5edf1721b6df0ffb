"""Run a review lakehouse job. Each job's options are derived from its function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from review_lakehouse.analytics import explore
from review_lakehouse.functions.times import Clock
from review_lakehouse.jobs import (
    batch,
    erasure,
    outbound,
    personas,
    refresh,
    reporting,
    statements,
    upkeep,
)
from review_lakehouse.layers import bronze, gold, silver, star
from review_lakehouse.plans.discovery import all_queries
from review_lakehouse.session import build_session
from review_lakehouse.sources import catalog, inference, topics, versions
from review_lakehouse.sources.tables import write_table
from review_lakehouse.streaming import ingest, monitors, refine, upserts
from review_lakehouse.streaming.sinks import await_all


def run_query(
    spark: SparkSession, name: str, tables: str, target: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of tables, optionally writing the result to a new directory."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"no query is named {name}; see list-queries")
    result = queries[name](spark, tables)
    return result if target is None else write_table(result, target, mode="error")


JOBS: dict[str, Callable] = {
    "explore": explore.explore_export,
    "infer-schema": inference.describe_inferred,
    "derive-customers": personas.derive_customers,
    "load-reviews": bronze.load_reviews,
    "load-customers": bronze.load_customers,
    "build-silver": silver.build_silver,
    "backfill-gold": gold.backfill_gold,
    "build-star": star.build_star,
    "run-batch": batch.run_batch,
    "declare-layers": catalog.declare_layers,
    "declare-gold": catalog.declare_gold,
    "report-lake": reporting.report_lake,
    "check-lake": reporting.check_lake,
    "refresh-customers": refresh.refresh_customers,
    "refresh-reviews": refresh.refresh_reviews,
    "compact-silver": upkeep.compact_silver,
    "backfill-silver": upkeep.backfill_silver,
    "bucket-customers": silver.bucket_customers,
    "correct-gold": gold.correct_gold,
    "erase-customers": erasure.erase_customers,
    "list-superseded": versions.superseded_folders,
    "publish-reviews": outbound.publish_reviews,
    "publish-rows": outbound.publish_rows,
    "inspect-topic": topics.list_records,
    "export-reviews": outbound.export_reviews,
    "extract-top-helpful": outbound.extract_top_helpful,
    "extract-titles": outbound.extract_titles,
    "extract-sample": outbound.extract_sample,
    "csv-to-json": outbound.csv_to_json,
    "csv-to-parquet": outbound.csv_to_parquet,
    "stream-bronze": ingest.start_bronze,
    "stream-screened-bronze": ingest.start_screened_bronze,
    "stream-raw": ingest.start_raw,
    "stream-deduplicated": ingest.start_deduplicated,
    "stream-numbered-batches": ingest.start_numbered_batches,
    "stream-silver": refine.start_silver,
    "stream-gold": refine.start_gold,
    "stream-gold-votes": refine.start_gold_votes,
    "stream-all-layers": refine.start_all_layers,
    "stream-sql": statements.start_sql_streams,
    "stream-dashboard": upserts.start_dashboard_totals,
    "stream-current-reviews": upserts.start_current_reviews,
    "monitor-topic": monitors.start_topic_monitor,
    "monitor-lateness": monitors.start_lateness_audit,
    "query": run_query,
    "sql": statements.run_sql,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Clock: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "topic", "Brokers and login: KAFKA_BROKERS, KAFKA_USERNAME, KAFKA_PASSWORD."
    )
    group.add_argument(
        "--topic", default=topics.REVIEW_TOPIC, help="default: %(default)s"
    )
    group.add_argument(
        "--max-records", type=int, help="per micro-batch from Kafka; default: 1000"
    )
    group.add_argument(
        "--topic-folder", help="use this folder of record files instead of Kafka"
    )
    group.add_argument(
        "--max-files", type=int, help="per micro-batch from a folder; default: all"
    )


def _build_topic(args: argparse.Namespace) -> topics.Topic:
    if args.topic_folder:
        if args.max_records is not None:
            raise ValueError(
                "a topic folder is capped with --max-files, not --max-records"
            )
        return topics.FolderTopic(
            args.topic_folder, args.topic, max_files=args.max_files
        )
    max_records = (
        topics.DEFAULT_BATCH_RECORDS if args.max_records is None else args.max_records
    )
    return topics.KafkaTopic.from_environment(name=args.topic, max_records=max_records)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="review-lakehouse", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _job_parameters(job):
            if parameter.annotation == topics.Topic:
                _add_topic_options(subparser)
                continue
            kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation])
            if parameter.default is parameter.empty:
                kwargs["required"] = True
            else:
                kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
    return parser


def _handle_job_result(result: object, num_rows: int) -> None:
    if isinstance(result, StreamingQuery):
        await_all([result])
    elif isinstance(result, list):
        await_all(result)
    elif isinstance(result, dict | tuple):
        for item in result.values() if isinstance(result, dict) else result:
            _handle_job_result(item, num_rows)
    elif isinstance(result, str):
        print(result)
    elif isinstance(result, DataFrame) and num_rows:
        result.show(num_rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job == "list-queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {_docstring_summary(query)}")
        return

    job = JOBS[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _job_parameters(job)
    }
    if "topic" in job_kwargs:
        try:
            job_kwargs["topic"] = _build_topic(args)
        except ValueError as exc:
            parser.error(str(exc))
    _handle_job_result(
        job(build_session(f"review-lakehouse {args.job}"), **job_kwargs), args.show
    )
