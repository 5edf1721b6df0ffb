"""Run user-supplied SQL on stored tables in batch or streaming mode. Named entries use ``NAME=VALUE``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from review_lakehouse.schemas import BRONZE_REVIEW, SILVER_REVIEW
from review_lakehouse.sources import storage
from review_lakehouse.sources.tables import read_table_stream
from review_lakehouse.sources.versions import list_current_folders
from review_lakehouse.streaming.sinks import start_append_stream, stopping_on_failure
from review_lakehouse.streaming.upserts import CurrentReviews

_LAYER_SCHEMAS = {"bronze": BRONZE_REVIEW, "silver": SILVER_REVIEW}


def run_sql(
    spark: SparkSession, statement: str, views: Sequence[str] = ()
) -> DataFrame:
    """Run SQL against catalog tables and temporary views specified as NAME=PATH.

    Each view exposes the table's current rows, regardless of which job in this library wrote it.
    """
    _create_views(spark, views)
    return spark.sql(statement)


def start_sql_streams(
    spark: SparkSession,
    statements: Sequence[str],
    streams: Sequence[str],
    target: str,
    checkpoint: str,
    *,
    views: Sequence[str] = (),
    layer: str = "bronze",
    trigger_seconds: int = 0,
    drain: bool = False,
) -> list[StreamingQuery]:
    """Start a streaming query for each NAME=SQL statement, appending to the Parquet folder NAME under the target.

    ``streams`` defines NAME=PATH streaming views over review tables in one ``layer`` (``bronze`` or
    ``silver``), and ``views`` defines static views. Each statement has its own checkpoint and must read
    from a streaming view.
    """
    if layer not in _LAYER_SCHEMAS:
        raise ValueError(f"the layer must be one of {', '.join(_LAYER_SCHEMAS)}")
    _create_views(spark, views)
    for name, path in _parse_named_entries(streams).items():
        read_table_stream(spark, path, _LAYER_SCHEMAS[layer]).createOrReplaceTempView(
            name
        )
    results = {
        name: spark.sql(statement)
        for name, statement in _parse_named_entries(statements).items()
    }
    options = {"drain": drain, "trigger_seconds": trigger_seconds}
    with stopping_on_failure() as queries:
        for name, df in results.items():
            queries.append(
                start_append_stream(
                    df, f"{target}/{name}", f"{checkpoint}/{name}", **options
                )
            )
    return queries


def _parse_named_entries(entries: Sequence[str]) -> dict[str, str]:
    parsed = {
        name.strip(): value
        for name, _, value in (entry.partition("=") for entry in entries)
    }
    if len(parsed) < len(entries) or not all(
        name.isidentifier() and value for name, value in parsed.items()
    ):
        raise ValueError("give each entry as NAME=VALUE, with a plain name of its own")
    return parsed


def _create_views(spark: SparkSession, views: Sequence[str]) -> None:
    for name, path in _parse_named_entries(views).items():
        _read_current_version(spark, path).createOrReplaceTempView(name)


def _read_current_version(spark: SparkSession, path: str) -> DataFrame:
    if storage.exists(spark, f"{path}/_delta_log"):
        return spark.read.load(path, "delta")
    if storage.exists(spark, f"{path}/changes"):
        return CurrentReviews(spark, path).read()
    return spark.read.parquet(*list_current_folders(spark, path))
