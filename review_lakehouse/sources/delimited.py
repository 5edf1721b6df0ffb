"""Readers and writers for unquoted TSV exports and quoted CSV files.

Gzip files are not splittable, so a large export should consist of many files. The writers here
produce one file per task, each with its own header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from review_lakehouse.functions.fields import (
    TAB,
    contains_separator,
    join_fields,
    split_fields,
)
from review_lakehouse.schemas import to_string_schema

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Disabling quoting in Spark actually sets the quote character to NUL. Use a carriage return instead:
# it terminates a line, so it cannot appear in a field.
_UNUSED_DELIMITER = "\r"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read TSV files with a header, loading every column as a string.

    Column names come from ``schema`` if given, otherwise from the header. Quotes are treated as literals,
    blank lines are skipped, empty and missing fields become null, and extra fields are ignored.
    """
    reader = (
        spark.read if schema is None else spark.read.schema(to_string_schema(schema))
    )
    return reader.csv(
        path, sep=TAB, header=True, quote=_UNUSED_DELIMITER, mode="PERMISSIVE"
    )


def parse_tsv_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse a DataFrame of numbered file lines using the same rules as :func:`read_tsv`."""
    line = col("line_text")
    fields_df = lines_df.filter((col("line_no") != 1) & line.rlike(r"\S")).select(
        split_fields(line, len(schema)).alias("fields")
    )
    return fields_df.select(
        *(
            nullif(get("fields", index), lit("")).alias(name)
            for index, name in enumerate(schema.names)
        )
    )


def write_lines(lines_df: DataFrame, header: Sequence[str], path: str) -> None:
    """Write a single-column DataFrame verbatim as gzip files with a header, overwriting existing output.

    The header is prepended to each partition's first line, which avoids a shuffle or sort. Spark writes
    a file for the first partition even if it is empty, so that partition contains only the header.
    """
    header_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("line")
    )
    is_first_row = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) == 0
    text = concat_ws("\n", when(is_first_row, TAB.join(header)), "line")
    options = {"maxRecordsPerFile": 0, "zlib.compress.level": "BEST_SPEED"}
    header_df.union(lines_df).select(text).write.mode("overwrite").options(
        **options
    ).text(path, "gzip")


def write_tsv(df: DataFrame, path: str) -> None:
    """Write unquoted gzip TSV, overwriting existing output. A tab or line break in a value fails the job."""
    separator_error = raise_error(
        "a value holds a tab or line break, which unquoted TSV cannot carry"
    )
    line = when(contains_separator(df.columns), separator_error).otherwise(
        join_fields(df.columns)
    )
    write_lines(df.select(line.alias("line_text")), df.columns, path)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    header: bool = True,
    sep: str = ",",
    crlf: bool = False
) -> DataFrame:
    """Read quoted, delimited files as string columns, regardless of extension. Supports multiline values.

    With a header, column names and line endings are detected from it. Otherwise columns are named ``_c0``,
    ``_c1``, etc., and line endings are LF unless ``crlf`` is set. Auto-detection is unsafe in that case
    because the first line break could be inside a value.
    """
    line_sep = None if header else "\r\n" if crlf else "\n"
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, sep=sep, header=header, multiLine=True, lineSep=line_sep
    )


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, mode: str = "overwrite"
) -> None:
    """Write CSV files, quoting values where needed."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path, header=header)
