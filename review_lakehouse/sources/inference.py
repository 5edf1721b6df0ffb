"""Schema inference for string columns, based on a full scan of the data.

Spark's built-in inference varies between releases. It also infers dates, booleans and wide decimals, and
parses ``NaN`` or ``1d`` as numbers. The rules here are fixed, so an export always gets the same schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from review_lakehouse.functions.casts import cast_text, is_decimal
from review_lakehouse.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from review_lakehouse.sources.catalog import describe_columns, quoted
from review_lakehouse.sources.delimited import read_tsv

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_WIDENING_ORDER = (INT, LONG, DOUBLE, TEXT)
_DIGITS = r"\A[+-]?\d+\z"


def _narrowest_type_rank(column: Column) -> Column:
    rank = _WIDENING_ORDER.index
    return (
        when(column.isNull(), None)
        .when(~is_decimal(column), rank(TEXT))
        .when(~column.rlike(_DIGITS), rank(DOUBLE))
        .when(column.try_cast(LONG).between(-(2**31), 2**31 - 1), rank(INT))
        .when(column.try_cast(LONG).isNotNull(), rank(LONG))
        .otherwise(rank(DOUBLE))
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer each column's narrowest type: int, bigint, double or string. All-null columns default to string."""
    max_ranks = df.agg(
        *(F.max(_narrowest_type_rank(df[quoted(name)])) for name in df.columns)
    ).first()
    data_types = [TEXT if rank is None else _WIDENING_ORDER[rank] for rank in max_ranks]
    return build_schema(**dict(zip(df.columns, data_types)))


def read_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV files with column names from the header and inferred types. Inference requires an extra scan."""
    raw_df = read_tsv(spark, path)
    return raw_df.select(
        *(
            cast_text(raw_df[quoted(field.name)], field.dataType).alias(field.name)
            for field in infer_schema(raw_df)
        )
    )


def describe_inferred(spark: SparkSession, source: str) -> DataFrame:
    """List the columns of a TSV export with their inferred types and non-null counts."""
    return describe_columns(read_tsv_inferred(spark, source)).drop("row_count")
