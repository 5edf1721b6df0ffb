"""Compute multiple single-key aggregations in one scan using grouping sets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, when

from review_lakehouse.functions.times import EXACT_FORMAT, format_utc
from review_lakehouse.schemas import TEXT, TIMESTAMP


def group_by_each(
    df: DataFrame, keys: Mapping[str, Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by each key separately, returning ``field_name``, ``field_value`` as a string, and the measures.

    Keys keep their types through the shuffle and are cast to strings only after aggregation.
    """
    field_name = coalesce(*(when(grouping(name) == 0, name) for name in keys))
    aggregated = (
        df.withColumns(dict(keys))
        .groupingSets([[name] for name in keys], *keys)
        .agg(
            field_name.alias("field_name"),
            *(measure.alias(name) for name, measure in measures.items())
        )
    )

    def cast_to_string(name: str) -> Column:
        is_timestamp = aggregated.schema[name].dataType == TIMESTAMP
        return (
            format_utc(col(name), EXACT_FORMAT)
            if is_timestamp
            else col(name).cast(TEXT)
        )

    return aggregated.select(
        "field_name",
        coalesce(*map(cast_to_string, keys)).alias("field_value"),
        *measures
    )
