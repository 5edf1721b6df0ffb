import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from review_lakehouse.functions import casts, fields, times
from review_lakehouse.functions.reviews import plain_text
from review_lakehouse.schemas import BYTES, DATE, REVIEW, TEXT, TIMESTAMP, build_schema
from review_lakehouse.sources.tables import create_dataframe
from tests.support import create_df, review, rows_of

INTEGER_CASES = {
    "4": 4,
    " 4\t": 4,
    "4.7": 4,
    "-4.7": -4,
    "4.": 4,
    "+05": 5,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    "2147483648": None,
    ".5": None,
    "1e2": None,
    "five": None,
    "": None,
    "1,200": None,
    "٣": None,
    "4\u2028": None,
}
DOUBLE_CASES = {
    "12.5": 12.5,
    " 250 ": 250.0,
    "0075": 75.0,
    "-.5": -0.5,
    "1E3": 1000.0,
    "1,200": None,
    "--": None,
    "NaN": None,
    "Infinity": None,
    "1d": None,
    "0x1p3": None,
    "": None,
}
DATE_CASES = {
    "2013-02-28": date(2013, 2, 28),
    "2013-2-8": date(2013, 2, 8),
    "2013": date(2013, 1, 1),
    "2013-7": date(2013, 7, 1),
    " 2013-02-28\n": date(2013, 2, 28),
    "2013-02-28 09:30": date(2013, 2, 28),
    "2013-02-28Tea": date(2013, 2, 28),
    "2013-02-30": None,
    "02/28/2013": None,
    "2013-02-28x": None,
    "12345": None,
    "0000-01-01": None,
    "": None,
}
ISO_DATE_CASES = {
    "1992-02-29": date(1992, 2, 29),
    "1993-02-29": None,
    "1992-2-9": None,
    " 1992-02-09": None,
    "1992": None,
}


def apply_column_function(spark, function, values, dtype=TEXT) -> dict:
    df = create_dataframe(
        spark, [[value] for value in values], build_schema(value=dtype)
    )
    return dict(rows_of(df.select("value", function(col("value")).alias("result"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (casts.to_int, INTEGER_CASES),
        (casts.to_double, DOUBLE_CASES),
        (casts.to_date, DATE_CASES),
        (casts.to_iso_date, ISO_DATE_CASES),
    ],
)
def test_casts_are_lenient_regardless_of_ansi_mode(
    spark, configure, ansi, function, expected
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert apply_column_function(spark, function, [*expected, None]) == expected | {
        None: None
    }


def test_cast_text_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        casts.cast_text(lit("1"), BYTES)


def test_invalid_utf8_replacement_matches_python(spark):
    # Deliberately malformed UTF-8: truncated, overlong and surrogate sequences.
    rng = random.Random(1)
    values = {
        bytes(rng.choices(b"A\t\x80\xbf\xc0\xc2\xe0\xa0\xed\xf0\x90\xf4\xff", k=5))
        for _ in range(500)
    }
    decoded = apply_column_function(
        spark, lambda _: fields.utf8_text("value"), values, BYTES
    )
    assert decoded == {value: value.decode(errors="replace") for value in values}


def test_join_fields_keeps_delimiters_for_null_fields(spark):
    assert rows_of(
        create_df(spark, REVIEW, [{}]).select(fields.join_fields(REVIEW.names))
    ) == [("\t" * 14,)]


def test_row_digest_distinguishes_field_boundaries_and_nulls(spark):
    rows = [
        ("a\tb", "c"),
        ("a", "b\tc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("", ""),
    ]
    df = create_dataframe(spark, rows * 2, build_schema(one=TEXT, other=TEXT))
    assert df.select(fields.row_digest(df.columns)).distinct().count() == len(rows)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_timestamps_are_formatted_in_utc_regardless_of_session_timezone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    expected = {
        datetime(2024, 3, 9, 18, 5, 59, 999_999, timezone.utc): "09/03/2024 06:05 PM",
        datetime(2024, 3, 10, 0, 0, tzinfo=timezone.utc): "10/03/2024 12:00 AM",
        datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc): "10/03/2024 02:30 AM",
        datetime(2024, 3, 10, 12, 0, tzinfo=timezone.utc): "10/03/2024 12:00 PM",
        datetime(
            1969, 12, 31, 23, 59, 59, 500_000, timezone.utc
        ): "31/12/1969 11:59 PM",
    }
    formatted = apply_column_function(
        spark,
        lambda ts: times.format_utc(ts, times.MINUTE_FORMAT),
        [*expected, None],
        TIMESTAMP,
    )
    assert formatted == expected | {None: None}
    assert apply_column_function(spark, times.utc_date, expected, TIMESTAMP) == {
        ts: ts.date() for ts in expected
    }


def test_now_treats_naive_datetime_as_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamp_df = spark.range(1).select(times.now(datetime(2024, 3, 9, 18, 5)))
    assert rows_of(timestamp_df) == [
        (datetime(2024, 3, 9, 18, 5, tzinfo=timezone.utc),)
    ]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {
        date(2022, 2, 28): 29,
        date(2022, 3, 1): 30,
        date(2024, 2, 28): 31,
        date(2024, 2, 29): 32,
        date(1992, 2, 29): 0,
        date(1992, 2, 28): None,
        None: None,
    }
    assert (
        apply_column_function(
            spark,
            lambda as_of: times.completed_years(lit(date(1992, 2, 29)), as_of),
            ages,
            DATE,
        )
        == ages
    )


def test_plain_text_drops_markup_and_treats_null_as_empty(spark):
    bodies = ["A<BR />b &amp; c < d", None, ""]
    reviews = create_df(
        spark,
        REVIEW,
        [review(review_headline="Hi", review_body=body) for body in bodies],
    )
    assert rows_of(reviews.select(plain_text())) == [
        ("hi. ",),
        ("hi. ",),
        ("hi. a b   c < d",),
    ]
