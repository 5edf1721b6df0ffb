"""Generate synthetic customer data for reviewers, so the layers can be built without real PII."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    get,
    lit,
    pmod,
    split,
    when,
    xxhash64,
)

from review_lakehouse.schemas import CUSTOMER, REVIEW
from review_lakehouse.sources.delimited import read_tsv, write_tsv

# Word lists for synthetic customer and city names. The two first-name lists are disjoint.
FEMALE_NAMES = (
    "Abigail Amara Beatriz Camille Daniela Eleanor Fatima Grace Hannah Ingrid Julia Keiko Laura Maya "
    "Nadia Olivia Priya Rosa Sofia Teresa Uma Valerie Wendy Yolanda Zoe"
).split()
MALE_NAMES = (
    "Aaron Andre Benjamin Carlos Daniel Edward Felix George Hassan Isaac Javier Kenji Liam Marcus "
    "Nathan Omar Patrick Rafael Samuel Thomas Ulrich Victor Walter Xavier Zachary"
).split()
SURNAMES = (
    "Abbott Alvarez Bennett Brooks Castillo Chen Dawson Diaz Ellis Fischer Foster Gomez Gupta Hayes "
    "Hoffman Ibarra Jensen Kim Kowalski Lambert Mendoza Murphy Nakamura Nguyen Novak Okafor Ortiz Patel "
    "Quinn Reyes Rossi Schmidt Silva Tanaka Turner Underwood Vargas Walsh Young Zimmerman"
).split()
PLACE_STEMS = (
    "Alder Amber Birch Bramble Cedar Clover Elm Fern Flint Hazel Heron Juniper Lark Maple Otter Pine "
    "Raven Stone Thistle Willow"
).split()
PLACE_SUFFIXES = (
    "bridge brook bury dale field ford haven mont port ton view wick".split()
)

# Postal abbreviations for the 50 states and the District of Columbia.
US_STATES = (
    "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS MT NC ND NE NH NJ NM "
    "NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
).split()

DEFAULT_SEED = 42
_MAX_AGE_DAYS = 115 * 365


def generate_customers(
    reviews: DataFrame, seed: int = DEFAULT_SEED, as_of: date | None = None
) -> DataFrame:
    """Generate one synthetic customer per distinct reviewer, born before ``as_of`` (today by default).

    Each attribute is derived from a hash of the seed and customer ID, so it does not depend on other rows.
    """
    as_of = as_of or datetime.now(timezone.utc).date()

    def hash_to_index(salt: str, num_choices: int) -> Column:
        return pmod(
            xxhash64(lit(f"{seed}/{salt}"), "customer_id"), lit(num_choices)
        ).cast("int")

    def choose_value(salt: str, choices: Sequence[str]) -> Column:
        return get(
            split(lit(" ".join(choices)), " "), hash_to_index(salt, len(choices))
        )

    gender = choose_value("gender", ["F", "M"])
    first_name = when(gender == "F", choose_value("first", FEMALE_NAMES)).otherwise(
        choose_value("first", MALE_NAMES)
    )
    reviewers = (
        reviews.select("customer_id").filter(col("customer_id").isNotNull()).distinct()
    )
    return reviewers.select(
        "customer_id",
        concat_ws(" ", first_name, choose_value("surname", SURNAMES)).alias(
            "customer_name"
        ),
        gender.alias("gender"),
        date_sub(lit(as_of), hash_to_index("age", _MAX_AGE_DAYS) + 1)
        .cast("string")
        .alias("date_of_birth"),
        concat(
            choose_value("stem", PLACE_STEMS), choose_value("ending", PLACE_SUFFIXES)
        ).alias("city"),
        choose_value("state", US_STATES).alias("state"),
    )


def derive_customers(
    spark: SparkSession,
    source: str,
    target: str,
    seed: int = DEFAULT_SEED,
    as_of: date | None = None,
) -> DataFrame:
    """Make a gzip TSV customer export from a review export, replacing any earlier one."""
    write_tsv(generate_customers(read_tsv(spark, source, REVIEW), seed, as_of), target)
    return read_tsv(spark, target, CUSTOMER)
