"""Test the operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from review_lakehouse.operators import cooccurrence, ranking
from review_lakehouse.operators.components import connected_components
from review_lakehouse.operators.joins import balanced_join, lookup_join
from review_lakehouse.operators.merge import merge_by_key
from review_lakehouse.operators.sampling import sample_per_group
from review_lakehouse.operators.sizing import repartition_if_small
from review_lakehouse.schemas import LONG, TEXT, build_schema
from review_lakehouse.sources.storage import materialize
from review_lakehouse.sources.tables import create_dataframe
from tests.support import assert_same_rows, in_order, get_physical_plan, rows_of


def numbers(spark, rows, *columns):
    return create_dataframe(
        spark, list(rows), build_schema(**dict.fromkeys(columns, LONG))
    )


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def many_tasks(configure, as_if_large):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )


def create_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(6_000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    fact_df = numbers(
        spark,
        [(key, 1) for key in [0] * 90 + [None] * 50 + [99] * 50 + list(range(30))],
        "key",
        "fact",
    )
    dimension_df = numbers(
        spark, [(key, 2) for key in [0, 0, None, *range(20)]], "key", "attribute"
    )
    joined_df = lookup_join(fact_df, dimension_df, ["key"], how)
    assert "_lane" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_join_matches_plain_join_with_skew_on_both_sides(
    spark, as_if_large, how
):
    left_df = numbers(
        spark,
        [(key, 1) for key in [0] * 40 + [1] * 40 + [None] * 30 + list(range(30))],
        "key",
        "fact",
    )
    right_df = numbers(
        spark,
        [(key, 2) for key in [1, 2, 77, None] * 25 + list(range(20))],
        "key",
        "attribute",
    )
    assert_same_rows(
        balanced_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


def test_lookup_join_rejects_mismatched_key_types(spark, as_if_large):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            create_skewed_df(spark, 0),
            spark.range(9).selectExpr("int(id) AS key"),
            ["key"],
        )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, many_tasks, hot_key):
    fact_df = create_skewed_df(spark, hot_key)
    dimension_df = spark.range(6_000).toDF("key")
    assert get_max_partition_share(fact_df.join(dimension_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_share(lookup_join(fact_df, dimension_df, ["key"], "left"))
        < 0.1
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_duplicate_rows_are_salted_by_file_position(
    spark, many_tasks, path, file_format
):
    create_skewed_df(spark, 0).coalesce(
        1 if file_format == "parquet" else 32
    ).write.save(path("facts"), file_format)
    joined_df = lookup_join(
        spark.read.load(path("facts"), file_format),
        spark.range(6_000).toDF("key"),
        ["key"],
    )
    assert joined_df.columns == [
        "key"
    ] and "SPARK_PARTITION_ID" not in get_physical_plan(joined_df)
    assert joined_df.count() == 6_000 and get_max_partition_share(joined_df) < 0.1


def test_balanced_join_distributes_right_side_hot_key_across_partitions(
    spark, many_tasks
):
    joined_df = balanced_join(
        spark.range(6_000).toDF("key"), create_skewed_df(spark, 0), ["key"], "left"
    )
    assert get_max_partition_share(joined_df) < 0.1


@pytest.mark.parametrize(("files", "shuffled"), [(1, True), (16, False)])
def test_small_table_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, files, shuffled
):
    if not 3 <= spark.sparkContext.defaultParallelism <= 16:
        pytest.skip("needs a few cores")
    materialized_df = materialize(spark.range(10_000, numPartitions=files), "numbers")
    assert (
        "Exchange"
        in get_physical_plan(repartition_if_small(materialized_df, bytes_per_task=100))
    ) == shuffled


def test_global_row_number_is_consecutive_and_balanced_with_many_ties(
    spark, many_tasks
):
    rng = random.Random(5)
    values = [rng.choice([None, 7, rng.randrange(500)]) for _ in range(2_000)]
    materialized_df = materialize(
        numbers(spark, zip(values), "value").repartition(8), "values"
    )
    numbered_df = ranking.add_global_row_number(materialized_df, ["value"], ["value"])
    assert rows_of(numbered_df) == [
        (row_number, value)
        for row_number, (value,) in enumerate(in_order(zip(values)), start=1)
    ]
    slice_counts_df = (
        spark.read.parquet(*numbered_df.inputFiles()).groupBy("slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < len(values) / 6


@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("fold", [max, sum])
def test_preceding_aggregate_spans_block_boundaries(spark, fold, levels):
    rng = random.Random(6)
    rows = [
        (group, position, rng.randrange(900))
        for group in (1, None)
        for position in rng.sample(range(-99, 400), 150)
    ]
    preceding_values = [
        [
            value
            for group, position, value in rows
            if group == row[0] and position < row[1]
        ]
        for row in rows
    ]
    expected = [
        (*row, fold(values) if values else None)
        for row, values in zip(rows, preceding_values)
    ]
    df = numbers(spark, rows, "group", "position", "value")
    result_df = ranking.add_preceding_aggregate(
        df, fold.__name__, "value", ["group"], "position", block_bits=3, levels=levels
    )
    assert rows_of(result_df) == in_order(expected)


def test_merge_distinguishes_null_values_from_missing_rows(spark):
    target_df = numbers(
        spark, [(1, None), (2, None), (3, 5), (3, 4), (4, 5)], "key", "value"
    )
    source_df = numbers(
        spark, [(2, None), (3, 5), (3, None), (4, None), (5, None)], "key", "value"
    )
    assert rows_of(merge_by_key(target_df, source_df, "key", ["value"])) == [
        (1, None, "retained"),
        (2, None, "unchanged"),
        (3, 5, "unchanged"),
        (4, None, "updated"),
        (5, None, "inserted"),
    ]


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark):
    rows = (
        [(group, value % 40) for group in (1, None) for value in range(100)]
        + [(2, 0)] * 3
        + [(3, 0)] * 50
    )

    def draw_sample(rows, num_partitions, seed):
        return rows_of(
            sample_per_group(
                numbers(spark, rows, "group", "value").repartition(num_partitions),
                "group",
                10,
                seed,
            )
        )

    sample = draw_sample(rows, num_partitions=1, seed=42)
    assert Counter(group for group, _ in sample) == {
        1: 10,
        None: 10,
        2: 3,
        3: 10,
    } and Counter(sample) <= Counter(rows)
    assert (
        sample
        == draw_sample(rows[::-1], num_partitions=5, seed=42)
        != draw_sample(rows, num_partitions=1, seed=43)
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    num_groups, values = 2_000, [0] * 6 + [1, 1, 2, 3]
    df = numbers(
        spark,
        [(group, value) for group in range(num_groups) for value in values],
        "group",
        "value",
    )
    sampled_counts = Counter(
        value for _, value in rows_of(sample_per_group(df, "group", 3, seed=1))
    )
    assert dict(sampled_counts) == pytest.approx(
        {value: 0.3 * num_groups * values.count(value) for value in values}, rel=0.12
    )


def test_connected_components_handles_long_chain_star_and_isolated_edges(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1_099, leaf) for leaf in range(1_000, 1_099))]
    edges += [(2_001, 2_000), (2_000, 2_001), (3_000, 3_000), (4_000, None)]
    expected_roots = (
        {node: 0 for node in range(1, 300)}
        | {node: 1_000 for node in range(1_001, 1_100)}
        | {2_001: 2_000}
    )
    assert rows_of(
        connected_components(numbers(spark, edges, "one", "other"))
    ) == sorted(expected_roots.items())


def brute_force_top_cooccurrences(
    baskets: list[set], k: int, min_shared: int
) -> list[tuple]:
    neighbors = defaultdict(list)
    for (item, neighbor), count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        if count >= min_shared:
            neighbors[item].append((-count, neighbor))
    return sorted(
        (item, rank, neighbor, -negated_count)
        for item, candidates in neighbors.items()
        for rank, (negated_count, neighbor) in enumerate(
            sorted(candidates)[:k], start=1
        )
    )


def create_basket_items_df(spark, baskets: list[set]):
    rows = [(f"b{i}", item) for i, basket in enumerate(baskets) for item in basket]
    return create_dataframe(spark, rows, build_schema(basket=TEXT, item=LONG))


@pytest.mark.parametrize(
    ("more_wide", "k", "min_shared"), [(0, 3, 2), (0, 2, 1), (57, 1, 2), (58, 3, 2)]
)
def test_top_cooccurrences_are_exact_for_mixed_basket_sizes(
    spark, as_if_large, configure, more_wide, k, min_shared
):
    configure({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(k)
    # Cover the bitmask boundary: 64 wide baskets fit, but 65 do not.
    sizes = [1, 2, 3, 4, 5] * 20 + [8, 12, 15, 19, 60, 70, 90] + [6] * more_wide
    baskets = [set(rng.sample(range(90), size)) for size in sizes]
    result_df = cooccurrence.top_cooccurring_items(
        create_basket_items_df(spark, baskets), k, min_shared, narrow_items=5
    )
    assert rows_of(result_df) == brute_force_top_cooccurrences(baskets, k, min_shared)


def test_pair_generation_prunes_items_that_wide_baskets_cannot_improve(
    spark, monkeypatch
):
    """All but the last two items share more narrow baskets with one neighbor than they have wide baskets."""
    rng = random.Random(3)
    original_pair_counts = cooccurrence._pair_counts
    pairs_per_call = []
    baskets = [{item, item + 1} for item in range(0, 98, 2)] * 9
    baskets += [
        {*rng.sample(range(100), 50), *range(1000 * i, 1000 * i + 50)}
        for i in range(1, 9)
    ]

    def spy_pair_counts(basket_items_df, blocks):
        pairs_per_call.append(original_pair_counts(basket_items_df, blocks).count())
        return original_pair_counts(basket_items_df, blocks)

    monkeypatch.setattr(cooccurrence, "_pair_counts", spy_pair_counts)
    result_df = cooccurrence.top_cooccurring_items(
        create_basket_items_df(spark, baskets), k=1, narrow_items=20
    )
    assert (
        rows_of(result_df) == brute_force_top_cooccurrences(baskets, 1, 2)
        and sum(pairs_per_call) <= 49 + 2 * 100
    )


def test_very_large_baskets_avoid_pair_explosion(spark):
    # Generating every item pair for these baskets would produce five billion rows.
    size = 50_000
    baskets = [set(range(size)), set(range(size)), {size - 2, size - 1}]
    result_df = cooccurrence.top_cooccurring_items(
        create_basket_items_df(spark, baskets), k=2
    )
    expected = {item: [(0, 2), (1, 2)] for item in range(size)} | {
        0: [(1, 2), (2, 2)],
        1: [(0, 2), (2, 2)],
    }
    expected |= {size - 2: [(size - 1, 3), (0, 2)], size - 1: [(size - 2, 3), (0, 2)]}
    assert rows_of(result_df) == [
        (item, rank, *pair)
        for item, pairs in expected.items()
        for rank, pair in enumerate(pairs, 1)
    ]
