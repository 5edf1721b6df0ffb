"""Exact top-k item co-occurrence that avoids enumerating every pair in very large baskets.

Pairs are generated only for narrow baskets, at a bounded cost per basket-item link. Items in the same
set of wide baskets form an equivalence *class*: their wide-basket counts are identical, and ties are
broken by the lowest item. So only the first ``k + 1`` items of a class can be a top-k partner of an item
without also sharing a narrow basket with it. Reducing wide baskets to these representatives leaves a
much smaller instance of the same problem; a single basket of any size shrinks to ``k + 1`` items.

Two bounds prune that subproblem. An item in fewer than ``min_shared`` baskets has no partners. An item
whose k-th best count among narrow-basket partners exceeds its number of wide baskets is resolved: it is
no longer *active* (``seeks``), but can still be another item's partner. Pairs with no active item are skipped.

The width threshold grows at each recursion level, which guarantees termination. Large numbers of wide
baskets with irregular overlaps do not shrink; their pairs are eventually generated in tiles of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from review_lakehouse.operators.joins import HotKeys, lookup_join
from review_lakehouse.operators.ranking import top_k_per_group
from review_lakehouse.operators.sizing import get_shuffle_partitions
from review_lakehouse.sources.storage import materialize

NARROW_BASKET_ITEMS = 256
_WIDENING = 4
_MASK_BITS = 64


def top_cooccurring_items(
    links: DataFrame,
    k: int,
    min_shared: int = 2,
    narrow_items: int = NARROW_BASKET_ITEMS,
) -> DataFrame:
    """Return the top ``k`` partners per item (``item``, ``place``, ``partner``, ``shared``).

    Partners are ranked by descending shared basket count, then by partner.
    ``links`` must be a materialized table of distinct (basket, item) rows.
    """
    search = _CooccurrenceSearch(k, min_shared, narrow_items)
    links = links.toDF("basket", "item")
    items = links.groupBy("item").agg(
        count("*").alias("baskets"), lit(True).alias("seeks")
    )
    return search.solve(search.links_among(links, items), blocks=1)


@dataclass(frozen=True)
class _CooccurrenceSearch:
    k: int
    min_shared: int
    narrow_items: int

    def links_among(self, links: DataFrame, items: DataFrame) -> DataFrame:
        """Filter ``links`` to the ``items`` in at least ``min_shared`` baskets, and attach their ``seeks`` flag."""
        eligible = materialize(
            items.filter(col("baskets") >= self.min_shared).select("item", "seeks"),
            "items",
        )
        return materialize(
            lookup_join(links.drop("seeks"), eligible, ["item"]), "links"
        )

    def solve(self, links: DataFrame, blocks: int) -> DataFrame:
        """Run one recursion level, treating baskets of up to ``blocks * narrow_items`` items as narrow.

        All counts are exact, but the top-k lists are guaranteed only for active items.
        """
        oversized = (
            links.groupBy("basket")
            .count()
            .filter(col("count") > blocks * self.narrow_items)
        )
        wide_baskets = materialize(oversized.select("basket"), "wide-baskets")
        first_wide_ids = [row.basket for row in wide_baskets.take(_MASK_BITS + 1)]
        if not first_wide_ids:
            return self._best(_symmetrise_pairs(_pair_counts(links, blocks)))

        wide_links = materialize(
            lookup_join(links, wide_baskets, ["basket"], "left_semi"), "wide-links"
        )
        pairs = _pair_counts(
            lookup_join(links, wide_baskets, ["basket"], "left_anti"), blocks
        )
        hot_items = HotKeys.find(links, ["item"])
        if len(first_wide_ids) <= _MASK_BITS:
            classes = materialize(_mask_classes(wide_links, first_wide_ids), "classes")
            pairs = _add_wide_counts_by_bitmask(pairs, classes, hot_items)
        else:
            classes = materialize(_digest_classes(wide_links), "classes")
            pairs = _add_wide_counts_by_lookup(pairs, classes, wide_links, hot_items)

        narrow_top_k = materialize(
            self._best(_symmetrise_pairs(pairs)), "narrow-partners"
        )
        representatives = materialize(
            top_k_per_group(classes, ["class"], ["item"], self.k + 1), "delegates"
        )
        reduced_links = self.links_among(
            wide_links, self._with_seekers(representatives, classes, narrow_top_k)
        )
        inherited = _inherited_partners(
            classes, representatives, self.solve(reduced_links, blocks * _WIDENING)
        )

        # If a pair appears in both results, the narrow-basket result has the full count.
        candidates = narrow_top_k.drop("place").unionByName(inherited)
        return self._best(
            candidates.groupBy("item", "partner").agg(F.max("shared").alias("shared"))
        )

    def _with_seekers(
        self, representatives: DataFrame, classes: DataFrame, narrow_top_k: DataFrame
    ) -> DataFrame:
        """Mark the first item of a class as active if wide baskets could still improve an active member's top k."""
        kth_counts = narrow_top_k.filter(col("place") == self.k).select(
            "item", "shared"
        )
        is_unresolved = col("seeks") & (coalesce("shared", lit(0)) <= col("baskets"))
        class_flags = (
            classes.join(kth_counts, "item", "left")
            .groupBy("class")
            .agg(F.max(is_unresolved).alias("unsettled"))
        )
        return representatives.join(class_flags, "class").withColumn(
            "seeks", col("unsettled") & (col("place") == 1)
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        eligible = candidates.filter(col("shared") >= self.min_shared)
        ranked = top_k_per_group(
            eligible, ["item"], [desc("shared"), "partner"], self.k
        )
        return ranked.select("item", "place", "partner", "shared")


def _pair_counts(links: DataFrame, blocks: int) -> DataFrame:
    """Count shared baskets once per pair with an active ``item``, for baskets up to ``blocks`` times the base width.

    Items are hashed into blocks. A tile holds one basket's items from two blocks and emits only
    the pairs that span those blocks, so every pair comes from exactly one tile.
    """

    def block_id(item_col: str) -> Column:
        return pmod(F.hash(item_col), lit(blocks)) if blocks > 1 else lit(0)

    def tile_id(block_a: Column, block_b: Column) -> Column:
        return least(block_a, block_b).cast("long") * blocks + greatest(
            block_a, block_b
        )

    active_first = struct(~col("seeks"), "item")
    tiles = (
        links.withColumn("facing", explode(sequence(lit(0), lit(blocks - 1))))
        .select(
            "basket",
            "item",
            "seeks",
            tile_id(block_id("item"), col("facing")).alias("tile"),
        )
        # Set the partition count explicitly: AQE sizes tasks by their input, which is small before the explode.
        .repartition(get_shuffle_partitions(links), "basket", "tile")
        .groupBy("basket", "tile")
        .agg(
            sort_array(collect_list(active_first))["item"].alias("items"),
            count_if("seeks").alias("seekers"),
        )
    )
    return (
        tiles.select(
            "tile",
            "items",
            posexplode(F.slice("items", 1, col("seekers"))).alias("at", "item"),
        )
        .select(
            "tile",
            "item",
            explode(F.slice("items", col("at") + 2, size("items"))).alias("partner"),
        )
        .filter(tile_id(block_id("item"), block_id("partner")) == col("tile"))
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(col("partner").alias("item"), col("item").alias("partner"))
    return pairs.select(
        inline(array(struct("item", "partner"), reversed_pair)), "shared"
    )


def _mask_classes(wide_links: DataFrame, basket_ids: list) -> DataFrame:
    """Return each item's wide-basket count and its class, encoded as a bitmask of those baskets."""
    bit_index = array_position(lit(basket_ids), col("basket")).cast("int") - 1
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    return wide_links.groupBy("item", "seeks").agg(
        count("*").alias("baskets"), mask.alias("class")
    )


def _digest_classes(wide_links: DataFrame) -> DataFrame:
    """Return each item's wide-basket count and its class, encoded as a 128-bit digest of those baskets."""
    hashes = [
        bit_xor(xxhash64(lit(salt), "basket")).alias(salt) for salt in ("left", "right")
    ]
    return wide_links.groupBy("item", "seeks").agg(
        count("*").alias("baskets"), struct(*hashes).alias("class")
    )


def _join_pair_classes(
    pairs: DataFrame, classes: DataFrame, column: str, hot_items: HotKeys, how: str
) -> DataFrame:
    """Add a column of ``classes`` as ``item_<column>`` and ``partner_<column>``."""
    for key in ("item", "partner"):
        pairs = hot_items.join(
            pairs,
            classes.select("item", column).toDF(key, f"{key}_{column}"),
            [key],
            how,
        )
    return pairs


def _add_wide_counts_by_bitmask(
    pairs: DataFrame, classes: DataFrame, hot_items: HotKeys
) -> DataFrame:
    """Add shared wide baskets to each pair's count, when all wide baskets fit in a bitmask."""
    wide_count = coalesce(
        bit_count(col("item_class").bitwiseAND(col("partner_class"))), lit(0)
    )
    with_masks = _join_pair_classes(pairs, classes, "class", hot_items, "left")
    return with_masks.select(
        "item", "partner", (col("shared") + wide_count).alias("shared")
    )


def _add_wide_counts_by_lookup(
    pairs: DataFrame, classes: DataFrame, wide_links: DataFrame, hot_items: HotKeys
) -> DataFrame:
    """Add shared wide baskets to each pair's count, probing from the item with fewer wide baskets."""
    pairs = materialize(pairs, "pairs")
    with_counts = _join_pair_classes(pairs, classes, "baskets", hot_items, "inner")
    pair_items = array("item", "partner")
    pair_items = when(
        col("item_baskets") <= col("partner_baskets"), pair_items
    ).otherwise(reverse(pair_items))
    probes = with_counts.select(
        "item", "partner", pair_items[0].alias("walked"), pair_items[1].alias("sought")
    )
    candidates = hot_items.join(
        probes, wide_links.withColumnRenamed("item", "walked"), ["walked"]
    )
    matches = candidates.join(
        wide_links.withColumnRenamed("item", "sought"),
        ["basket", "sought"],
        "left_semi",
    )
    combined = pairs.unionByName(
        matches.select("item", "partner", lit(1).alias("shared"))
    )
    return combined.groupBy("item", "partner").agg(F.sum("shared").alias("shared"))


def _inherited_partners(
    classes: DataFrame, representatives: DataFrame, wide_top_k: DataFrame
) -> DataFrame:
    """Return candidate partners for each item: the first item of its class and that item's wide-basket partners."""
    leaders = representatives.filter(col("place") == 1)
    candidates = leaders.select(
        "class", col("item").alias("partner"), col("baskets").alias("shared")
    )
    candidates = candidates.unionByName(
        leaders.join(wide_top_k, "item").select(*candidates.columns)
    )
    inherited = lookup_join(classes, materialize(candidates, "offers"), ["class"])
    return inherited.filter(col("item") != col("partner")).select(
        "item", "partner", "shared"
    )
