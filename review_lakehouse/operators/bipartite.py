"""Message passing over a static bipartite graph for iterative scoring algorithms."""

from pyspark.sql import DataFrame

from review_lakehouse.operators.joins import HotKeys
from review_lakehouse.operators.sizing import fits_in_broadcast


class BipartiteGraph:
    """A bipartite graph whose edges are pre-partitioned so that each iteration moves only node values.

    A layout is the edge table salted, partitioned and sorted by one side. It is built lazily and cached
    until the ``with`` block exits. ``edges`` should be materialized, so that cached partitions can be
    recomputed from storage after an executor is lost.
    """

    def __init__(self, edges: DataFrame, left: str, right: str) -> None:
        self._links = edges
        self._opposite = {left: right, right: left}
        self._layouts: dict[str, tuple[DataFrame, HotKeys]] = {}

    def __enter__(self) -> "BipartiteGraph":
        return self

    def __exit__(self, *exc_info) -> None:
        for layout, _ in self._layouts.values():
            layout.unpersist()

    def attach(self, node_values: DataFrame, side: str) -> DataFrame:
        """Join one side's node values to their edges, ready to be grouped by the other side.

        If the values fit in a broadcast, join them to the edges partitioned by the other side, so the
        grouping needs no shuffle. Otherwise, sort-merge join them to the edges partitioned by ``side``.
        """
        if fits_in_broadcast(node_values):
            layout, _ = self._layout(self._opposite[side])
            return layout.join(node_values.hint("broadcast"), side)
        layout, hot_keys = self._layout(side)
        return layout.join(
            hot_keys.replicate(node_values, [side]).hint("merge"),
            hot_keys.join_keys([side]),
        )

    def _layout(self, side: str) -> tuple[DataFrame, HotKeys]:
        if side not in self._layouts:
            hot_keys = HotKeys.find(self._links, [side])
            keys = hot_keys.join_keys([side])
            layout = (
                hot_keys.split(self._links, [side])
                .repartition(*keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
            self._layouts[side] = (layout, hot_keys)
            # Populate the cache now, since Spark only knows a cached table's partitioning after that.
            layout.count()
        return self._layouts[side]
