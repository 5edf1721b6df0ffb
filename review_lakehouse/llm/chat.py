"""Pack conversations into prefix trees so that a model processes shared turns only once.

Each node is a turn, and nodes are laid out depth-first in one token sequence. Each token keeps its position
id from the original conversation, and each node lists the intervals of its ancestors. Attending to those
intervals, and causally within the node, gives a token the same context as in the unpacked conversation.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from review_lakehouse.llm.byte_bpe import BytePairCodec
from review_lakehouse.llm.chat_template import ChatTemplate
from review_lakehouse.llm.expressions import sanitize_text
from review_lakehouse.operators.joins import lookup_join
from review_lakehouse.sources.storage import materialize

TREE_SCHEMA = """
    tree_id bigint, token_ids array<int>, position_ids array<int>, loss_weights array<int>,
    nodes array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, last_node: int>>"""
CONVERSATION_SCHEMA = """
    conv_id bigint, tree_id bigint, formatted string,
    turns array<struct<role: string, text: string>>, loss_texts array<string>"""

# Approximate shuffle group size, in bytes per token of tree capacity: enough for a few trees.
_GROUP_BYTES_PER_TOKEN = 8
_MARKER_BYTES = 16
_ROWS_PER_BATCH = 128

Turn = tuple[str, str]


@dataclass
class _Node:
    turn: Turn
    ids: np.ndarray
    text_start: int
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    """Prefix tree built depth-first from sorted conversations. ``branch`` is the latest conversation's path."""

    nodes: list[_Node] = field(default_factory=list)
    branch: list[int] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_nodes(self, turns: Sequence[Turn]) -> list[_Node]:
        prefix = []
        for node_idx, turn in zip(self.branch, turns):
            if self.nodes[node_idx].turn != turn:
                break
            prefix.append(self.nodes[node_idx])
        return prefix

    def add(
        self,
        conv_id: int,
        depth: int,
        new_turns: Iterable[tuple[Turn, np.ndarray, int]],
    ) -> None:
        """Add a conversation that diverges from the previous one after ``depth`` turns."""
        del self.branch[depth:]
        for turn, ids, text_start in new_turns:
            parent = self.nodes[self.branch[-1]] if self.branch else None
            position, ancestors = (
                (parent.position + len(parent.ids), parent.lineage())
                if parent
                else (0, [])
            )
            self.nodes.append(
                _Node(turn, ids, text_start, self.size, position, ancestors)
            )
            self.branch.append(len(self.nodes) - 1)
        for node_idx in self.branch:
            self.nodes[node_idx].conversations += 1
        self.conversations.append((conv_id, self.branch[-1]))

    def as_row(self, loss_role: str, loss_on_turn_end: bool) -> dict:
        weights = np.zeros(self.size, dtype=np.int32)
        positions = np.arange(self.size, dtype=np.int32)
        for node in self.nodes:
            positions[node.start : node.end] += node.position - node.start
            if node.turn[0] == loss_role:
                weights[
                    node.start + node.text_start : node.end - (not loss_on_turn_end)
                ] = node.conversations
        return {
            "tree_id": min(conv_id for conv_id, _ in self.conversations),
            "token_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": [(node.start, node.end, node.ancestors) for node in self.nodes],
            "conversations": self.conversations,
        }


def format_as_trees(
    turns: DataFrame,
    codec: BytePairCodec,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    loss_role: str = "assistant",
    loss_on_turn_end: bool = False,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into prefix trees with ``TREE_SCHEMA``.

    Intervals are half-open. ``loss_weights`` is the number of conversations sharing the token for
    ``loss_role`` text, and 0 elsewhere. A new tree starts when adding the next conversation would exceed
    ``max_tokens``. A conversation is one training example: it is never split, and must fit in a single task.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows become repeated turns. A
    null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. The output does not
    depend on how the input is partitioned.

    Text is shuffled once to group turns by conversation. Only conversations that share their first turn with
    another are shuffled again.
    """
    codec_bc = codec.share(turns.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))
    messages_df = turns.select(
        col("conv_id").cast("bigint"),
        struct(col("turn").isNull().alias("unnumbered"), "turn").alias("place"),
        struct(
            sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
        ).alias("said"),
    )
    messages_df = messages_df.filter(col("conv_id").isNotNull())
    sorted_turns = sort_array(collect_list(struct("place", "said")))["said"]
    convs_df = messages_df.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    # Avoid an anti join, which Spark would push below the shuffle that both branches reuse.
    joined_df = convs_df.join(
        _assign_prefix_groups(messages_df, max_tokens * _GROUP_BYTES_PER_TOKEN),
        "conv_id",
        "left",
    )
    singletons_df = joined_df.filter(col("group").isNull()).withColumn(
        "group", col("conv_id")
    )
    grouped_df = joined_df.filter(col("group").isNotNull()).repartition("group")
    sorted_df = grouped_df.sortWithinPartitions(
        "group", transform("turns", lambda turn: xxhash64(turn)), "conv_id"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _build_trees(
            (row for batch in batches for row in batch.to_pylist()),
            codec_bc.value,
            template,
            max_tokens,
        )
        return _to_record_batches(
            (tree.as_row(loss_role, loss_on_turn_end) for tree in trees), schema
        )

    return singletons_df.unionByName(sorted_df).mapInArrow(pack_partition, TREE_SCHEMA)


def read_conversations(
    trees: DataFrame, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its last node and that node's ancestors, with ``CONVERSATION_SCHEMA``.

    ``formatted`` is the text rendered by the template, ``turns`` is parsed from it, and ``loss_texts`` holds
    the unescaped text of each token span with a nonzero loss weight.
    """
    codec_bc = codec.share(trees.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = template.spellings(codec_bc.value)
        tree_rows = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (row for tree in tree_rows for row in _decode_tree(tree, vocab, template)),
            schema,
        )

    projected_df = trees.select(
        "tree_id", "token_ids", "loss_weights", "nodes", "conversations"
    )
    return projected_df.mapInArrow(decode_partition, CONVERSATION_SCHEMA)


def _assign_prefix_groups(messages_df: DataFrame, group_bytes: int) -> DataFrame:
    """Assign a size-bounded ``group`` to each ``conv_id`` sharing its first turn, using only hashes and lengths.

    Conversations with the same first turn form a group. A skewed prefix with more than ``group_bytes`` of
    conversations, such as a common system prompt, is hash-bucketed by the next turn so that smaller branches
    stay together. Conversations that end at the prefix are bucketed by id.
    """
    conv_window = Window.partitionBy("conv_id")
    prefix_window = conv_window.orderBy("place", "hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_bytes = octet_length("said.text") + octet_length("said.role") + _MARKER_BYTES
    hashed_df = messages_df.select(
        "conv_id", "place", xxhash64("said").alias("hash"), turn_bytes.alias("bytes")
    )
    prefixes_df = hashed_df.withColumn(
        "depth", row_number().over(prefix_window)
    ).select(
        "conv_id",
        "depth",
        bit_xor(xxhash64("depth", "hash")).over(prefix_window).alias("prefix"),
        F.sum("bytes").over(conv_window).alias("bytes"),
    )
    prefixes_df = materialize(prefixes_df, "chat-prefixes")
    n_buckets = ceil(F.sum("bytes") / group_bytes).alias("lanes")
    shared_df = (
        prefixes_df.groupBy("prefix", "depth")
        .agg(n_buckets, count("*").alias("count"))
        .filter(col("count") > 1)
    )
    group_keys_df = materialize(
        shared_df.filter((col("depth") == 1) | (col("lanes") > 1)).drop("count"),
        "chat-trunks",
    )

    has_group_key = col("lanes").isNotNull()
    branch_points = lookup_join(
        prefixes_df, group_keys_df, ["prefix", "depth"], "left"
    ).groupBy("conv_id")
    branch_points = branch_points.agg(
        max_by("prefix", when(has_group_key, col("depth"))).alias("trunk"),
        min_by("prefix", when(~has_group_key, col("depth"))).alias("branch"),
        F.min("lanes").alias("lanes"),
    )
    bucket = pmod(coalesce("branch", xxhash64("conv_id")), col("lanes"))
    groups_df = branch_points.filter(has_group_key).select(
        "conv_id", xxhash64("trunk", bucket).alias("group")
    )
    return materialize(groups_df, "chat-groups")


def _build_trees(
    rows: Iterable[dict], codec: BytePairCodec, template: ChatTemplate, max_tokens: int
) -> Iterator[_Tree]:
    tree, group = _Tree(), None
    for row in rows:
        turns = [(message["role"], message["text"]) for message in row["turns"]]
        prefix = tree.shared_nodes(turns) if row["group"] == group else []
        new_turns = [
            (turn, *template.encode_turn(codec, *turn)) for turn in turns[len(prefix) :]
        ]
        exceeds_limit = (
            new_turns
            and tree.size + sum(len(ids) for _, ids, _ in new_turns) > max_tokens
        )
        if tree.nodes and (exceeds_limit or not prefix):
            yield tree
            tree, prefix, new_turns = (
                _Tree(),
                [],
                [(n.turn, n.ids, n.text_start) for n in prefix] + new_turns,
            )
        tree.add(row["conv_id"], len(prefix), new_turns)
        group = row["group"]
    if tree.nodes:
        yield tree


def _decode_tree(
    tree: pa.StructScalar, vocab: np.ndarray, template: ChatTemplate
) -> Iterator[dict]:
    tokens = vocab[tree["token_ids"].values.to_numpy()]
    weights = tree["loss_weights"].values.to_numpy()
    for conversation in tree["conversations"].as_py():
        node = tree["nodes"][conversation["last_node"]].as_py()
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in (*node["ancestors"], node)
            ]
        )
        formatted = b"".join(tokens[indices]).decode()
        spans = np.flatnonzero(
            np.diff(weights[indices] > 0, prepend=False, append=False)
        ).reshape(-1, 2)
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted,
            "turns": template.parse(formatted),
            "loss_texts": [
                template.unescape(b"".join(tokens[indices[start:end]]).decode())
                for start, end in spans
            ],
        }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch), schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )
