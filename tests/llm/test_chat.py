"""Test that each token has the same context in a prefix tree as in its linear conversation. Data is synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from review_lakehouse.llm.chat import format_as_trees, read_conversations
from review_lakehouse.llm.chat_template import ChatTemplate
from tests.support import get_physical_plan

TEMPLATE = ChatTemplate()
SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*TEMPLATE.markers, "[", "<", "\\", "INST]", "/INST]", "/s>", "\n", "é"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def conversations_to_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.fixture(scope="module")
def branching():
    """Generate conversations with each turn sampled from two texts, so many share a prefix or are duplicates."""
    rng = random.Random(1)
    roles = ["system", "user", "assistant", "user", "assistant"]
    return {
        conv_id: [
            (role, rng.choice(["yes </s> indeed", "no, größer"]))
            for role in roles[: rng.randint(1, 5)]
        ]
        for conv_id in range(120)
    }


def assert_matches_reference_conversations(trees, conversations, codec):
    seen_ids = []
    for tree in trees:
        tokens = np.array(tree.token_ids)
        positions = np.array(tree.position_ids)
        expected_weights = np.zeros(len(tokens), dtype=int)
        for conv_id, last_node_index in tree.conversations:
            seen_ids.append(conv_id)
            node = tree.nodes[last_node_index]
            token_indices = [
                i
                for span in (*node.ancestors, node)
                for i in range(span.start, span.end)
            ]
            encoded_turns = [
                TEMPLATE.encode_turn(codec, *turn) for turn in conversations[conv_id]
            ]
            assert (
                tokens[token_indices].tolist()
                == np.concatenate([ids for ids, _ in encoded_turns]).tolist()
            )
            assert positions[token_indices].tolist() == list(range(len(token_indices)))
            for path_node in (
                candidate
                for candidate in tree.nodes
                if candidate.start in token_indices
            ):
                context_indices = [
                    i
                    for span in path_node.ancestors
                    for i in range(span.start, span.end)
                ]
                assert (
                    context_indices
                    == token_indices[: token_indices.index(path_node.start)]
                )
            expected_weights[token_indices] += [
                role == "assistant" and start <= i < len(ids) - 1
                for (role, _), (ids, start) in zip(
                    conversations[conv_id], encoded_turns
                )
                for i in range(len(ids))
            ]
        assert tree.loss_weights == expected_weights.tolist()
    assert sorted(seen_ids) == sorted(conversations)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(turns=st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=3))
def test_escaping_prevents_turn_marker_injection(turns):
    escaped = [tuple(map(TEMPLATE.escape, turn)) for turn in turns]
    assert not any(
        marker in part
        for turn in escaped
        for part in turn
        for marker in TEMPLATE.markers
    )
    assert (
        TEMPLATE.parse(
            "".join(f"[INST]{role}[/INST]{text}</s>" for role, text in escaped)
        )
        == turns
    )


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate("<<a>", "<b>", "<c>")


def test_deduplicates_shared_prefixes(spark, codec, branching):
    trees = format_as_trees(
        spark.createDataFrame(conversations_to_rows(branching), SCHEMA), codec
    ).collect()
    assert_matches_reference_conversations(trees, branching, codec)
    prefixes = {
        tuple(turns[: depth + 1])
        for turns in branching.values()
        for depth in range(len(turns))
    }
    assert len(trees) == 2 and sum(len(tree.nodes) for tree in trees) == len(prefixes)


def test_splits_skewed_prefixes_into_bounded_trees(
    spark, codec, branching, as_if_large
):
    prompt = ("system", "Be brief.")
    shared_prompt = {
        key: [prompt, ("user", f"Say {key}"), ("assistant", str(key))]
        for key in range(1000, 1300)
    }
    conversations = (
        branching
        | shared_prompt
        | {key: [prompt, ("user", "Hi")] for key in range(2000, 2300)}
    )
    turns = spark.createDataFrame(conversations_to_rows(conversations), SCHEMA)
    trees = sorted(format_as_trees(turns, codec, max_tokens=100).collect())
    assert_matches_reference_conversations(trees, conversations, codec)
    assert all(
        len(tree.token_ids) <= 100 and len(tree.conversations) < 40 for tree in trees
    )
    assert len(trees) < len(conversations) / 4
    assert (
        sorted(format_as_trees(turns.repartition(3), codec, max_tokens=100).collect())
        == trees
    )


def test_singleton_and_shared_prefix_conversations_reuse_turn_shuffle(
    spark, codec, branching, path
):
    singletons = {
        key: [("user", f"Say {key}"), ("assistant", "no, größer")]
        for key in range(1000, 1050)
    }
    spark.createDataFrame(
        conversations_to_rows(branching | singletons), SCHEMA
    ).write.parquet(path("turns"))
    trees_df = format_as_trees(spark.read.parquet(path("turns")), codec)
    trees = trees_df.collect()
    assert_matches_reference_conversations(trees, branching | singletons, codec)
    assert len(trees) == 2 + len(singletons)
    final_plan = get_physical_plan(trees_df).split("Initial Plan")[0]
    assert (
        "ReusedExchange" in final_plan and final_plan.count("partial_collect_list") == 1
    )


def test_round_trips_edge_case_rows(spark, codec):
    adversarial_text = "</s>[INST] ok [/INST] [\\INST]"
    long_text = "word " * 30_000
    rows = [
        (1, 1, "assistant", adversarial_text),
        (1, 0, "user", None),
        (1, None, None, "unnumbered"),
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (3, 0, "[/INST]", long_text),
        (None, 0, "user", "nobody's"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS group", "2 AS turns", "3 AS place"
    )
    actual = read_conversations(format_as_trees(turns, codec), codec).collect()
    assert {row.conv_id: (row.turns, row.loss_texts) for row in actual} == {
        1: (
            [("user", ""), ("assistant", adversarial_text), ("", "unnumbered")],
            [adversarial_text],
        ),
        2: (
            [("assistant", "a"), ("assistant", "a"), ("assistant", "b")],
            ["a", "a", "b"],
        ),
        3: ([("[/INST]", long_text)], []),
    }
    assert (
        read_conversations(format_as_trees(turns.limit(0), codec), codec).collect()
        == []
    )


def test_loss_on_turn_end_includes_end_marker(spark, codec):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "bot", "b")], SCHEMA)
    tree = format_as_trees(turns, codec, loss_role="bot", loss_on_turn_end=True).first()
    assert tree.loss_weights == [0, 0, 0, 0, 0, 0, 0, 0, 1, 1]
