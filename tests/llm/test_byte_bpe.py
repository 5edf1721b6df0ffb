"""Test that prefix-based BPE matches tiktoken and that incremental edits match a full re-encode."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from review_lakehouse.llm import queries
from review_lakehouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    PrefixTable,
    apply_edits,
    decode_tokens,
    encode_texts,
)
from tests.llm.prose import get_physical_plan
from tests.support import get_data_folder

TEXTS = st.one_of(st.text(), st.text("ab the'ls \n\t\x1c\x85\xa0é1.=漢😀", max_size=80))
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def build_tiktoken_encoder(codec):
    ranks = {token.encode("latin-1"): rank for token, rank in codec.ranks.items()}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected(codec):
    return build_tiktoken_encoder(codec)


@HYPOTHESIS_SETTINGS
@given(text=TEXTS)
def test_encode_matches_tiktoken_and_round_trips(codec, expected, text):
    ids = codec.encode(text)
    assert ids.tolist() == expected(text) and codec.decode(ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", " ", "=", "-=", "\n", "0", "漢字", "thethe"])
def test_encodes_long_repeated_sequence(codec, expected, unit):
    assert codec.encode(unit * 5003).tolist() == expected(unit * 5003)


def test_multilingual_vocabulary_matches_tiktoken():
    codec = BytePairCodec.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    text = "Größere Übungen, 日本語のテキスト и немного русского.\n\n  <|endoftext|>"
    assert codec.encode(text).tolist() == build_tiktoken_encoder(codec)(text)


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merged = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    random_codec = BytePairCodec(
        {token: rank for rank, token in enumerate([*map(chr, range(256)), *merged])}
    )
    text = " ".join(
        "".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(50)
    ).replace(" a", "\na")
    assert random_codec.encode(text).tolist() == build_tiktoken_encoder(random_codec)(
        text
    )


def test_prefix_table_grows_incrementally_and_encodes_every_prefix(codec, expected):
    table = PrefixTable(codec)
    piece = "internationalisationsthereafter"
    for length in range(1, len(piece) + 1):
        before = list(table.last)
        assert [
            codec.ranks[token] for token in table.change_to(piece[:length]).tokens()
        ] == expected(piece[:length])
        assert table.last[:-1] == before


@HYPOTHESIS_SETTINGS
@given(
    text=TEXTS, replacement=TEXTS, start=st.integers(0, 60), length=st.integers(0, 10)
)
def test_edit_matches_full_reencode(codec, expected, text, replacement, start, length):
    edited_ids = codec.edit(codec.encode(text), start, start + length, replacement)
    assert edited_ids.tolist() == expected(
        text[:start] + replacement + text[start + length :]
    )


def test_edit_reencodes_only_affected_span(codec, monkeypatch):
    ids = codec.encode("one two three four five six")
    original_encode = codec.encode
    encode_calls = []
    monkeypatch.setattr(
        codec, "encode", lambda text: encode_calls.append(text) or original_encode(text)
    )
    codec.edit(ids, 10, 11, "XX")
    assert encode_calls == [" thXXee"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({"a": 0})


def test_round_trips_edge_case_rows(spark, codec, expected):
    texts = [None, "", "same", "same", "<|endoftext|>", "long text " * 50_000]
    documents = spark.createDataFrame(
        [(text, 1, 2) for text in texts], "text string, token_ids int, decoded int"
    )
    result = decode_tokens(encode_texts(documents, codec), codec)
    assert result.collect() == [
        (text, expected(text or ""), (text or "").encode()) for text in texts
    ]
    assert encode_texts(documents.limit(0), codec).collect() == []


def test_invalid_bytes_and_unknown_ids_become_replacement_character(
    spark, codec, expected
):
    invalid_utf8_df = spark.sql("SELECT cast(x'61FF' AS string) AS text")
    assert encode_texts(invalid_utf8_df, codec).first().token_ids == expected("a�")
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -5, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded.decode() for row in decode_tokens(ids_df, codec).collect()] == [
        "",
        "a���",
    ]


def test_applies_edits_and_appends_to_stored_token_ids(spark, codec, expected):
    rows = [
        ("The quick fox", [(4, 9, "slow"), (None, None, "es"), (None, None, " ran")]),
        ("kept", None),
        (None, [None, (5, 2, "new"), (0, 1, None)]),
    ]
    documents = spark.createDataFrame(
        rows, "text string, edits array<struct<start int, end int, replacement string>>"
    )
    edited = apply_edits(encode_texts(documents, codec), codec).collect()
    assert [row.token_ids for row in edited] == [
        expected(text) for text in ("The slow foxes ran", "kept", "ew")
    ]


def test_token_digests_query_matches_reference(spark, expected):
    documents = queries.read_corpus_table(
        spark, get_data_folder("sf0.001"), "documents"
    )
    expected_rows = {
        (
            row.doc_id,
            len(ids),
            *(
                sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, ids)), row.text)
            ),
        )
        for row in documents.collect()
        for ids in [expected(row.text)]
    }
    result = queries.token_digests(spark, get_data_folder("sf0.001"))
    assert get_physical_plan(result).count("encode(") == 1
    assert set(result.collect()) == expected_rows
