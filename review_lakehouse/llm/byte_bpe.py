"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when
re-encoded in isolation. So exactly one of the tokens ending at a given byte is compatible with the last
token of the preceding prefix. Storing that token for every prefix encodes a piece of any length in one
left-to-right pass, and the entries before a change stay valid when the piece is extended or edited.

Bytes are represented as Latin-1 strings, one character per byte.
"""

import base64
import os
from array import array
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import islice
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from review_lakehouse.llm.expressions import sanitize_text
from review_lakehouse.llm.workers import prepare_workers, iter_strings

# Pre-tokenization pattern that splits text into pieces. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_PIECE_REGEX = regex.compile(SPLIT_PATTERN)
# SPLIT_PATTERN always splits where whitespace follows non-whitespace, regardless of context.
_NEXT_CUT = regex.compile(r"\S\s")
_PREVIOUS_CUT = regex.compile(r"(?r)\S\s")
_MAX_VOCABULARY_SIZE = 1 << 20
_PIECES_PER_BATCH = 100_000
_CACHE_ENTRIES = 150_000


class BytePairCodec:
    """BPE encoder and decoder backed by a table of merge ranks, which are also the token ids."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        if len(ranks) > _MAX_VOCABULARY_SIZE or any(
            chr(byte) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary needs all 256 bytes and at most {_MAX_VOCABULARY_SIZE} tokens"
            )
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.longest = max(map(len, ranks))
        self.may_follow = lru_cache(_CACHE_ENTRIES)(self._may_follow)
        self._packed_ids: dict[str, bytes] = {}
        self._table = PrefixTable(self)

    def __reduce__(self):
        return type(self), (self.ranks,)

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairCodec":
        """Load a ``.tiktoken`` file, defaulting to ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as ranks_file:
            entries = filter(None, map(bytes.split, ranks_file))
            return cls(
                {
                    base64.b64decode(token).decode("latin-1"): int(rank)
                    for token, rank in entries
                }
            )

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast the codec. Each worker reuses the vocabulary and its caches across tasks."""
        prepare_workers(spark)
        return spark.sparkContext.broadcast(self)

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Encode each text to token ids, in batches because pieces use far more memory than the raw text."""
        encoded, splits, piece_count = [], [], 0
        for text in texts:
            splits.append(_PIECE_REGEX.findall(text, concurrent=False))
            piece_count += len(splits[-1])
            if piece_count >= _PIECES_PER_BATCH:
                encoded += self._encode_splits(splits)
                splits, piece_count = [], 0
        return encoded + self._encode_splits(splits)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.spellings.__getitem__, ids))

    def edit(
        self, ids: np.ndarray, start: int, end: int, replacement: str
    ) -> np.ndarray:
        """Return the token ids after replacing ``text[start:end]``, re-encoding only the words around the edit."""
        text = self.decode(ids).decode()
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        before = _PREVIOUS_CUT.search(text, 0, start)
        after = _NEXT_CUT.search(text, end)
        left = before.start() + 1 if before else 0
        right = after.start() + 1 if after else len(text)
        token_ends = np.cumsum([len(self.spellings[token_id]) for token_id in ids])
        first, last = np.searchsorted(
            token_ends,
            [len(text[:pos].encode()) for pos in (left, right)],
            side="right",
        )
        return np.concatenate(
            [
                ids[:first],
                self.encode(text[left:start] + replacement + text[end:right]),
                ids[last:],
            ]
        )

    @cached_property
    def spellings(self) -> list[bytes]:
        """Token bytes indexed by id. Unused ids and one extra trailing entry map to U+FFFD."""
        token_bytes = ["�".encode()] * (self.size + 1)
        for token, rank in self.ranks.items():
            token_bytes[rank] = token.encode("latin-1")
        return token_bytes

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds the tokens ending at each byte."""
        automaton = ahocorasick.Automaton()
        for token in self.ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    def _encode_splits(self, splits: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """Encode pre-tokenized texts. Uncached pieces are sorted so that each reuses the previous prefix table."""
        if len(self._packed_ids) > _CACHE_ENTRIES:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            self._packed_ids = dict(
                islice(self._packed_ids.items(), _CACHE_ENTRIES * 3 // 4)
            )
        cache = self._packed_ids
        for piece in sorted(set().union(*splits).difference(cache)):
            cache[piece] = self._encode_piece(piece)
        return [
            np.frombuffer(b"".join(map(cache.__getitem__, pieces)), dtype=np.int32)
            for pieces in splits
        ]

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece to packed ids. A piece in the vocabulary is one token, even if no merges produce it."""
        piece = piece.encode().decode("latin-1")
        tokens = (
            [piece] if piece in self.ranks else self._table.change_to(piece).tokens()
        )
        return array("i", map(self.ranks.__getitem__, tokens)).tobytes()

    def _may_follow(self, previous: str, token: str) -> bool:
        """Check whether merging the pair's bytes, lowest rank first, reproduces it. ``previous`` may be empty."""
        get_rank = self.ranks.get
        parts = list(previous + token)
        ranks = [get_rank(left + right, inf) for left, right in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) < inf:
            idx = ranks.index(min_rank)
            parts[idx] += parts.pop(idx + 1)
            del ranks[idx]
            if idx > 0:
                ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], inf)
            if idx < len(ranks):
                ranks[idx] = get_rank(parts[idx] + parts[idx + 1], inf)
        return parts == ([previous, token] if previous else [token])


class PrefixTable:
    """Dynamic programming table for one piece: ``last[n]`` is the last token encoding its first ``n`` bytes."""

    def __init__(self, codec: BytePairCodec) -> None:
        self.codec = codec
        self.piece = ""
        self.last = [""]

    def change_to(self, piece: str) -> "PrefixTable":
        """Update the table for ``piece``, reusing the entries of the prefix shared with the previous piece."""
        last = self.last
        may_follow = self.codec.may_follow
        del last[len(os.path.commonprefix([self.piece, piece])) + 1 :]
        self.piece = piece
        for end, token in self.codec.matcher.iter(
            piece, max(0, len(last) - 1 - self.codec.longest)
        ):
            if end + 1 == len(last) and may_follow(last[-len(token)], token):
                last.append(token)
        return self

    def tokens(self) -> list[str]:
        tokens, length = [], len(self.piece)
        while length:
            tokens.append(self.last[length])
            length -= len(tokens[-1])
        return tokens[::-1]


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Special tokens are encoded as ordinary text."""
    codec_bc = codec.share(documents.sparkSession)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return _to_list_array(codec_bc.value.encode_all(iter_strings(texts)))

    return documents.withColumn("token_ids", encode_udf(sanitize_text(text)))


def decode_tokens(
    encoded: DataFrame, codec: BytePairCodec, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a binary ``decoded`` column. Null arrays decode to empty bytes, and null or unknown ids to U+FFFD."""
    codec_bc = codec.share(encoded.sparkSession)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, codec_bc.value)

    return encoded.withColumn("decoded", decode_udf(_token_ids_or_empty(token_ids)))


def encode_and_decode(
    documents: DataFrame, codec: BytePairCodec, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens`, using one Python worker instead of two."""
    codec_bc = codec.share(documents.sparkSession)

    @arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = _to_list_array(codec_bc.value.encode_all(iter_strings(texts)))
        return pa.StructArray.from_arrays(
            [ids, _decode_id_lists(ids, codec_bc.value)], ["token_ids", "decoded"]
        )

    result = round_trip_udf(sanitize_text(text))
    return documents.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def apply_edits(
    encoded: DataFrame,
    codec: BytePairCodec,
    edits: str = "edits",
    token_ids: str = "token_ids",
) -> DataFrame:
    """Incrementally update the token ids from :func:`encode_texts` to reflect text edits.

    ``edits`` is an array of (``start``, ``end``, ``replacement``), applied in order, with offsets in code
    points. An offset that is null or past the end means the end, so a replacement alone is an append. A null
    array is a no-op, and a null replacement deletes the range. The result equals encoding the edited text.
    """
    codec_bc = codec.share(encoded.sparkSession)

    def edit_row(ids: np.ndarray, ops: Sequence[dict | None]) -> np.ndarray:
        for op in filter(None, ops):
            start, end = (
                inf if op[bound] is None else op[bound] for bound in ("start", "end")
            )
            ids = codec_bc.value.edit(ids, start, end, op["replacement"] or "")
        return ids

    @arrow_udf("array<int>")
    def edit_udf(id_lists: pa.Array, op_lists: pa.Array) -> pa.Array:
        return _to_list_array(
            [
                edit_row(ids.values.to_numpy(), ops.as_py() or ())
                for ids, ops in zip(id_lists, op_lists)
            ]
        )

    return encoded.withColumn(
        token_ids, edit_udf(_token_ids_or_empty(token_ids), edits)
    )


def _token_ids_or_empty(column: str) -> Column:
    return coalesce(col(column), F.array()).cast("array<int>")


def _decode_id_lists(id_lists: pa.ListArray, codec: BytePairCodec) -> pa.Array:
    ids = id_lists.values.fill_null(-1).to_numpy().view(np.uint32).clip(max=codec.size)
    token_bytes = pa.array(codec.spellings, pa.binary()).take(ids)
    return pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, token_bytes), b"")


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int32), *arrays])
    )
