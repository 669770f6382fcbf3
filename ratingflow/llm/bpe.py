"""Byte-pair encoding and decoding for texts of any length, using a tree merge for long texts.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded in parallel
tasks and merged bottom-up. A split only affects nearby tokens, so a window around each boundary is
re-encoded, doubling in size until its tokens match those of both halves.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingflow.functions.batches import to_list_array
from ratingflow.llm.corpus import (
    split_batches,
    map_and_release,
    partition_count,
    get_document_texts,
    weighted_slices,
)

EncodeFn = Callable[[str], np.ndarray]
DecodeFn = Callable[[pa.ListArray], pa.Array]

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 48
_MIN_MATCHING_TOKENS = 4
_CHUNK_SIZE = 1 << 20
_LEAF_SCHEMA = "doc_id long, leaf long, text string"
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"


class EncodedChunk(NamedTuple):
    """A text chunk and its token ids when encoded without surrounding context."""

    text: str
    ids: np.ndarray


class Encoder:
    """Encodes text to token ids using the ``tokenizers`` library, with truncation and padding disabled."""

    def __init__(self, tokenizer_json: str, drops_spaces: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        # The boundary window must be large enough for any added token, since those are matched whole.
        self.first_reach = max(
            [32, *(2 * len(token.content) for token in added_tokens)]
        )
        self._encode = partial(_encode_text, self.tokenizer)
        self._words = _WordTokenCache(self._encode) if drops_spaces else None

    def __call__(self, text: str) -> np.ndarray:
        if self._words is None:
            return self._encode(text)
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)


class _WordTokenCache(dict):
    """A bounded cache of packed token ids per word. Evicts the most recently inserted half when full."""

    def __init__(self, encode_fn: EncodeFn):
        self._encode = encode_fn

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word).tobytes()
        if len(self) == _WORD_CACHE_SIZE:
            for _ in range(_WORD_CACHE_SIZE // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


@dataclass
class Codec:
    """A tokenizer definition, loaded lazily and shared by the encoder and decoder.

    When broadcast, it is reused across tasks and released once the worker moves on to unrelated work.
    """

    definition: bytes
    drops_spaces: bool

    @classmethod
    def shared(
        cls, spark: SparkSession, tokenizer_file: str, drops_spaces: bool = False
    ) -> Broadcast:
        return spark.sparkContext.broadcast(
            cls(Path(tokenizer_file).read_bytes(), drops_spaces)
        )

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition.decode(), self.drops_spaces)

    @cached_property
    def decoder(self) -> DecodeFn:
        return _build_decoder(self.encoder.tokenizer)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = 16_384,
    drops_spaces: bool = False,
    and_decode: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each full text, matching the tokenizer without adding special tokens.

    Texts longer than ``leaf_chars`` characters are recursively split into leaves of at most that size. Shorter
    texts are encoded directly, without a shuffle. Set ``drops_spaces`` for a tokenizer that discards spaces and
    newlines and never merges across them: token ids are then cached per word on each worker. ``and_decode``
    computes the result of `decode` in the same Python worker, avoiding a second worker per task.

    Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Rows with a null doc_id
    are dropped, the rest are deduplicated by doc_id, and other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    codec = Codec.shared(docs.sparkSession, tokenizer_file, drops_spaces)
    n_partitions = partition_count(docs.sparkSession)

    def split_into_leaves(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                leaves = list(split_recursively(text.as_py(), leaf_chars))
                leaf_indices = np.arange(len(leaves))
                yield pa.record_batch(
                    {
                        "doc_id": pa.repeat(doc_id, len(leaves)),
                        "leaf": leaf_indices,
                        "text": leaves,
                    }
                )

    def build_output(doc_ids: pa.Array, token_ids: pa.ListArray) -> pa.RecordBatch:
        batch = pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})
        return (
            batch.append_column("decoded", codec.value.decoder(token_ids))
            if and_decode
            else batch
        )

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.value.encoder
        for batch in split_batches(batches, "text", _CHUNK_SIZE):
            ids = _to_token_id_lists(
                [encoder(text) for text in batch["text"].to_pylist()]
            )
            yield (
                batch.append_column("token_ids", ids)
                if "leaf" in batch.column_names
                else build_output(batch["doc_id"], ids)
            )

    def merge_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.value.encoder
        for batch in batches:
            for row, leaves in enumerate(batch["leaves"]):
                chunks = [
                    EncodedChunk(
                        leaf["text"].as_py(), leaf["token_ids"].values.to_numpy()
                    )
                    for leaf in leaves
                ]
                merged = merge_encoded_chunks(chunks, encoder, encoder.first_reach)
                yield build_output(
                    batch["doc_id"][row : row + 1], _to_token_id_lists([merged.ids])
                )

    texts = get_document_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    is_long = F.length("text") > leaf_chars
    result_schema = _DECODED_SCHEMA if and_decode else _ENCODED_SCHEMA
    leaves = map_and_release(
        texts.filter(is_long), split_into_leaves, _LEAF_SCHEMA
    ).repartition(n_partitions, "doc_id", "leaf")
    encoded = map_and_release(
        leaves, encode_leaves, f"{_LEAF_SCHEMA}, token_ids array<int>"
    )
    leaves_by_doc = encoded.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(leaf, text, token_ids))) AS leaves")
    )
    encoded_short_docs = map_and_release(
        texts.filter(~is_long), encode_leaves, result_schema
    )
    return encoded_short_docs.union(
        map_and_release(leaves_by_doc, merge_leaves, result_schema)
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text for every row, preserving special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    codec = Codec.shared(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = codec.value.decoder
        for batch in batches:
            for row_slice in weighted_slices(
                batch["token_ids"].value_lengths().to_numpy(), _CHUNK_SIZE // 4
            ):
                yield batch[row_slice].append_column(
                    "decoded", decoder(batch["token_ids"][row_slice])
                )

    tokens_df = encoded.selectExpr(
        "bigint(doc_id)",
        "coalesce(CAST(token_ids AS array<int>), array()) AS token_ids",
    )
    return map_and_release(tokens_df, decode_batches, _DECODED_SCHEMA)


def split_recursively(text: str, leaf_chars: int) -> Iterator[str]:
    middle = _skip_combining_marks(text, len(text) // 2, 1)
    if len(text) <= leaf_chars or middle == len(text):
        yield text
    else:
        yield from split_recursively(text[:middle], leaf_chars)
        yield from split_recursively(text[middle:], leaf_chars)


def merge_encoded_chunks(
    chunks: Sequence[EncodedChunk], encoder: EncodeFn, radius: int
) -> EncodedChunk:
    """Merge adjacent chunks pairwise using a balanced tree reduction."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_encoded_chunks(chunks[:middle], encoder, radius)
    right = merge_encoded_chunks(chunks[middle:], encoder, radius)
    while (ids := _merge_at_boundary(left, right, encoder, radius)) is None:
        radius *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedChunk, right: EncodedChunk, encoder: EncodeFn, radius: int
) -> np.ndarray | None:
    """Return the ids of the concatenated text, or None if ``radius`` characters of context per side are too few.

    The window's left half, encoded alone, shares its start with the window and its end with ``left``. Where
    it matches both, they have the same tokens at the same position, so the sequences can be spliced there.
    """
    start = _skip_combining_marks(left.text, max(0, len(left.text) - radius), -1)
    end = _skip_combining_marks(right.text, radius, 1)
    ids_before = encoder(left.text[start:])
    ids_after = encoder(right.text[:end])
    window_ids = encoder(left.text[start:] + right.text[:end])
    prefix_len = _common_prefix_length(ids_before, window_ids)
    suffix_len = _common_prefix_length(ids_after[::-1], window_ids[prefix_len:][::-1])
    if (
        start > 0
        and prefix_len + _common_prefix_length(ids_before[::-1], left.ids[::-1])
        < len(ids_before) + _MIN_MATCHING_TOKENS
    ):
        return None
    if (
        end < len(right.text)
        and suffix_len + _common_prefix_length(ids_after, right.ids)
        < len(ids_after) + _MIN_MATCHING_TOKENS
    ):
        return None
    left_prefix = left.ids[: len(left.ids) - len(ids_before) + prefix_len]
    return np.concatenate(
        [
            left_prefix,
            window_ids[prefix_len : len(window_ids) - suffix_len],
            right.ids[len(ids_after) - suffix_len :],
        ]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _skip_combining_marks(text: str, position: int, step: int) -> int:
    """Move a split position out of a run of combining marks, which normalisation may reorder over any distance."""
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += step
    return position


def _to_token_id_lists(id_arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.array([len(ids) for ids in id_arrays]), np.concatenate(id_arrays)
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)


def _build_decoder(tokenizer: Tokenizer) -> DecodeFn:
    """Build a decode function with batched token lookup. Tokens are space-joined if the tokenizer has no decoder."""
    vocab_size = max(tokenizer.get_vocab().values()) + 1
    decoder = tokenizer.decoder
    vocabulary = pa.array(
        [*map(tokenizer.id_to_token, range(vocab_size)), None], pa.string()
    )

    def decode_lists(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().to_numpy()
        tokens = vocabulary.take(np.minimum(ids.view(np.uint32), vocab_size))
        if tokens.null_count:
            row_indices = np.repeat(np.arange(len(id_lists)), lengths)[
                tokens.is_valid().to_numpy(False)
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(row_indices, minlength=len(id_lists))
        if decoder is None:
            return pc.binary_join(to_list_array(lengths, tokens), " ")
        return pa.array(
            map(decoder.decode, to_list_array(lengths, tokens).to_pylist()), pa.string()
        )

    return decode_lists
