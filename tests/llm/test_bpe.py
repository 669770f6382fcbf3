"""Test tree-merged BPE encoding against the tokenizer's own encoding of the full text."""

import gc
import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingflow.llm import bpe, jobs
from ratingflow.session import map_batches
from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_random_text,
    stored,
    table,
)

TOKENIZERS = [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
# Synthetic fragments that trigger edge cases at chunk boundaries.
FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "'s",
        "'",
        "ll",
        "!",
        "a",
        "ab",
        "the",
        "ΑΣ",
        "İ",
        "7",
        "語",
        "😀",
    ],
    *[" ", "\n", "\t", " ", "\x1c", "\0", "é", "̖", "̸", "ᄀ", "ᅡ", "ᆨ"],
]
TEXTS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 5, 70])),
    max_size=60,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@cache
def load(name, drops_spaces=False):
    path = jobs.tokenizer_path(name)
    return Tokenizer.from_file(path), bpe.Encoder(
        Path(path).read_text("utf-8"), drops_spaces
    )


def reference_round_trip(name, text):
    tokenizer, _ = load(name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return {
        "token_ids": ids,
        "decoded": tokenizer.decode(ids, skip_special_tokens=False),
    }


@pytest.mark.parametrize(("name", "drops_spaces"), TOKENIZERS)
@given(text=TEXTS, leaf_chars=st.integers(3, 150))
@settings(deadline=None, database=None, max_examples=60)
def test_merged_chunks_match_full_text_encoding(name, drops_spaces, text, leaf_chars):
    _, encoder = load(name, drops_spaces)
    leaves = [
        bpe.EncodedChunk(leaf, encoder(leaf))
        for leaf in bpe.split_recursively(text, leaf_chars)
    ]
    merged = bpe.merge_encoded_chunks(leaves, encoder, encoder.first_reach)
    assert (merged.text, merged.ids.tolist()) == (
        text,
        reference_round_trip(name, text)["token_ids"],
    )


def test_merging_text_without_spaces_reencodes_only_a_small_window():
    (_, encoder), text, window_sizes = (
        load("byte_bpe_50k.json"),
        make_random_text("unspaced", 4000).replace(" ", ""),
        [],
    )
    halves = [
        bpe.EncodedChunk(half, encoder(half))
        for half in bpe.split_recursively(text, len(text) - 1)
    ]
    merged = bpe.merge_encoded_chunks(
        halves, lambda window: window_sizes.append(len(window)) or encoder(window), 32
    )
    assert merged.ids.tolist() == encoder(text).tolist()
    assert sum(window_sizes) < 500


@pytest.mark.parametrize(("name", "drops_spaces"), TOKENIZERS)
def test_edge_case_round_trip_matches_reference_tokenizer(spark, name, drops_spaces):
    long_texts = (
        make_random_text("long", 20_000),
        "a" * 5001,
        " " * 3000,
        "".join(FRAGMENTS) * 40,
    )
    texts = dict(enumerate([None, "", " ", "Hi", *long_texts]))
    tokenizer_path = jobs.tokenizer_path(name)
    actual = collect_by_id(
        bpe.decode(
            bpe.encode(
                make_edge_case_documents(spark, texts),
                tokenizer_path,
                500,
                drops_spaces,
            ),
            tokenizer_path,
        )
    )
    assert actual == {
        doc_id: reference_round_trip(name, text) for doc_id, text in texts.items()
    }
    assert drops_spaces or all(
        row["decoded"] == (texts[doc_id] or "") for doc_id, row in actual.items()
    )


def test_skips_null_and_unknown_token_ids_and_handles_empty_input(spark):
    tokenizer_path = jobs.tokenizer_path("byte_bpe_50k.json")
    encoded_df = table(
        spark,
        [(1, None), (2, [64, None, -5, 10**6, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert dict(
        bpe.decode(encoded_df, tokenizer_path).select("doc_id", "decoded").collect()
    ) == {1: "", 2: "ab"}
    assert bpe.decode(
        bpe.encode(table(spark, []), tokenizer_path), tokenizer_path
    ).isEmpty()


def test_job_reports_checksums_of_token_ids_and_decoded_text(spark, tiny_dir):
    actual = collect_by_id(jobs.token_digests(spark, tiny_dir))
    for doc_id, text in stored(tiny_dir, "documents", "doc_id", "text").items():
        ids, decoded = reference_round_trip("word_bpe_49k.json", text).values()
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        ]
        assert list(actual[doc_id].values()) == [len(ids), *digests]


def test_reused_workers_release_tokenizer_word_cache(spark):
    def count_cached_words(batches):
        gc.collect()
        n_cached = sum(
            len(obj) for obj in gc.get_objects() if type(obj) is bpe._WordTokenCache
        )
        return (pa.record_batch({"held": [n_cached]}) for _ in batches)

    docs_df = table(spark, [(n, make_random_text(n, 50)) for n in range(12)])
    assert len(jobs.encode_documents(docs_df).collect()) == 12
    # Idle workers are reused round-robin, so 100 tasks are enough to reach all of them.
    cache_sizes_df = map_batches(
        spark.range(100, numPartitions=100), count_cached_words, "held long"
    )
    assert {row.held for row in cache_sizes_df.collect()} == {0}
