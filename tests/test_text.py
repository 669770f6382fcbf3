"""Tests for tokenisation, cleaning and stemming. All input text is synthetic."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingflow.functions import text
from ratingflow.operators import cleaning, tfidf
from ratingflow.operators.cleaning import TextCleaner, default_lexicon
from ratingflow.operators.lookup import BROADCAST_BYTES_CONF, LookupTable
from ratingflow.operators.stemming import with_stems
from ratingflow.operators.tfidf import Vocabulary
from ratingflow.sources.tables import SCHEMAS, read_table, create_small_table
from tests import porter

SEPARATORS = r'([;@#$%&?!*()\[\]{}<>"`“”‘’«»]|--|\.{2,}|[,:](?![0-9]))'


def reference_tokenize(sentence: str) -> list[str]:
    tokens = []
    for index, part in enumerate(re.split(SEPARATORS, sentence.lower())):
        if index % 2:
            tokens.append(part)
            continue
        for raw_token in part.split():
            word = raw_token.rstrip(".'")
            punctuation = list(raw_token[len(word) :])
            clitic = next(
                (
                    suffix
                    for suffix in ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")
                    if word.endswith(suffix)
                ),
                "",
            )
            word = word.removesuffix(clitic)
            is_contraction = word in (
                "cannot",
                "gimme",
                "gonna",
                "gotta",
                "lemme",
                "wanna",
            )
            tokens += [
                token
                for token in (
                    *([word[:3], word[3:]] if is_contraction else [word]),
                    clitic,
                    *punctuation,
                )
                if token
            ]
    return tokens


def test_tokens_and_words_match_reference_on_random_strings(spark):
    rng = random.Random(1)
    fragments = [
        *"ans.'.'--,: 1é𝐬\u00a0\u2028\u0301\n!’/_",
        " ",
        "n't",
        "'s",
        "'ll",
        "cannot",
        "Gonna",
        "İ",
        "ΑΣ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(30_000)
    ]
    df = create_small_table(spark, [(value,) for value in texts], "text string")
    for row in df.select(
        "text", text.tokens("text").alias("tokens"), text.words("text").alias("words")
    ).collect():
        assert row.tokens == reference_tokenize(row.text), repr(row.text)
        assert row.words == [token for token in row.tokens if token.isalpha()], repr(
            row.text
        )


def test_cleaning_with_the_default_stop_words(spark):
    expected = {
        "The Shoes are GREAT!": "shoe great",
        "Soft socks 100% cotton": "soft sock cotton",
        "T-shirt doesn't fit": "fit",
        "can't wear": "ca wear",
        "would not buy": "would buy",
        "the 123": "",
        "": "",
        None: None,
    }
    lemmas_df = create_small_table(
        spark, [("shoes", False, "shoe"), ("socks", False, "sock")], SCHEMAS["lexicon"]
    )
    cleaner = TextCleaner.lemmatizing(default_lexicon(spark).union(lemmas_df))
    df = create_small_table(spark, list(enumerate(expected)), "id int, text string")
    assert (
        dict(
            cleaner.clean(df, "id", {"clean": "text"}).select("text", "clean").collect()
        )
        == expected
    )


def test_pool_keeps_separator_for_null_text(spark):
    assert (
        spark.range(1).select(text.pool(F.lit("a"), F.lit(None), F.lit("b"))).first()[0]
        == "a  b"
    )


def collect_stems(spark, words) -> dict[str, str]:
    return dict(
        with_stems(
            create_small_table(spark, [(word,) for word in words], "word string")
        ).collect()
    )


def test_known_stems(spark):
    pairs = """
        accessories accessori  running run  generously generous  consignment consign  consolatory consolatori
        conspiracy conspiraci  knackeries knackeri  knitting knit  knives knive  kneeled kneel  ties tie  cries cri
        gas gas  gaps gap  kiwis kiwi  agreed agre  feed feed  hoping hope  luxuriated luxuri  sayings say  by by
        skies sky  dying die  news news  earrings earring  succeeded succeed  communication communic  yes yes
        relational relat  controlling control  analogy analog  hopefulness hope  cafés café  naïvely naïv"""
    expected = dict(zip(pairs.split()[::2], pairs.split()[1::2]))
    assert collect_stems(spark, expected) == expected
    assert {word: porter.stem(word) for word in expected} == expected


def test_stems_match_reference_on_random_words(spark):
    rng = random.Random(2)
    stem_fragments = [*"aeiyybdlstwxé𝐬", "gener", "tt", "at", "bl"]
    suffixes = [*porter.ALL_SUFFIXES, "y", "e", "ll", "ly"]
    word_parts = (
        rng.choices(stem_fragments, k=rng.randint(1, 6))
        + rng.choices(suffixes, k=n % 3)
        for n in range(20_000)
    )
    words = set(map("".join, word_parts))
    assert collect_stems(spark, words) == {word: porter.stem(word) for word in words}


def test_tfidf_of_three_documents(spark):
    documents_df = create_small_table(
        spark, [(1, "red shoe shoe"), (2, "red  hat x"), (3, "")], "id int, text string"
    )
    vectors_df = Vocabulary.fit(documents_df, "text").vectorize(
        documents_df, "id", "text", ["term_idx", "term_weights"]
    )
    first, second, third = vectors_df.orderBy("id").collect()
    assert (first.term_idx, second.term_idx, third.term_idx) == ([1, 2], [0, 1], [])
    assert first.term_weights + second.term_weights == pytest.approx(
        [0.355432, 0.934702, 0.795961, 0.605349], abs=1e-6
    )


def test_vectorize_batches_by_text_size_without_splitting_documents(spark):
    padding = " " + "x" * tfidf.TEXT_BYTES_PER_SLICE + " "
    texts = [f"red{padding}hat", None, f"hat{padding}hat", "", "red"]
    slices = tfidf.slice_by_text_size(pa.array([{"text": value} for value in texts]))
    assert [len(text_slice) for text_slice in slices] == [1, 2, 2]
    vocabulary = Vocabulary(
        create_small_table(
            spark, [("hat", 3.0), ("red", 4.0)], "term string, idf double"
        )
    )
    documents_df = create_small_table(
        spark, list(enumerate(texts)), "id int, text string"
    ).coalesce(1)
    vectors_df = vocabulary.vectorize(
        documents_df, "id", "text", ["term_weights"]
    ).drop("text")
    assert dict(vectors_df.collect()) == {
        0: [0.6, 0.8],
        1: [],
        2: [1.0],
        3: [],
        4: [1.0],
    }


def test_term_lookup_does_not_index_full_vocabulary_per_task():
    vocabulary_table = pa.table(
        {"term": [f"term{i}" for i in range(200_000)], "idf": [1.0] * 200_000}
    )
    inputs = pa.array([{"text": "term7 other term199999"}])
    tracemalloc.start()
    try:
        sparse_vectors, (_, peak_bytes) = (
            tfidf._TermIndex(vocabulary_table).weigh(inputs, 2),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        sparse_vectors.output("terms").to_pylist() == [["term199999", "term7"]]
        and peak_bytes < vocabulary_table.nbytes / 2
    )


def test_only_rare_words_are_joined_to_a_large_lexicon(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "MAX_INLINED_WORDS", 3)
    lexicon = [("the", None), ("thy", None), ("shoes", "shoe"), ("clogs", "clog")]
    cleaner = TextCleaner(
        create_small_table(spark, lexicon, "word string, replacement string")
    )
    texts = [
        "Clogs, the red thy odd shoes clogs",
        "thy",
        "",
        None,
        *["The red shoes"] * 1_000,
    ]
    df = create_small_table(spark, list(enumerate(texts)), "id int, text string")
    join_input_counts = []
    original_join = LookupTable.join
    monkeypatch.setattr(
        LookupTable,
        "join",
        lambda lookup, input_df, how: join_input_counts.append(input_df.count())
        or original_join(lookup, input_df, how),
    )
    cleaned_rows = cleaner.clean(df, "id", {"clean": "text"}).orderBy("id").collect()
    assert [row.clean for row in cleaned_rows] == [
        "clog red odd shoe clog",
        "",
        "",
        None,
        *["red shoe"] * 1_000,
    ]
    assert max(join_input_counts) == 5
