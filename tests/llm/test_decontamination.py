"""Test winnowing against a brute-force search for every window at every position."""

import random
import re

import pytest

from ratingflow.llm import jobs, jobs_sql
from ratingflow.llm.decontamination import find_contamination
from tests.compare import assert_same_rows, get_query_plan, run_sql
from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_random_text,
    positions_to_spans,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def reference_search(text, items):
    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, extract_words(item_text)) for item_id, item_text in items
    ):
        size = min(10, len(item_words))
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in windows
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "spans": positions_to_spans(matched_positions),
        "item_ids": sorted(matched_ids - {None}),
        "n_hit": len(matched_positions),
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_finds_all_shared_windows_and_ignores_shorter_overlaps(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("beyond_broadcast")
    rng = random.Random(3)
    question = make_random_text("question", 30).split()

    def make_repetitive_text(n_words):
        return " ".join(rng.choices(["x", "y"], k=n_words))

    items = [(size, make_random_text(size, size)) for size in range(1, 13)] + [
        (20 + n, make_repetitive_text(7 + n)) for n in range(8)
    ]
    items += [(30, " ".join(question))] * 2 + [
        (31, None),
        (32, "?!"),
        (None, "no id"),
        (33, "z " * 12),
        (34, "É q"),
    ]
    texts = {
        n: f"before {' '.join(question[n // 2 : n // 2 + 9 + n % 2])} after"
        for n in range(42)
    }
    texts |= {100 + n: make_repetitive_text(n) for n in range(60)} | {
        200 + n: item_text for n, (_, item_text) in enumerate(items)
    }
    texts |= {-5: "z".join(map(chr, range(300))) + "😀", -6: "z\0" * 10}
    texts |= {
        -1: "Z,z;" * 20,
        -2: "é q",
        -3: "",
        -4: f"{make_random_text('long', 30_000)} {'_'.join(question)}",
    }
    result_df = find_contamination(
        make_edge_case_documents(spark, texts), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_by_id(result_df) == {
        doc_id: reference_search(text, items) for doc_id, text in texts.items()
    }


def test_job_matches_sql_without_python_udfs(spark, tiny_dir):
    result_df = jobs.benchmark_overlap(spark, tiny_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )
    assert_same_rows(result_df, run_sql(jobs_sql.BENCHMARK_OVERLAP, tiny_dir))


def test_empty_tables(spark):
    assert find_contamination(
        table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_by_id(result_df) == {1: reference_search("a b", [])}
