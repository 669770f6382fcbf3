"""Test license scanning against brute-force pairwise Dice coefficients. The files and authors are fictional."""

import random
import re
from itertools import pairwise, product

import pytest

from ratingflow.llm import jobs
from ratingflow.llm.license_templates import TEMPLATES
from ratingflow.llm.licenses import scan_licenses
from tests.compare import get_query_plan
from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    make_random_text,
    stored,
    table,
)

FULL_TEXTS = dict(reversed(TEMPLATES))


def test_detects_licenses_regardless_of_formatting_and_surrounding_text(spark):
    commented = "".join(
        f" * {line}\n" for line in FULL_TEXTS["BSD-3-Clause"].lower().splitlines()
    )
    amended = FULL_TEXTS["MIT"].replace(
        "The above", "Nobody may run it on a Tuesday. The above"
    )
    cases = [
        (
            f"/* Copyright 2020 A. Author\n{commented} */\n{make_random_text(1, 3000)}",
            "BSD-3-Clause",
            1.0,
        ),
        (FULL_TEXTS["BSD-2-Clause"], "BSD-2-Clause", 1.0),
        (FULL_TEXTS["Apache-2.0"], "Apache-2.0", 1.0),
        (FULL_TEXTS["LGPL-2.1"], "LGPL-2.1", 1.0),
        (amended, "MIT", pytest.approx(0.97, abs=0.01)),
        (
            f"{make_random_text(2, 60_000)}. RELEASED under the MIT Licence! {make_random_text(3, 9)}",
            "MIT",
            1.0,
        ),
        ("All rights reserved.\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", 1.0),
        (
            "Licensed under the Apache License, Version 2.0 only",
            "Apache-2.0",
            pytest.approx(14 / 15),
        ),
        ("She has a licence to fish, and studied at the MIT.", None, None),
        *[(text, None, None) for text in (None, "", "...", "word", "of the\n" * 3000)],
    ]
    actual = collect_by_id(
        scan_licenses(
            make_edge_case_documents(
                spark, {n: case[0] for n, case in enumerate(cases)}
            )
        )
    )
    assert [(actual[n]["license"], actual[n]["dice"]) for n in range(len(actual))] == [
        case[1:] for case in cases
    ]
    assert actual[6]["licenses"] == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]


def test_detects_consecutive_licenses(spark):
    names = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-2.0",
        "LGPL-2.1",
    ]
    sequences = [*product(names, repeat=2), names * 5]
    cases = [
        (separator.join(map(FULL_TEXTS.get, sequence)), sequence)
        for sequence in sequences
        for separator in (" ", "\nBy A. Author\n")
    ]
    notices = "This work is licensed under the MIT License. Licensed under the Apache License, Version 2.0."
    cases.append((notices, ["MIT", "Apache-2.0"]))
    cases.append(
        (FULL_TEXTS["MIT"] + "\nof the\n" * 3000 + FULL_TEXTS["ISC"], ["MIT", "ISC"])
    )
    actual = collect_by_id(
        scan_licenses(table(spark, [(n, text) for n, (text, _) in enumerate(cases)]))
    )
    for n, (_, sequence) in enumerate(cases):
        assert [
            (match["license"], match["dice"]) for match in actual[n]["matches"]
        ] == [(name, 1) for name in sequence]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(8)
    words = make_random_text("wording", 40).split()

    def make_noisy_excerpt():
        start = rng.randrange(15)
        return " ".join(
            word if rng.random() < 0.95 else "x"
            for word in words[start : start + rng.randint(2, 25)]
        )

    def dice_coefficient(left, right):
        left = set(pairwise(left.split()))
        right = set(pairwise(right.split()))
        return 2 * len(left & right) / (len(left) + len(right))

    templates = [(f"L{n:02}", make_noisy_excerpt()) for n in range(12)]
    texts = {n: make_noisy_excerpt() for n in range(300)}
    best_matches = {
        n: min(
            (-dice_coefficient(text, template), name) for name, template in templates
        )
        for n, text in texts.items()
    }
    expected = {
        n: (name, -neg_score) if -neg_score >= threshold else (None, None)
        for n, (neg_score, name) in best_matches.items()
    }
    actual = collect_by_id(
        scan_licenses(table(spark, texts.items()), templates, threshold)
    )
    assert {n: (row["license"], row["dice"]) for n, row in actual.items()} == expected


def test_job_detects_sample_corpus_notices_without_python_udfs(spark, small_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    result_df = jobs.document_licenses(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )
    actual = collect_by_id(result_df)
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text").items():
        assert {notices[line] for line in text.splitlines() if line in notices} <= set(
            actual[doc_id]["licenses"]
        )
        assert re.search("Licens|reserved|MIT", text) or not actual[doc_id]["licenses"]


def test_empty_documents_or_templates(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
    assert (
        scan_licenses(table(spark, [(1, "All rights reserved.")]), []).first().licenses
        == []
    )
