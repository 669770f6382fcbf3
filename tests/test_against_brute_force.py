"""Compare pixel-dependent, approximate and solver jobs with Python and NumPy reference implementations."""

import math
from collections import Counter
from functools import cache
from itertools import groupby

import numpy as np
import pytest

from ratingflow.plans import catalogue, evaluation, pictures
from ratingflow.plans.evaluation_sql import ATTACHED_PREDICTIONS
from tests.brute_force import (
    ReferenceShop,
    select_columns,
    compute_image_tensor,
    compute_image_vector,
)
from tests.compare import assert_same_rows, assert_scalable_plan, collect_rows, run_sql

pytestmark = pytest.mark.usefixtures("checked_plans")

get_reference_shop = cache(ReferenceShop)


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def shop(request) -> ReferenceShop:
    return get_reference_shop(request.getfixturevalue(request.param))


def assert_matches(result_df, expected):
    assert_scalable_plan(result_df)
    assert_same_rows(
        result_df, [select_columns(row, *result_df.columns) for row in expected]
    )


def test_read_images(spark, shop):
    def build_expected_row(name: str) -> dict:
        pixels = shop.pixels.get(name)
        values = (
            [None] * 5
            if pixels is None
            else [pixels.shape[1], pixels.shape[0], *pixels.sum((0, 1)).tolist()]
        )
        stats = dict(
            zip(("width", "height", "sum_red", "sum_green", "sum_blue"), values)
        )
        return {"file_name": name, "readable": pixels is not None, **stats}

    assert_matches(
        pictures.read_images(spark, shop.data_dir), map(build_expected_row, shop.files)
    )


def test_tensors_and_vectors(spark, shop):
    expected = [
        {
            "file_name": name,
            "pixels": compute_image_tensor(pixels).ravel().tolist(),
            "image_vec": compute_image_vector(pixels),
        }
        for name, pixels in shop.pixels.items()
    ]
    assert_matches(pictures.image_tensors(spark, shop.data_dir), expected)
    assert_matches(pictures.embed_images(spark, shop.data_dir), expected)


def test_prepare_products(spark, shop):
    assert_matches(
        catalogue.prepare_products(spark, shop.data_dir), shop.products.values()
    )


def test_prepare_products_from_image_folder(spark, odd_dir, tmp_path):
    image_dir = str(tmp_path / "new folder")
    pictures.list_assets(spark, odd_dir, image_dir)
    assert_matches(
        catalogue.prepare_products(spark, odd_dir, image_dir),
        get_reference_shop(odd_dir).products.values(),
    )


def assert_top_ten(result_df, expected_scores: dict[str, dict[str, float]]):
    """Assert that each query's top 10 is correctly scored and ranked, with at least 95% recall overall.

    ``result_df`` has the columns query, rank, item and score; ``expected_scores`` has every candidate's score.
    """
    rows = sorted(tuple(row.values()) for row in collect_rows(result_df))
    n_hits = 0
    assert Counter(row[0] for row in rows) == Counter(
        {query: min(10, len(expected_scores[query])) for query in expected_scores}
    )
    for query, group in groupby(rows, lambda row: row[0]):
        _, ranks, items, scores = zip(*group)
        assert ranks == tuple(range(1, len(ranks) + 1)) and len(set(items)) == len(
            items
        )
        assert scores == pytest.approx(
            [expected_scores[query][item] for item in items], abs=1e-9
        )
        assert list(zip(scores, items)) == sorted(
            zip(scores, items), key=lambda pair: (-pair[0], pair[1])
        )
        n_hits += sum(
            score >= sorted(expected_scores[query].values())[-len(ranks)] - 1e-9
            for score in scores
        )
    assert n_hits >= 0.95 * len(rows)


def test_approx_error_quantiles(spark, shop):
    predictions = run_sql(ATTACHED_PREDICTIONS, shop.data_dir)
    quantiles = evaluation.approx_error_quantiles(spark, shop.data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        {(row["scorer"], p) for row in predictions for p in (50, 90, 99)}
    )
    for scorer, percentile, n, abs_error in quantiles:
        errors = sorted(
            abs(row["rating"] - row["prediction"])
            for row in predictions
            if row["scorer"] == scorer
        )
        within_tolerance = [
            error
            for rank, error in enumerate(errors, 1)
            if abs(rank - n * percentile / 100) <= 0.002 * n + 1
        ]
        assert n == len(errors) and abs_error in within_tolerance
