"""Tests for training on Spark: held-out accuracy, data leakage, deterministic restarts and model persistence."""

from dataclasses import replace

import numpy as np
import pytest

from ratingflow.model import baselines
from ratingflow.model.baselines import FactorModel
from ratingflow.plans.shop import Shop
from ratingflow.session import settings_applied
from ratingflow.sources.tables import read_table, create_small_table

pytestmark = pytest.mark.usefixtures("checked_plans")


@pytest.fixture(scope="module")
def odd_shop(spark, odd_dir):
    return Shop.from_tables(spark, odd_dir)


def relative_mae(predictions_pdf, prediction_col: str = "prediction") -> float:
    """Return the mean absolute error relative to that of the best constant predictor (the median rating)."""
    scored_pdf = predictions_pdf.dropna(subset=["rating", prediction_col])
    return (scored_pdf[prediction_col] - scored_pdf.rating).abs().mean() / (
        scored_pdf.rating - scored_pdf.rating.median()
    ).abs().mean()


def test_factor_model_learns_user_item_interactions_with_sharded_ids(spark):
    ratings = [
        (f"u{user}", f"i{item}", 3.0 + 2 * (-1) ** (user + item))
        for user in range(60)
        for item in range(12)
    ]
    indexed_ratings = [(n, *row) for n, row in enumerate(ratings)]
    ratings_df = create_small_table(
        spark, indexed_ratings, "id int, user_id string, item_id string, rating double"
    )
    with settings_applied(spark, {"spark.ratingflow.hotKeyRows": "20"}):
        model = FactorModel.fit(ratings_df.where("id % 7 > 0"), "id")
    assert relative_mae(model.predict(ratings_df.where("id % 7 = 0")).toPandas()) < 0.4


def test_offsets_are_fitted_on_pairs_sorted_by_user_and_factors_are_float32(
    spark, monkeypatch
):
    columns = (
        "id",
        "string(id % 40) AS user_id",
        "string(id % 7) AS item_id",
        "double(id % 5) AS rating",
    )
    captured_dfs = []
    offset_system_cls = baselines._OffsetSystem
    monkeypatch.setattr(
        baselines,
        "_OffsetSystem",
        lambda pairs_df, *args: captured_dfs.append(pairs_df)
        or offset_system_cls(pairs_df, *args),
    )
    model = FactorModel.fit(spark.range(280).selectExpr(*columns), "id", sweeps=1)
    assert captured_dfs[0].toPandas().user_id.is_monotonic_increasing
    assert (
        model.users.n_rows == 40
        and dict(model.users.rows.dtypes)["factors"] == "array<float>"
    )
