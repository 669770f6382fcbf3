"""Train, validation and test splits bundled with their fitted feature transforms."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratingflow.model.rating_model import RatingModel
from ratingflow.operators.features import FeatureSpace
from ratingflow.operators.lookup import LookupTable
from ratingflow.operators.sampling import TEST, TRAIN
from ratingflow.operators.tfidf import Vocabulary
from ratingflow.session import materialize


@dataclass(frozen=True)
class Dataset:
    """Input data and fitted transforms for training and evaluation.

    ``rows`` contains the unique ``key``, item_id, user_id, a finite rating, ``split`` and ``document``.
    ``images`` contains each item's ``file_name`` and standardised ``image_vec``. For an ID-only dataset,
    ``images`` is None and ``document`` is not required.
    """

    rows: DataFrame
    features: FeatureSpace
    images: LookupTable | None
    key: str = "review_id"

    @cached_property
    def examples(self) -> DataFrame:
        """The encoded train and validation rows. Test rows are never passed to the trainer."""
        encoded_df = self.features.encode(
            self.rows.filter(f"split != '{TEST}'"), self.key
        )
        text_exprs = (
            ["term_idx", "cast(term_weights AS array<float>) AS term_weights"]
            if self.images
            else []
        )
        id_exprs = [f"{self.key} AS example_id", "user_idx", "item_idx"]
        return materialize(
            encoded_df.selectExpr(
                *id_exprs, "rating", f"split = '{TRAIN}' AS is_train", *text_exprs
            )
        )

    def ids_only(self) -> Dataset:
        """Return a copy with the same rows, splits and indexes but no text or image features."""
        return replace(
            self,
            features=FeatureSpace(self.features.users, self.features.items),
            images=None,
        )

    def with_vocabulary(self, vocabulary: Vocabulary) -> Dataset:
        return replace(self, features=replace(self.features, vocabulary=vocabulary))

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.filter(f"split = '{TEST}'")

    def predict(
        self,
        model: RatingModel,
        df: DataFrame | None = None,
        output_col: str = "prediction",
        keep_document: bool = False,
    ) -> DataFrame:
        """Score ``df`` (the test split by default), dropping ``document`` unless ``keep_document`` is set."""
        df = self.test_rows if df is None else df
        columns = df.columns if keep_document else df.drop("document").columns
        if self.images is None:
            return model.predict_from_ids(df.select(columns), output_col)
        images = None if "image_vec" in columns else self.images
        return (
            model.measured()
            .predict(df, self.key, self.features.scaler.width, output_col, images)
            .select(*columns, output_col)
        )

    def with_untested(self, scored_df: DataFrame) -> DataFrame:
        """Union the scored test rows with the non-test rows, which get null predictions."""
        non_test_df = self.rows.filter(f"split != '{TEST}'").drop("document")
        return scored_df.unionByName(non_test_df, allowMissingColumns=True)

    def tables(self) -> dict[str, DataFrame]:
        """Return the dataset's DataFrames, keyed by the table names that `load` expects."""
        tables = {"rows": self.rows, **self.features.tables()}
        if self.images is not None:
            tables["images"] = self.images.select("file_name", "image_vec").rows
        return tables

    @classmethod
    def load(cls, spark: SparkSession, folder: str, key: str) -> Dataset:
        features = FeatureSpace.load(spark, folder)
        images = None
        if features.vocabulary is not None:
            images = LookupTable.of(
                spark.read.parquet(f"{folder}/images.parquet"), "item_id"
            )
        return cls(spark.read.parquet(f"{folder}/rows.parquet"), features, images, key)
