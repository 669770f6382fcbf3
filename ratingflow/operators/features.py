"""Fitted transforms that convert review documents into model inputs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.encoding import index_ids
from ratingflow.operators.lookup import LookupTable
from ratingflow.operators.scaling import Scaler
from ratingflow.operators.tfidf import Vocabulary
from ratingflow.session import run_concurrently
from ratingflow.sources.storage import Storage


@dataclass(frozen=True)
class FeatureSpace:
    """User and item indexes, plus a vocabulary and an image scaler unless the model is ID-only."""

    users: LookupTable
    items: LookupTable
    vocabulary: Vocabulary | None = None
    scaler: Scaler | None = None

    @classmethod
    def fit_ids(cls, rows: DataFrame) -> FeatureSpace:
        return cls(
            *run_concurrently(
                rows.sparkSession,
                partial(_index, rows, "user"),
                partial(_index, rows, "item"),
            )
        )

    @classmethod
    def fit(
        cls, documents_df: DataFrame, images: DataFrame, max_terms: int | None = None
    ) -> FeatureSpace:
        """Fit the transforms on materialised review documents and one raw ``image_vec`` per item."""
        return cls(
            *run_concurrently(
                documents_df.sparkSession,
                partial(_index, documents_df, "user"),
                partial(_index, documents_df, "item"),
                partial(Vocabulary.fit, documents_df, "document", max_terms),
                partial(Scaler.fit, images, "image_vec"),
            )
        )

    def encode(
        self,
        documents_df: DataFrame,
        key: str = "review_id",
        images: LookupTable | None = None,
    ) -> DataFrame:
        """Add user_idx and item_idx (null for unseen IDs) and the sparse TF-IDF vector of ``document``.

        If the standardised ``images`` lookup table is provided, ``image_vec`` is added with item_idx in the final join.
        """
        df = documents_df
        if self.vocabulary is not None:
            df = self.vocabulary.vectorize(
                df, key, "document", ["term_idx", "term_weights"]
            )
        df = self.users.join(df, "left", keys_from=documents_df)
        if images is None:
            return self.items.join(df, "left", keys_from=documents_df)
        return (
            images.select("image_vec")
            .combine(self.items, "left")
            .join(df, keys_from=documents_df)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the fitted transforms as DataFrames, keyed by the table names that `load` expects."""
        tables = {"user_index": self.users.rows, "item_index": self.items.rows}
        if self.vocabulary is not None:
            spark = self.users.rows.sparkSession
            tables |= {
                "vocabulary": self.vocabulary.rows,
                "image_scaling": self.scaler.to_table(spark),
            }
        return tables

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureSpace:
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}.parquet")

        loaders = [
            lambda: LookupTable.of(read("user_index"), "user_id"),
            lambda: LookupTable.of(read("item_index"), "item_id"),
        ]
        if Storage(spark, folder).exists(f"{folder}/vocabulary.parquet"):
            loaders += [
                lambda: Vocabulary(read("vocabulary")),
                lambda: Scaler.from_table(read("image_scaling")),
            ]
        return cls(*run_concurrently(spark, *loaders))


def _index(rows: DataFrame, kind: str) -> LookupTable:
    return LookupTable.of(index_ids(rows, kind), f"{kind}_id")
