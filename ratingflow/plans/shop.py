"""A shop's four input sources and the pipeline that builds a training dataset from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import text
from ratingflow.functions.scalars import is_finite
from ratingflow.model.dataset import Dataset
from ratingflow.operators import preparation, sampling
from ratingflow.operators.cleaning import TextCleaner
from ratingflow.operators.features import FeatureSpace
from ratingflow.operators.images import Embedder
from ratingflow.operators.lookup import LookupTable
from ratingflow.operators.preparation import Catalogue
from ratingflow.operators.support import MIN_ITEM_ROWS, MIN_USER_ROWS, SupportCounts
from ratingflow.session import run_concurrently, materialize
from ratingflow.sources.pictures import PictureStore, PictureTable
from ratingflow.sources.tables import read_table, repartition_small_scan

# Jobs that use a time-based split hold out reviews from 2024-01-01 UTC onward.
HOLDOUT_START = 1_704_067_200


@dataclass(frozen=True)
class DataOptions:
    """Options for filtering reviews, selecting model inputs and splitting the dataset.

    If ``test_from`` (epoch seconds) is set, the test set is the reviews at or after that cutoff instead
    of a random sample, and every transform is fitted only on reviews before the cutoff.
    """

    min_item_rows: int = MIN_ITEM_ROWS
    min_user_rows: int = MIN_USER_ROWS
    rebalance: bool = False
    use_content: bool = True
    use_review_text: bool = True
    max_terms: int | None = None
    test_fraction: float = 0.2
    validation_fraction: float = 0.2
    test_from: int | None = None
    seed: int = sampling.DEFAULT_SEED


@dataclass(frozen=True)
class Shop:
    """Input sources and their text and image preprocessing settings. ID-only jobs do not need a lexicon."""

    reviews: DataFrame
    products: DataFrame
    pictures: PictureStore
    lexicon: DataFrame | None = None
    embedder: Embedder = Embedder()
    use_stems: bool = False

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, with_text: bool = True
    ) -> Shop:
        return cls(
            read_table(spark, data_dir, "reviews"),
            read_table(spark, data_dir, "products"),
            read_pictures(spark, data_dir),
            read_table(spark, data_dir, "lexicon") if with_text else None,
        )

    @cached_property
    def cleaner(self) -> TextCleaner:
        if not self.use_stems:
            return TextCleaner.lemmatizing(self.lexicon)
        review_text_df = self.reviews.select(
            text.pool("review_text", "summary").alias("text")
        )
        product_text_df = self.products.select(
            text.pool("title", "brand", text.flatten("description"))
        )
        return TextCleaner.stemming(
            self.lexicon, review_text_df.union(product_text_df), "text"
        )

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue.prepare(
            self.products, self.pictures, self.cleaner, self.embedder
        )

    def usable_reviews(self, options: DataOptions = DataOptions()) -> DataFrame:
        """Materialize reviews of usable items that meet minimum support, adding ``document`` if content is enabled."""

        def load_usable_items() -> LookupTable:
            if options.use_content:
                return self.catalogue.items.select("item_text")
            return preparation.get_usable_items(
                self.products, self.pictures, self.embedder
            )

        reviews_df = self.reviews
        count_support = partial(
            SupportCounts.of, reviews_df, options.min_item_rows, options.min_user_rows
        )
        items, support = run_concurrently(
            reviews_df.sparkSession, load_usable_items, count_support
        )
        if options.rebalance:
            candidates_df = preparation.filter_reviews_by_support(reviews_df, support)
            reviews_df = reviews_df.filter(
                sampling.build_downsampling_filter(
                    candidates_df, "review_id", seed=options.seed
                )[0]
            )
        usable_df = preparation.filter_reviews_by_support(
            repartition_small_scan(reviews_df, "review_id"), support.among(items)
        )
        if options.use_content:
            usable_df = preparation.with_document(
                usable_df, self.cleaner if options.use_review_text else None
            )
        return materialize(
            usable_df.drop("review_text", "summary"), columnar=options.use_content
        )

    def fit_features(
        self, reviews_df: DataFrame, options: DataOptions = DataOptions()
    ) -> FeatureSpace:
        """Fit the feature space on the output of `usable_reviews`.

        The image scaler is fitted on the full catalogue or, if ``test_from`` is set, on items reviewed before it.
        """
        if options.test_from is not None:
            reviews_df = reviews_df.filter(f"review_time < {options.test_from}")
        if not options.use_content:
            return FeatureSpace.fit_ids(reviews_df)
        images_df = self.catalogue.items.rows
        if options.test_from is not None:
            images_df = images_df.join(
                reviews_df.select("item_id").distinct(), "item_id", "left_semi"
            )
        return FeatureSpace.fit(reviews_df, images_df, options.max_terms)

    def feature_table(
        self, documents_df: DataFrame, options: DataOptions = DataOptions()
    ) -> DataFrame:
        """Add ID indexes, a TF-IDF vector and a standardized image vector to the output of `usable_reviews`."""
        features = self.fit_features(documents_df, options)
        return features.encode(
            documents_df, images=self.catalogue.standardized(features.scaler)
        )

    def dataset(
        self, options: DataOptions = DataOptions(), reviews_df: DataFrame | None = None
    ) -> Dataset:
        """Split the rated `usable_reviews` into a dataset. Pass them as ``reviews_df`` if already computed."""
        reviews_df = self.usable_reviews(options) if reviews_df is None else reviews_df
        features, split_df = run_concurrently(
            reviews_df.sparkSession,
            lambda: self.fit_features(reviews_df, options),
            lambda: _split_dataset(reviews_df, options),
        )
        return Dataset(
            split_df,
            features,
            (
                self.catalogue.standardized(features.scaler)
                if options.use_content
                else None
            ),
        )


def _split_dataset(reviews_df: DataFrame, options: DataOptions) -> DataFrame:
    def split_randomly(df: DataFrame, test_fraction: float) -> DataFrame:
        return sampling.mark_splits(
            df, "review_id", test_fraction, options.validation_fraction, options.seed
        )[0]

    rated_df = reviews_df.filter(is_finite("rating"))
    if options.test_from is None:
        return split_randomly(rated_df, options.test_fraction)
    test_df = rated_df.filter(f"review_time >= {options.test_from}").withColumn(
        "split", F.lit(sampling.TEST)
    )
    return split_randomly(
        rated_df.filter(f"review_time < {options.test_from}"), 0
    ).unionByName(test_df)


def read_pictures(spark: SparkSession, data_dir: str) -> PictureTable:
    return PictureTable(read_table(spark, data_dir, "image_files"))


def read_cleaner(spark: SparkSession, data_dir: str) -> TextCleaner:
    return TextCleaner.lemmatizing(read_table(spark, data_dir, "lexicon"))


def read_catalogue(
    spark: SparkSession, data_dir: str, cleaner: TextCleaner
) -> Catalogue:
    return Catalogue.prepare(
        read_table(spark, data_dir, "products"), read_pictures(spark, data_dir), cleaner
    )
