"""Prepare the catalogue and the reviews, and join them into one document per review."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from ratingflow.functions import text
from ratingflow.operators import assets
from ratingflow.operators.cleaning import TextCleaner
from ratingflow.operators.images import Embedder
from ratingflow.operators.lookup import LookupTable
from ratingflow.operators.ranking import first_per_key
from ratingflow.operators.scaling import Scaler
from ratingflow.operators.support import SupportCounts
from ratingflow.sources.pictures import PictureStore
from ratingflow.sources.tables import repartition_small_scan

HAS_PRODUCT_TEXT = "(title IS NOT NULL OR brand IS NOT NULL OR description IS NOT NULL)"
HAS_REVIEW_TEXT = "(review_text IS NOT NULL OR summary IS NOT NULL)"


def with_item_text(products: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Replace title, brand and description with their cleaned, concatenated text, ``item_text``."""
    cleaned_df = cleaner.pool(
        products,
        "product_row",
        ["title", "brand", text.flatten("description")],
        "item_text",
    )
    return cleaned_df.drop("title", "brand", "description")


def with_user_text(
    reviews: DataFrame, cleaner: TextCleaner, key: str = "review_id"
) -> DataFrame:
    """Replace review_text and summary with their cleaned, concatenated text, ``user_text``."""
    return cleaner.pool(reviews, key, ["review_text", "summary"], "user_text").drop(
        "review_text", "summary"
    )


def with_document(
    reviews: DataFrame, cleaner: TextCleaner | None, key: str = "review_id"
) -> DataFrame:
    """Replace review_text, summary and item_text with ``document``: the cleaned review followed by the item text.

    If ``cleaner`` is None, use only the item text. This is for ratings whose reviews are not written yet.
    """
    if cleaner is None:
        return reviews.drop("review_text", "summary").withColumnRenamed(
            "item_text", "document"
        )
    documents = with_user_text(reviews, cleaner, key).withColumn(
        "document", text.pool("user_text", "item_text")
    )
    return documents.drop("user_text", "item_text")


def filter_reviews_by_support(
    reviews: DataFrame, support: SupportCounts | None = None
) -> DataFrame:
    """Return reviews that have text and pass the support filters. Reviews without text still count towards support."""
    support = support or SupportCounts.of(reviews)
    return support.keep(reviews.filter(HAS_REVIEW_TEXT)).drop("item_rows", "user_rows")


def validate_item_images(
    products: DataFrame, picture_store: PictureStore, embedder: Embedder = Embedder()
) -> DataFrame:
    """Validate the selected image of each item that has text and an image file. ``problem`` is null if it is readable."""
    item_files = _join_item_files(products, picture_store)
    return picture_store.decode(
        item_files, partial(embedder.summarize, facts=())
    ).select("item_id", "problem")


def get_usable_items(
    products: DataFrame, picture_store: PictureStore, embedder: Embedder = Embedder()
) -> LookupTable:
    """Return the item ids that `Catalogue.prepare` keeps, without cleaning text or computing embeddings."""
    validation_df = validate_item_images(products, picture_store, embedder)
    return LookupTable.of(
        validation_df.filter("problem IS NULL").select("item_id"), "item_id"
    )


@dataclass(frozen=True)
class Catalogue:
    """One row per usable item: product_row, file_name, cleaned ``item_text`` and raw ``image_vec``.

    Text and images are processed once per item, before the join with reviews fans them out.
    """

    items: LookupTable
    unreadable: DataFrame

    @classmethod
    def prepare(
        cls,
        products: DataFrame,
        picture_store: PictureStore,
        cleaner: TextCleaner,
        embedder: Embedder = Embedder(),
    ) -> Catalogue:
        """Deduplicate to the first row with text per item id, keeping items whose smallest matching image file is readable."""
        products_with_text = products.filter(
            f"item_id IS NOT NULL AND {HAS_PRODUCT_TEXT}"
        )
        columns = ["item_id", "product_row", "title", "brand", "description"]
        deduplicated_df = first_per_key(
            products_with_text.select(columns), ["item_id"], ["product_row"]
        )
        embeddings = picture_store.decode(
            _join_item_files(products, picture_store), embedder.embed
        )
        item_lookup = LookupTable.of(
            with_item_text(deduplicated_df, cleaner).join(embeddings, "item_id"),
            "item_id",
        )
        return cls(
            item_lookup.with_rows(
                item_lookup.rows.filter("problem IS NULL").drop("problem")
            ),
            item_lookup.rows.filter("problem IS NOT NULL").select(
                "item_id", "file_name", "problem"
            ),
        )

    @cached_property
    def scaler(self) -> Scaler:
        """The ``image_vec`` scaler, fitted on all items with equal weight."""
        return Scaler.fit(self.items.rows, "image_vec")

    def standardized(self, scaler: Scaler | None = None) -> LookupTable:
        """Return the items with ``image_vec`` standardised, using the catalogue's own scaler by default."""
        return self.items.with_rows(
            (scaler or self.scaler).transform(self.items.rows, "image_vec")
        )

    def documents(
        self,
        reviews: DataFrame,
        cleaner: TextCleaner,
        key: str = "review_id",
        with_images: bool = False,
    ) -> DataFrame:
        """Return the reviews of usable items, with their text columns replaced by ``document``.

        Set ``with_images`` to include the standardised ``image_vec`` in the same join.
        """
        items = (
            self.standardized().select("item_text", "image_vec")
            if with_images
            else self.items.select("item_text")
        )
        return with_document(
            items.join(repartition_small_scan(reviews, key)), cleaner, key
        )


def _join_item_files(products: DataFrame, picture_store: PictureStore) -> DataFrame:
    items_with_text = products.filter(HAS_PRODUCT_TEXT).select("item_id").distinct()
    return items_with_text.join(
        assets.select_file_per_item(picture_store.names()), "item_id"
    )
