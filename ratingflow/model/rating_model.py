"""Persistence and batch inference for a rating model stored as three tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import batches, vectors
from ratingflow.model import network
from ratingflow.model.network import ForwardPass, Layer, Layers
from ratingflow.operators.encoding import ENTITY_KINDS
from ratingflow.operators.lookup import LookupTable
from ratingflow.operators.tfidf import Vocabulary
from ratingflow.session import batch_udf, run_concurrently, map_concurrently
from ratingflow.sources.storage import Storage
from ratingflow.sources.tables import SCHEMAS, read_table, create_small_table

# The dense layers are sent to every task, so their size is validated on load.
MAX_UNITS, MAX_LAYER_BYTES = 8_192, 256 << 20

_EMBEDDING_COLUMNS = ("user_mf", "user_nn", "item_mf", "item_nn")
# Every matrix multiplication uses exactly this many rows, a multiple of common kernel widths. This keeps
# layer outputs in the CPU cache and ensures that identical inputs give bitwise-identical results.
_ROWS_PER_SLICE = 960


@dataclass(frozen=True)
class RatingModel:
    """A rating model with distributed embeddings and term weights, and in-memory dense layers.

    Null and unknown IDs get all-zero embeddings, so scoring never drops a row. An ID-only model
    has no ``terms``.
    """

    embeddings: DataFrame
    terms: DataFrame | None
    layers: Layers

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingModel:
        """Load the model from the model_embeddings, model_layers and optional model_terms tables."""
        units_table = (
            read_table(spark, folder, "model_layers").limit(MAX_UNITS + 1).toArrow()
        )
        if units_table.num_rows > MAX_UNITS or units_table.nbytes > MAX_LAYER_BYTES:
            raise ValueError(
                f"the dense layers exceed {MAX_UNITS} units or {MAX_LAYER_BYTES} bytes"
            )
        layers = {}
        sorted_units = units_table.sort_by(
            [("layer", "ascending"), ("unit", "ascending")]
        ).to_pylist()
        for name, group in groupby(sorted_units, lambda row: row["layer"]):
            unit_indices, biases, weights = zip(
                *((row["unit"], row["bias"], row["weights"]) for row in group)
            )
            if (
                unit_indices != tuple(range(len(unit_indices)))
                or len(set(map(len, weights))) > 1
            ):
                raise ValueError(
                    f"layer {name} has missing, repeated or unequally wide units"
                )
            layers[name] = Layer(np.array(weights).T, np.array(biases))
        has_terms = Storage(spark, folder).exists(f"{folder}/model_terms.parquet")
        terms_df = read_table(spark, folder, "model_terms") if has_terms else None
        return cls(read_table(spark, folder, "model_embeddings"), terms_df, layers)

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's DataFrames, keyed by the table names that `load` expects."""
        unit_records = [
            (name, unit, float(bias), layer.weights[:, unit].tolist())
            for name, layer in self.layers.items()
            for unit, bias in enumerate(layer.bias)
        ]
        layers_df = create_small_table(
            self.embeddings.sparkSession, unit_records, SCHEMAS["model_layers"]
        ).coalesce(1)
        tables = {"model_embeddings": self.embeddings, "model_layers": layers_df}
        return tables if self.terms is None else {**tables, "model_terms": self.terms}

    @property
    def emb_size(self) -> int:
        return len(self.layers["interaction"].weights) // 2

    @property
    def units(self) -> dict[str, int]:
        return {name: len(layer.bias) for name, layer in self.layers.items()}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        weights = _validate_vector_width("weights", self.units["text"]).alias("weights")
        return Vocabulary(self.terms.select("term", "idf", weights), min_length=1)

    @cached_property
    def entities(self) -> dict[str, LookupTable]:
        """A lookup table per entity kind, from ID to ``<kind>_mf``, ``<kind>_nn`` and the mf norm ``<kind>_norm``."""

        def build_lookup(kind: str) -> LookupTable:
            embeddings_df = self.embeddings.filter(f"kind = '{kind}'").select(
                F.col("entity_id").alias(f"{kind}_id"),
                _validate_vector_width("mf_vec", self.emb_size).alias(f"{kind}_mf"),
                _validate_vector_width("nn_vec", self.emb_size).alias(f"{kind}_nn"),
            )
            lookup = LookupTable.of(embeddings_df, f"{kind}_id")
            return lookup.with_rows(
                lookup.rows.withColumn(f"{kind}_norm", vectors.norm(f"{kind}_mf"))
            )

        return dict(
            zip(
                ENTITY_KINDS,
                map_concurrently(
                    self.embeddings.sparkSession, build_lookup, ENTITY_KINDS
                ),
            )
        )

    def measured(self) -> RatingModel:
        """Validate the hybrid model's tables and compute their sizes eagerly instead of on first use."""
        run_concurrently(
            self.embeddings.sparkSession, lambda: self.vocabulary, lambda: self.entities
        )
        return self

    def with_embeddings(
        self, df: DataFrame, kinds: Sequence[str] = ENTITY_KINDS
    ) -> DataFrame:
        """Left join the embedding columns from `entities` for each kind not already present in ``df``."""
        joined_df = df
        for kind in kinds:
            if f"{kind}_mf" not in df.columns:
                joined_df = self.entities[kind].join(joined_df, "left", keys_from=df)
        return joined_df

    def with_affinity(self, df: DataFrame) -> DataFrame:
        """Add user_known, item_known and ``affinity``, the cosine similarity of the user and item mf vectors."""
        affinity = vectors.cosine("user_mf", "item_mf", F.expr("user_norm * item_norm"))
        known_flags = (
            F.expr(f"{kind}_mf IS NOT NULL AS {kind}_known") for kind in ENTITY_KINDS
        )
        return self.with_embeddings(df).select(
            *df.columns, *known_flags, affinity.alias("affinity")
        )

    def with_interaction(self, df: DataFrame) -> DataFrame:
        """Add ``features``, the outputs of the interaction layer."""
        layers = {"interaction": self.layers["interaction"]}
        emb_size = self.emb_size

        def compute_features(user: pa.Array, item: pa.Array) -> pa.Array:
            inputs = (batches.to_matrix(array, emb_size) for array in (user, item))
            return batches.from_matrix(network.interaction(layers, *inputs))

        features = self._in_tasks(
            compute_features, "array<double>", ["user_nn", "item_nn"]
        )
        return self.with_embeddings(df).select(*df.columns, features.alias("features"))

    def with_content(self, df: DataFrame, key: str, image_width: int) -> DataFrame:
        """Add ``features``, the content layer's outputs for ``document`` and the standardised ``image_vec``."""
        layers = self.fitting_layers(image_width)
        text_units = self.units["text"]
        prepared_df, compute_tfidf = self.vocabulary.prepare(df, key, "document")

        def compute_features(text: pa.Array, image: pa.Array) -> pa.Array:
            content_inputs = compute_tfidf(text).times(
                "weights", text_units
            ), batches.to_matrix(image, image_width)
            return batches.from_matrix(network.content(layers, *content_inputs)[0])

        features = self._in_tasks(
            compute_features, "array<double>", ["text_input", "image_vec"]
        )
        return prepared_df.select(*df.columns, features.alias("features"))

    def predict_from_ids(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the ID-only network's unclipped prediction."""
        layers = self.fitting_layers(None)
        emb_size = self.emb_size

        def predict_batch(*embeddings: pa.Array) -> pa.Array:
            return pa.array(
                ForwardPass(
                    layers, *_user_and_item_embeddings(embeddings, emb_size)
                ).prediction
            )

        prediction = self._in_tasks(predict_batch, "double", _EMBEDDING_COLUMNS)
        return self.with_embeddings(df).select(
            *df.columns, prediction.alias(output_col)
        )

    def predict(
        self,
        df: DataFrame,
        key: str,
        image_width: int,
        output_col: str = "prediction",
        images: LookupTable | None = None,
    ) -> DataFrame:
        """Add the hybrid network's unclipped prediction from the IDs, ``document`` and ``image_vec``.

        If the ``images`` lookup table is provided, ``image_vec`` is joined last to avoid shuffling it with the rows.
        """
        layers = self.fitting_layers(image_width)
        emb_size = self.emb_size
        text_units = self.units["text"]
        prepared_df, compute_tfidf = self.vocabulary.prepare(df, key, "document")
        if images is not None:
            item_lookup = images.select("image_vec").combine(
                self.entities["item"], "left"
            )
            prepared_df = item_lookup.join(
                self.entities["user"].join(prepared_df, "left", keys_from=df),
                keys_from=df,
            )

        def predict_batch(
            text: pa.Array, image: pa.Array, *embeddings: pa.Array
        ) -> pa.Array:
            content_inputs = compute_tfidf(text).times(
                "weights", text_units
            ), batches.to_matrix(image, image_width)
            return pa.array(
                ForwardPass(
                    layers,
                    *_user_and_item_embeddings(embeddings, emb_size),
                    *content_inputs,
                ).prediction
            )

        prediction = self._in_tasks(
            predict_batch, "double", ["text_input", "image_vec", *_EMBEDDING_COLUMNS]
        )
        return self.with_embeddings(prepared_df).select(
            *df.columns, prediction.alias(output_col)
        )

    def fitting_layers(self, image_width: int | None) -> Layers:
        """Return the layers of the hybrid or ID-only network, raising ValueError on a shape mismatch."""
        if (
            image_width == 0 and "image" in self.layers
        ):  # With no images there is nothing to score.
            image_width = len(self.layers["image"].weights)
        expected_shapes = network.layer_shapes(self.emb_size, image_width, self.units)
        for name, shape in expected_shapes.items():
            actual_shape = (
                self.layers[name].weights.shape if name in self.layers else None
            )
            if actual_shape != shape:
                raise ValueError(
                    f"layer {name} needs (inputs, units) {shape}, but the model has {actual_shape}"
                )
        return {name: self.layers[name] for name in expected_shapes}

    def _in_tasks(
        self,
        batch_fn: Callable[..., pa.Array],
        return_type: str,
        columns: Sequence[str],
    ) -> Column:
        def apply_in_slices(*arrays: pa.Array) -> pa.Array:
            n_rows, results = len(arrays[0]), []
            for start in range(0, n_rows, _ROWS_PER_SLICE):
                indices = np.arange(start, start + _ROWS_PER_SLICE)
                null_padded_indices = pa.array(indices, mask=indices >= n_rows)
                results.append(
                    batch_fn(*(array.take(null_padded_indices) for array in arrays))
                )
            return pa.concat_arrays(results).slice(0, n_rows)

        return batch_udf(self.embeddings.sparkSession, apply_in_slices, return_type)(
            *columns
        )


def _user_and_item_embeddings(
    embeddings: Sequence[pa.Array], emb_size: int
) -> list[np.ndarray]:
    matrices = [batches.to_matrix(column, emb_size) for column in embeddings]
    return [np.hstack(matrices[:2]), np.hstack(matrices[2:])]


def _validate_vector_width(column: str, width: int) -> Column:
    return F.expr(
        f"if(size({column}) = {width}, {column}, raise_error('the model needs {column} of width {width}'))"
    )
