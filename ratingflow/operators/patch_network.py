"""A single-layer convolutional feature extractor with unsupervised pretraining (Coates, Lee and Ng 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ratingflow.operators import clustering
from ratingflow.operators.images import Embedder
from ratingflow.operators.sampling import DEFAULT_SEED
from ratingflow.session import materialize_with_aggregates
from ratingflow.sources.tables import create_small_table
from ratingflow.sources.versions import VersionedTable

N_FILTERS = 80
_SIDE, _PATCH, _POOLED = 32, 4, 4
_GRID_SIZE = _SIDE // _PATCH
_PATCH_VALUES = _PATCH * _PATCH * 3
_N_PASSES = 4


@dataclass(frozen=True)
class PatchNetwork:
    """An image feature extractor for deployments without an external pretrained model.

    Its 80 filters are the k-means centroids of 4 x 4 patches from the shop's product images. Their
    rectified activations are average-pooled to a 4 x 4 grid, giving 1,280 features. These capture
    colour and texture, not objects.
    """

    filters: np.ndarray

    @classmethod
    def pretrain(cls, files: DataFrame, seed: int = DEFAULT_SEED) -> PatchNetwork:
        extracted_df = (
            Embedder(_extract_patches)
            .embed(files.select("file_name", "content"))
            .filter("problem IS NULL")
        )
        downcast_df = extracted_df.selectExpr(
            "file_name", "cast(image_vec AS array<smallint>) AS patches"
        )
        images, stats = materialize_with_aggregates(
            downcast_df, n_patches=f"count(*) * {_GRID_SIZE * _GRID_SIZE}"
        )
        if stats["n_patches"] == 0:
            return cls(np.zeros((1, _PATCH_VALUES)))
        patch_offsets = images.selectExpr(
            "*", f"explode(sequence(1, size(patches), {_PATCH_VALUES})) AS start"
        )
        patches = patch_offsets.selectExpr(
            "file_name", "start", f"slice(patches, start, {_PATCH_VALUES}) AS patch"
        )
        return cls(
            clustering.fit_centroids(
                patches, stats["n_patches"], "patch", N_FILTERS, _N_PASSES, seed
            )
        )

    @classmethod
    def stored(cls, files: DataFrame, path: str) -> PatchNetwork:
        """Load the network at ``path``. Train on ``files`` and save only on the first call, so embeddings stay stable."""
        table = VersionedTable(
            files.sparkSession, path, "place int, weights array<double>"
        )
        weights_df = table.read_latest()
        if weights_df is None:
            filters = list(enumerate(cls.pretrain(files).filters.tolist()))
            weights_df = table.write(
                create_small_table(table.spark, filters, table.schema)
            )
        return cls(np.array([weights for _, weights in sorted(weights_df.collect())]))

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        """Average-pool the patches' triangle activations: max(0, mean distance to all filters - distance to the filter)."""
        patches = _extract_patches(tensors).astype(np.float64) / 255
        filters = self.filters / 255
        squared_distances = (
            (patches**2).sum(axis=-1, keepdims=True)
            - 2 * patches @ filters.T
            + (filters**2).sum(axis=-1)
        )
        distances = np.sqrt(np.maximum(squared_distances, 0))
        activations = np.zeros((*patches.shape[:2], N_FILTERS))
        activations[..., : len(filters)] = np.maximum(
            distances.mean(axis=-1, keepdims=True) - distances, 0
        )
        return activations.reshape(
            len(tensors), _POOLED, _GRID_SIZE // _POOLED, _POOLED, -1, N_FILTERS
        ).mean(axis=(2, 4))


def _extract_patches(tensors: np.ndarray) -> np.ndarray:
    tiled = tensors.reshape(
        len(tensors), _GRID_SIZE, _PATCH, _GRID_SIZE, _PATCH, 3
    ).swapaxes(2, 3)
    return tiled.reshape(len(tensors), _GRID_SIZE * _GRID_SIZE, _PATCH_VALUES)
