"""Seeded, exact-size sampling and dataset splitting without shuffling the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.scalars import is_finite
from ratingflow.session import materialize

DEFAULT_SEED = 42
DOMINANT_RATING = 5.0
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_HASH_BITS = 64
_BITS_PER_PASS = 12
MAX_BOUNDARY_ROWS = 50_000


class RandomOrder:
    """A deterministic row ordering defined by a seeded hash of a unique key.

    The table is never sorted. Histograms of the leading hash bits locate the k-th row in a bucket
    small enough to collect, and the first k rows are selected by comparison with that boundary row.
    The ordering depends only on the seed, the namespace and the keys.
    """

    def __init__(self, rows: DataFrame, key: str, seed: int, namespace: str):
        self._key = F.col(key)
        self._draw = F.xxhash64(F.lit(f"{namespace}:{seed}"), key)
        self._draws = rows.select(self._draw.alias("draw"), self._key.alias("key"))
        self._top_buckets = _hash_prefix_histogram(
            self._draws, _HASH_BITS - _BITS_PER_PASS
        )
        self.n_rows = sum(count for _, count in self._top_buckets)

    def first(self, k: int) -> Column:
        """Return a predicate that is true for exactly the first ``k`` rows."""
        if not 0 < k < self.n_rows:
            return F.lit(k > 0)
        hashes, buckets = self._draws, self._top_buckets
        for shift in range(_HASH_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
            for bucket, count in buckets or _hash_prefix_histogram(hashes, shift):
                if k <= count:
                    break
                k -= count
            hashes = hashes.filter(f"shiftright(draw, {shift}) = {bucket}")
            buckets = None
            if count <= MAX_BOUNDARY_ROWS:
                boundary_hash, boundary_key = sorted(hashes.collect())[k - 1]
                return (self._draw < boundary_hash) | (
                    (self._draw == boundary_hash) & (self._key <= boundary_key)
                )
        raise ValueError("a random order needs a unique key")


def _hash_prefix_histogram(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(hashes.groupBy(F.shiftright("draw", shift)).count().collect())


def mark_sample(
    rows: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, int]:
    """Flag exactly ``fraction`` of the rows (rounded half to even) as ``picked``, and also return the sample size."""
    order = RandomOrder(rows, key, seed, "sample")
    sample_size = round(order.n_rows * _to_exact_fraction(fraction))
    return rows.withColumn("picked", order.first(sample_size)), sample_size


def sample_up_to_k(
    rows: DataFrame, n_rows: int, k: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``k`` of ``n_rows`` rows by seeded hash, to initialise or tune an algorithm that then reads all rows."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1) / 2.0**63
    return (
        rows.filter(uniform_hash * n_rows < 2 * k + 50).orderBy(uniform_hash).limit(k)
    )


@dataclass(frozen=True)
class SplitSizes:
    train: int
    validation: int
    test: int

    @classmethod
    def of(
        cls, n_rows: int, test_fraction: float, validation_fraction: float
    ) -> SplitSizes:
        """Apply the test fraction to all rows and the validation fraction to the remainder, rounding both up."""
        n_test = math.ceil(n_rows * _to_exact_fraction(test_fraction))
        n_validation = math.ceil(
            (n_rows - n_test) * _to_exact_fraction(validation_fraction)
        )
        return cls(n_rows - n_test - n_validation, n_validation, n_test)


def mark_splits(
    rows: DataFrame,
    key: str,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, SplitSizes]:
    """Add ``split``, an unstratified random train/validation/test assignment, and also return the split sizes."""
    order = RandomOrder(rows, key, seed, "split")
    sizes = SplitSizes.of(order.n_rows, test_fraction, validation_fraction)
    split = F.when(order.first(sizes.train), TRAIN).when(
        order.first(sizes.train + sizes.validation), VALIDATION
    )
    return rows.withColumn("split", split.otherwise(TEST)), sizes


def class_sizes(rows: DataFrame, label_column: str) -> DataFrame:
    """Count the rows for each finite label as ``n_rows``."""
    return (
        rows.filter(is_finite(label_column))
        .groupBy(label_column)
        .agg(F.expr("count(*) AS n_rows"))
    )


def mean_class_size(
    class_counts: DataFrame, label_column: str, excluded_label: float
) -> int:
    """Return the mean of the `class_sizes` without ``excluded_label``, rounded half to even, or 0 if none remain."""
    n_classes, n_rows = (
        class_counts.filter(F.col(label_column) != excluded_label)
        .agg(F.count("*"), F.sum("n_rows"))
        .first()
    )
    return round(Fraction(n_rows, n_classes)) if n_classes else 0


def build_downsampling_filter(
    rows: DataFrame,
    key: str,
    label_column: str = "rating",
    majority_label: float = DOMINANT_RATING,
    seed: int = DEFAULT_SEED,
) -> tuple[Column, int]:
    """Return a filter that downsamples the majority class to the mean size of the other classes, and that size."""
    labels = materialize(rows.select(key, label_column))
    target_size = mean_class_size(
        class_sizes(labels, label_column), label_column, majority_label
    )
    is_majority = F.col(label_column).eqNullSafe(majority_label)
    order = RandomOrder(labels.filter(is_majority), key, seed, "rebalance")
    return ~is_majority | order.first(target_size), target_size


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert via the decimal string to avoid floating-point error, so that 0.2 of 15 rows is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))
