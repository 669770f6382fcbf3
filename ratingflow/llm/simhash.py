"""Near-duplicate detection with SimHash (Charikar 2002) and the pigeonring principle (Qin and Xiao 2018).

Split two fingerprints into a ring of m segments. If their Hamming distance is at most d, there is a start
segment from which every chain of l consecutive segments differs in at most l*d/m bits. For d = 3 and m = 8 the
distance budgets are 0, 0, 1, 1, 1, 2, 2, 3. Four of a chain's first five segments must match, which gives 32-bit
equi-join keys where the pigeonhole principle gives 16. The rest of the chain prunes candidates within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.buckets import Pairs, assign_tiles, link_tiles
from ratingflow.llm.components import connected_components
from ratingflow.llm.corpus import (
    map_and_release,
    checkpoint_with_metrics,
    get_document_texts,
)
from ratingflow.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_KEY_SEGMENTS = 5
_SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_rows: int = 512
) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance ``max_distance``. No such pair is missed.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id in the connected component. Null
    and blank texts have fingerprint zero and are matched like any other. Long texts are not truncated.
    Rows are deduplicated by doc_id, null doc_ids are dropped, and other columns are ignored.
    """
    ring = SegmentRing(max_distance)
    fingerprints, _ = checkpoint_with_metrics(compute_fingerprints(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies")
        )
    )
    keys_sql = ", ".join(
        f"struct({start} AS chain_start, xxhash64({key_index}, fingerprint & {_to_signed_int64(mask)}L) AS bucket)"
        for key_index, (start, mask) in enumerate(ring.key_masks())
    )
    bucket_entries = distinct.selectExpr(
        "*", f"inline(array({keys_sql}))", "true AS is_home"
    )
    edges = link_tiles(assign_tiles(bucket_entries, tile_rows), ring.verifier)
    components = distinct.join(
        connected_components(edges, "id", "lowest_id"), "id", "left"
    )
    components = components.selectExpr(
        "fingerprint", "coalesce(component_id, id) AS component_id"
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and its SimHash ``fingerprint``: the bits set in over half of its word shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` is one shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(packed, np.int64),
                }
            )

    texts = get_document_texts(docs).selectExpr("doc_id", "binary(text) AS text")
    return map_and_release(texts, fingerprint_batches, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class SegmentRing:
    """Splits a fingerprint into a ring of segments and defines the Hamming distance budget of each chain."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 < self.n_segments <= FINGERPRINT_BITS:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def n_segments(self) -> int:
        return 2 * (self.max_distance + 1)

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.n_segments

    def mask(self, start: int, offsets: Iterable[int]) -> int:
        """Return the bitmask of the segments at the given ``offsets`` from ``start``."""
        segments = {(start + offset) % self.n_segments for offset in offsets}
        return sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * self.n_segments // FINGERPRINT_BITS in segments
        )

    def key_masks(self) -> list[tuple[int, int]]:
        """Return (chain start, join key mask) for each start and allowed set of differing prefix segments."""
        prefix = range(min(_KEY_SEGMENTS, self.n_segments))
        return [
            (start, self.mask(start, set(prefix) - set(differing)))
            for differing in combinations(prefix, self.budget(len(prefix)))
            if all(
                n_differing <= self.budget(offset + 1)
                for n_differing, offset in enumerate(differing, 1)
            )
            for start in range(self.n_segments)
        ]

    def verifier(self, batch: pa.RecordBatch):
        ids = batch["id"].to_numpy()
        starts = batch["chain_start"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        # Only check the longest chain for each budget: if it passes, the shorter ones do too.
        masks_by_budget = {
            self.budget(length): np.array(
                [self.mask(s, range(length)) for s in range(self.n_segments)], np.uint64
            )
            for length in range(1, self.n_segments)
        }

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
            diff_bits = fingerprints[left] ^ fingerprints[right]
            candidates = np.flatnonzero(ids[left] < ids[right])
            for budget, masks in reversed(masks_by_budget.items()):
                candidates = candidates[
                    np.bitwise_count(
                        diff_bits[candidates] & masks[starts[left[candidates]]]
                    )
                    <= budget
                ]
            candidates = candidates[
                np.bitwise_count(diff_bits[candidates]) <= self.max_distance
            ]
            return left[candidates], right[candidates]

        return verify_pairs


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _to_signed_int64(mask: int) -> int:
    return int(np.uint64(mask).view(np.int64))
