"""Dense integer indexes for user and item IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators.ranking import add_row_numbers
from ratingflow.session import map_concurrently
from ratingflow.sources.versions import VersionedTable

ENTITY_KINDS = ("user", "item")


def index_ids(df: DataFrame, kind: str, start: int = 0) -> DataFrame:
    """Assign a sequential ``<kind>_idx`` to each distinct non-null ``<kind>_id``, in code-point order."""
    ids_df = df.select(f"{kind}_id").dropna().distinct()
    return add_row_numbers(ids_df, [f"{kind}_id"], f"{kind}_idx", start)


def index_entities(
    reviews_df: DataFrame, existing_index_df: DataFrame | None = None
) -> DataFrame:
    """Index users and items as (kind, entity_id, idx).

    If ``existing_index_df`` is provided, return only the new IDs, numbered after the existing ones.
    """
    offsets = (
        {}
        if existing_index_df is None
        else dict(existing_index_df.groupBy("kind").count().collect())
    )

    def index_kind(kind: str) -> DataFrame:
        ids_df = reviews_df
        if existing_index_df is not None:
            existing_ids_df = existing_index_df.filter(f"kind = '{kind}'").selectExpr(
                f"entity_id AS {kind}_id"
            )
            ids_df = (
                ids_df.select(f"{kind}_id")
                .distinct()
                .join(existing_ids_df, f"{kind}_id", "left_anti")
            )
        indexed_df = index_ids(ids_df, kind, offsets.get(kind, 0))
        return indexed_df.selectExpr(
            f"'{kind}' AS kind", f"{kind}_id AS entity_id", f"{kind}_idx AS idx"
        )

    users_df, items_df = map_concurrently(
        reviews_df.sparkSession, index_kind, ENTITY_KINDS
    )
    return users_df.unionByName(items_df)


class PersistentIdIndex:
    """An append-only ID index. Existing entries never change, so trained embeddings stay valid."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, "kind string, entity_id string, idx bigint"
        )

    def read(self) -> DataFrame:
        return self._table.read_all()

    def extend(self, reviews_df: DataFrame) -> DataFrame:
        """Append and return index entries for the new IDs in ``reviews_df``. Skip the write if there are none."""
        new_ids_df = index_entities(
            reviews_df, self.read() if self._table.versions() else None
        )
        return new_ids_df if new_ids_df.isEmpty() else self._table.write(new_ids_df)
