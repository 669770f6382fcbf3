"""Minimum-support filters that keep only items and users with enough reviews for training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.lookup import LookupTable, join_lookup
from ratingflow.session import materialize

MIN_ITEM_ROWS = 5
MIN_USER_ROWS = 2


def count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Count the rows for each non-null key."""
    return (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(F.expr(f"count(*) AS {count_column}"))
    )


def find_frequent_keys(
    df: DataFrame, key: str, min_rows: int, count_column: str
) -> LookupTable:
    """Return the non-null keys that have at least ``min_rows`` rows, with their counts in ``count_column``."""
    return LookupTable.of(
        count_by_key(df, key, count_column).filter(f"{count_column} >= {min_rows}"), key
    )


@dataclass(frozen=True)
class SupportCounts:
    """Review counts for items that meet minimum support, and for users with enough reviews of those items."""

    items: LookupTable
    users: LookupTable

    @classmethod
    def of(
        cls,
        reviews: DataFrame,
        min_item_rows: int = MIN_ITEM_ROWS,
        min_user_rows: int = MIN_USER_ROWS,
    ) -> SupportCounts:
        items = find_frequent_keys(reviews, "item_id", min_item_rows, "item_rows")
        frequent_item_reviews = items.join(
            reviews.select("item_id", "user_id"), "left_semi"
        )
        return cls(
            items,
            find_frequent_keys(
                frequent_item_reviews, "user_id", min_user_rows, "user_rows"
            ),
        )

    def among(self, items: LookupTable) -> SupportCounts:
        """Restrict to the given items without recomputing counts. Their columns are included in the same join."""
        return SupportCounts(items.combine(self.items), self.users)

    def keep(self, reviews: DataFrame) -> DataFrame:
        return self.items.join(self.users.join(reviews), keys_from=reviews)


def apply_support_cascade(
    reviews: DataFrame,
    min_item_rows: int = MIN_ITEM_ROWS,
    min_user_rows: int = MIN_USER_ROWS,
) -> DataFrame:
    """Drop low-support items, then low-support users, in one pass each. An item may end up below its threshold."""
    return SupportCounts.of(reviews, min_item_rows, min_user_rows).keep(reviews)


def compute_k_core(
    reviews: DataFrame,
    min_item_rows: int = MIN_ITEM_ROWS,
    min_user_rows: int = MIN_USER_ROWS,
) -> DataFrame:
    """Return the largest set of reviews in which every item and every user meets its threshold.

    Low-support items and users are alternately pruned from the user-item pair counts until
    convergence. Each pass joins only the ids it removes, which soon become few enough to broadcast.
    """
    pair_counts = materialize(
        _count_pairs(reviews).dropna(subset=["item_id", "user_id"])
    )
    key_thresholds = [("item_id", min_item_rows), ("user_id", min_user_rows)]
    n_converged = 0
    while n_converged < len(key_thresholds):
        key, min_rows = key_thresholds[0]
        low_support_keys = LookupTable.of(
            _sum_counts_by_key(pair_counts, key, "total")
            .filter(f"total < {min_rows}")
            .select(key),
            key,
        )
        if low_support_keys.n_rows:
            pair_counts = materialize(low_support_keys.join(pair_counts, "left_anti"))
            n_converged = 0
        n_converged += 1
        key_thresholds.reverse()
    core_item_reviews = join_lookup(
        reviews, _sum_counts_by_key(pair_counts, "item_id", "item_rows"), "item_id"
    )
    return join_lookup(
        core_item_reviews,
        _sum_counts_by_key(pair_counts, "user_id", "user_rows"),
        "user_id",
    )


def sweep_thresholds(
    reviews: DataFrame, item_thresholds: Sequence[int], user_thresholds: Sequence[int]
) -> DataFrame:
    """Count the reviews, users and items that `apply_support_cascade` would keep for each threshold combination.

    Each combination is a conditional aggregate column, unpivoted only at the end, so reviews are never duplicated.
    """
    grid = [
        (min_item, min_user)
        for min_item in item_thresholds
        for min_user in user_thresholds
    ]
    interactions = join_lookup(
        reviews.select("item_id", "user_id"),
        count_by_key(reviews, "item_id", "item_rows"),
        "item_id",
    )
    user_count_exprs = (
        F.expr(f"count_if(item_rows >= {min_item}) AS rows_{min_item}")
        for min_item in item_thresholds
    )
    user_counts = LookupTable.of(
        interactions.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*user_count_exprs),
        "user_id",
    )
    item_count_exprs = (
        F.expr(
            f"count_if(item_rows >= {min_item} AND rows_{min_item} >= {min_user}) AS kept_{min_item}_{min_user}"
        )
        for min_item, min_user in grid
    )
    item_counts = (
        user_counts.join(interactions).groupBy("item_id").agg(*item_count_exprs)
    )

    def aggregate_by_thresholds(df: DataFrame, metrics_template: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct({min_item} AS min_item_rows, {min_user} AS min_user_rows, {metrics_template.format(item=min_item, user=min_user)})"
            for min_item, min_user in grid
        )
        return df.selectExpr(f"array({structs_sql}) AS cells").selectExpr(
            "inline(cells)"
        )

    user_metrics = aggregate_by_thresholds(
        user_counts.rows,
        "coalesce(sum(if(rows_{item} >= {user}, rows_{item}, 0)), 0) AS n_rows, "
        "count_if(rows_{item} >= {user}) AS n_users",
    )
    item_metrics = aggregate_by_thresholds(
        item_counts,
        "count_if(kept_{item}_{user} > 0) AS n_items, "
        "count_if(kept_{item}_{user} > 0 AND kept_{item}_{user} < {item}) AS n_items_below",
    )
    return user_metrics.join(item_metrics, ["min_item_rows", "min_user_rows"])


def _count_pairs(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("item_id", "user_id").count()


def _sum_counts_by_key(
    pair_counts: DataFrame, key: str, count_column: str
) -> DataFrame:
    return pair_counts.groupBy(key).agg(F.expr(f"sum(count) AS {count_column}"))
