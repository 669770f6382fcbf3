"""DuckDB reference queries for `ratingflow.plans.reviews`."""

from ratingflow.plans.shop_sql import (
    SUPPORTED_REVIEWS,
    SUPPORTED_WITH_TEXT,
    USABLE_REVIEWS,
    USER_TEXTS,
    build_support_cascade_sql,
)

_ITEM_SUPPORTED_REVIEWS = "(SELECT *, count(item_id) OVER (PARTITION BY item_id) AS item_rows FROM reviews QUALIFY item_rows >= 5)"

MIN_SUPPORT = f"SELECT review_id, item_id, item_rows FROM {_ITEM_SUPPORTED_REVIEWS}"

SUPPORT_CASCADE = (
    f"SELECT review_id, item_id, user_id, item_rows, user_rows FROM {SUPPORTED_REVIEWS}"
)

SUPPORT_K_CORE = """
    WITH RECURSIVE peeled AS (
        SELECT review_id, item_id, user_id, 0::BIGINT AS item_rows, 0::BIGINT AS user_rows, false AS settled
        FROM reviews WHERE item_id IS NOT NULL AND user_id IS NOT NULL
        UNION ALL
        SELECT *, bool_and(item_rows >= 5 AND user_rows >= 2) OVER () FROM (
            SELECT review_id, item_id, user_id, count(*) OVER (PARTITION BY item_id) AS item_rows,
                   count(*) OVER (PARTITION BY user_id) AS user_rows
            FROM peeled WHERE NOT settled)
        QUALIFY item_rows >= 5 AND user_rows >= 2)
    SELECT review_id, item_id, user_id, item_rows, user_rows FROM peeled WHERE settled"""

SUPPORT_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {min_item_rows} AS min_item_rows, {min_user_rows} AS min_user_rows, count(*) AS n_rows,
           count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(DISTINCT item_id) FILTER (WHERE kept < {min_item_rows}) AS n_items_below
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS kept FROM {build_support_cascade_sql("reviews", min_item_rows, min_user_rows)})"""
    for min_item_rows in (1, 2, 5, 10, 20)
    for min_user_rows in (1, 2, 3, 5)
)

PREPARED_REVIEWS = f"""
    SELECT review_id, item_id, user_id, rating, review_time, user_text
    FROM {SUPPORTED_WITH_TEXT} JOIN {USER_TEXTS} USING (review_id)"""

USABLE_RATINGS = f"""
    SELECT review_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx, rating
    FROM {USABLE_REVIEWS}"""

_FUNNEL_STAGES = {
    "loaded": "reviews",
    "item_support": _ITEM_SUPPORTED_REVIEWS,
    "user_support": SUPPORTED_REVIEWS,
    "has_text": SUPPORTED_WITH_TEXT,
    "has_product": USABLE_REVIEWS,
    "has_rating": f"{USABLE_REVIEWS} WHERE isfinite(rating)",
}
REVIEW_FUNNEL = " UNION ALL ".join(
    f"""
    SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, avg(rating) FILTER (WHERE isfinite(rating)) AS mean_rating
    FROM {source}"""
    for stage_no, (stage, source) in enumerate(_FUNNEL_STAGES.items(), 1)
)

TIME_ORDER = """
    SELECT review_id, review_time, row_number() OVER (ORDER BY review_time NULLS LAST, review_id) AS position
    FROM reviews"""

RATING_CLASSES = f"""
    WITH classes AS (SELECT rating, count(*) AS n_rows FROM {SUPPORTED_WITH_TEXT} WHERE isfinite(rating) GROUP BY 1),
    target AS (SELECT coalesce(round_even(avg(n_rows), 0), 0)::BIGINT FROM classes WHERE rating <> 5)
    SELECT *, if(rating = 5, least(n_rows, (SELECT * FROM target)), n_rows) AS n_rebalanced FROM classes"""

ID_INDEX = """
    SELECT kind, entity_id, row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1 AS idx
    FROM (SELECT 'user' AS kind, user_id AS entity_id FROM reviews UNION SELECT 'item', item_id FROM reviews)
    WHERE entity_id IS NOT NULL"""
