"""DuckDB reference queries for the `ratingflow.plans.features` results that do not depend on pixel values."""

from ratingflow.plans.catalogue_sql import IMAGE_MANIFEST, COMBINED_PRODUCT_TEXT
from ratingflow.plans.shop_sql import USABLE_REVIEWS, USER_TEXTS, build_term_counts_sql

REVIEW_DOCUMENTS = f"""
    SELECT review_id, item_id, user_id, rating, review_time, user_text || ' ' || item_text AS document
    FROM {USABLE_REVIEWS} JOIN {USER_TEXTS} USING (review_id)
    JOIN (SELECT item_id, arg_min(item_text, product_row) AS item_text FROM ({COMBINED_PRODUCT_TEXT}) GROUP BY item_id)
    USING (item_id)"""

_WITH_COUNTS = f"WITH joined AS ({REVIEW_DOCUMENTS}), counts AS {build_term_counts_sql('joined', 'review_id', 'document')}"

TOP_TERM_WEIGHTS = f"""
    {_WITH_COUNTS},
    frequent AS (
        SELECT term, ln((1 + (SELECT count(*) FROM joined)) / (1 + count(*))) + 1 AS idf
        FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 64)
    SELECT review_id, term, term_idx, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY review_id)) AS weight
    FROM counts JOIN (SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx FROM frequent) USING (term)"""

DATASET_PROFILE = f"""
    {_WITH_COUNTS}
    SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           (SELECT count(DISTINCT term) FROM counts) AS text_width, (SELECT count(*) FROM counts) AS n_text_values,
           if(count(*) > 0, 48, 0) AS image_width, (SELECT count(*) FROM ({IMAGE_MANIFEST})) AS manifest_rows
    FROM joined"""
