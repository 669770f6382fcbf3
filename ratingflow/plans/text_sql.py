"""Exact DuckDB SQL equivalents of the `ratingflow.plans.text` queries, excluding stemming."""

from ratingflow.plans.deliveries_sql import DELIVERED_REVIEWS
from ratingflow.plans.shop_sql import (
    SUPPORTED_WITH_TEXT,
    USER_TEXTS,
    build_clean_text_sql,
    build_combined_text_sql,
    build_term_counts_sql,
    tokens,
)

_REVIEW_TERMS = build_term_counts_sql(USER_TEXTS, "review_id", "user_text")

REVIEW_TOKENS = f"SELECT review_id, {tokens('review_text')} AS tokens FROM reviews"

CLEANED_TEXTS = f"""
    SELECT review_id, body.clean AS clean_text, head.clean AS clean_summary
    FROM {build_clean_text_sql("reviews", "review_id", "review_text")} body
    JOIN {build_clean_text_sql("reviews", "review_id", "summary")} head USING (review_id)"""

VOCABULARY = f"""
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx, count(*) AS doc_freq,
           sum(n)::BIGINT AS total_count, ln((1 + (SELECT count(*) FROM reviews)) / (1 + count(*))) + 1 AS idf
    FROM {_REVIEW_TERMS} GROUP BY term"""

DOCUMENT_WEIGHTS = r"""
    WITH counts AS (
        SELECT doc_id, term, count(*) AS n
        FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
        GROUP BY doc_id, term),
    weighted AS (
        SELECT *, n * (ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
        FROM counts)
    SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM weighted"""

DELIVERED_VECTORS = f"""
    WITH delivered AS {DELIVERED_REVIEWS},
    texts AS {build_combined_text_sql("delivered", "line_id", ["review_text", "summary"], "user_text")},
    weighted AS (
        SELECT *, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY line_id)) AS weight
        FROM {build_term_counts_sql("texts", "line_id", "user_text")} LEFT JOIN model_terms USING (term))
    SELECT line_id, coalesce(list(term ORDER BY term) FILTER (WHERE idf IS NOT NULL), []) AS terms,
           coalesce(list(weight ORDER BY term) FILTER (WHERE idf IS NOT NULL), []) AS term_weights,
           coalesce(sum(n) FILTER (WHERE idf IS NULL), 0)::BIGINT AS n_unknown
    FROM delivered LEFT JOIN weighted USING (line_id) GROUP BY line_id"""

TOP_TERMS_BY_RATING = f"""
    SELECT rating, term, (row_number() OVER (PARTITION BY rating ORDER BY sum(n) DESC, term))::INT AS rank,
           sum(n)::BIGINT AS total_count, count(*) AS n_reviews
    FROM {SUPPORTED_WITH_TEXT} JOIN {_REVIEW_TERMS} USING (review_id)
    WHERE isfinite(rating) GROUP BY rating, term QUALIFY rank <= 50"""
