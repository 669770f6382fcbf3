"""DuckDB reference queries for `ratingflow.plans.catalogue`."""

from ratingflow.plans.shop_sql import (
    ITEM_IMAGE_FILES,
    HAS_PRODUCT_TEXT,
    ITEM_TEXTS,
    stem,
    build_suffix_sql,
)


def build_manifest_sql(products: str, passthrough_cols: str) -> str:
    last_segment = "regexp_extract(regexp_extract(url, '^[^?#]*'), '[^/]*$')"
    return f"""
        SELECT {passthrough_cols}, item_id, url, item_id || {build_suffix_sql(last_segment)} AS file_name
        FROM (SELECT *, if(len(image_urls_hi) > 0, image_urls_hi[1], image_urls[1]) AS url FROM {products})
        WHERE item_id IS NOT NULL AND url IS NOT NULL"""


COMBINED_PRODUCT_TEXT = f"""
    SELECT product_row, item_id, item_text FROM products JOIN {ITEM_TEXTS} USING (product_row)
    WHERE {HAS_PRODUCT_TEXT}"""

PRODUCT_DROP_REASONS = f"""
    SELECT product_row, item_id,
           CASE WHEN NOT {HAS_PRODUCT_TEXT} THEN 'no_text' WHEN item_id IS NULL THEN 'no_id'
                WHEN row_number() OVER (PARTITION BY item_id, {HAS_PRODUCT_TEXT} ORDER BY product_row) > 1 THEN 'repeat'
                WHEN file_name IS NULL THEN 'no_file' WHEN NOT readable THEN 'unreadable' ELSE 'kept' END AS outcome,
           coalesce(n, 0) AS n_reviews
    FROM products LEFT JOIN {ITEM_IMAGE_FILES} USING (item_id)
    LEFT JOIN (SELECT item_id, count(*) AS n FROM reviews GROUP BY item_id) USING (item_id)"""

IMAGE_MANIFEST = build_manifest_sql("products", "product_row")

PENDING_ASSETS = f"""
    SELECT file_name, arg_min(item_id, product_row) AS item_id, arg_min(url, product_row) AS url,
           count(*) AS n_rows, count(DISTINCT url) AS n_urls
    FROM ({IMAGE_MANIFEST}) WHERE file_name NOT IN (SELECT file_name FROM image_files) GROUP BY file_name"""

MATCHED_ASSETS = f"""
    SELECT product_row, item_id,
           if(product_row = min(product_row) OVER (PARTITION BY item_id), file_name, NULL) AS file_name
    FROM products LEFT JOIN {ITEM_IMAGE_FILES} USING (item_id)"""

ASSET_COVERAGE = f"""
    SELECT asset_id, CASE WHEN f.n IS NULL THEN 'no_file' WHEN p.n IS NULL THEN 'orphan' ELSE 'both' END AS state,
           coalesce(p.n, 0) AS n_product_rows, coalesce(f.n, 0) AS n_files, coalesce(bytes, 0)::BIGINT AS n_bytes
    FROM (SELECT item_id AS asset_id, count(*) AS n FROM products WHERE item_id IS NOT NULL GROUP BY 1) p
    FULL JOIN (SELECT {stem("file_name")} AS asset_id, count(*) AS n, sum(octet_length(content)) AS bytes
               FROM image_files GROUP BY 1) f USING (asset_id)"""
