"""DuckDB reference queries for the `ratingflow.plans.pictures` results that do not require image decoding."""

from ratingflow.plans.shop_sql import stem, build_suffix_sql

ASSET_LISTING = f"""
    SELECT file_name, {stem("file_name")} AS stem, {build_suffix_sql("file_name")} AS suffix, octet_length(content) AS n_bytes
    FROM image_files"""

STANDARDIZED_VECTORS = """
    SELECT vec_id, dim,
           if(min(x) OVER place = max(x) OVER place, 0, (x - avg(x) OVER place) / stddev_pop(x) OVER place) AS z
    FROM (SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS dim, unnest(embedding)::DOUBLE AS x
          FROM embeddings)
    WHERE isfinite(x) WINDOW place AS (PARTITION BY dim)"""
