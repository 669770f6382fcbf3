"""DuckDB reference queries for `ratingflow.plans.deliveries`."""

from ratingflow.plans.reviews_sql import ID_INDEX

# Each field type pairs its accepted JSON types with a SQL template that extracts the value at {path} from `doc`.
_ARRAY_ELEMENTS = "json_extract_string(doc, {path} || '[*]')"
_IF_LIST = "CASE json_type(doc, {path}) WHEN 'ARRAY' THEN "
_ID = "'VARCHAR'", "(doc ->> {path})"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'", "try_cast(doc ->> {path} AS DOUBLE)"
_INTEGER = "'BIGINT', 'UBIGINT'", "try_cast(doc ->> {path} AS BIGINT)"
_TEXT = (
    "'VARCHAR', 'ARRAY'",
    _IF_LIST
    + f"coalesce(array_to_string({_ARRAY_ELEMENTS}, ' '), '') ELSE {_ID[1]} END",
)
_TEXT_PARTS = (
    "'VARCHAR', 'ARRAY'",
    _IF_LIST + f"{_ARRAY_ELEMENTS} WHEN 'VARCHAR' THEN [{_ID[1]}] END",
)
_URLS = "'ARRAY'", _IF_LIST + f"{_ARRAY_ELEMENTS} END"


def _build_validation_sql(
    table: str, fields: dict[str, tuple[str, tuple[str, str]]]
) -> str:
    """Build a subquery of deduplicated lines with typed columns and ``malformed`` and ``mistyped`` flags."""
    columns, mistyped_conditions = [], []
    for column, (key, (accepted_types, template)) in fields.items():
        path = f"'$.{key}'"
        value = template.format(path=path)
        columns.append(f"{value} AS {column}")
        element_types = f"json_type(doc, {path} || '[*]')"
        mistyped_conditions.append(
            f"""coalesce(json_type(doc, {path}) <> 'NULL' AND (json_type(doc, {path}) NOT IN ({accepted_types})
                OR {value} IS NULL OR NOT list_has_all(['VARCHAR', 'NULL'], {element_types})), false)"""
        )
    # DuckDB's parser accepts trailing commas, NaN and Infinity, which are invalid in strict JSON.
    without_strings = r"""regexp_replace(raw_line, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict_json = rf"json_valid(raw_line) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"""(
        SELECT *, doc IS NULL AS malformed, {" OR ".join(mistyped_conditions)} AS mistyped, {", ".join(columns)}
        FROM (SELECT *, if({is_strict_json} AND regexp_matches(raw_line, '^\\s*\\{{'), raw_line, NULL) AS doc
              FROM (SELECT DISTINCT * FROM {table})))"""


_VALIDATED_LINES = {
    "reviews": _build_validation_sql(
        "review_lines",
        {
            "item_id": ("asin", _ID),
            "user_id": ("reviewerID", _ID),
            "rating": ("overall", _NUMBER),
            "review_text": ("reviewText", _TEXT),
            "summary": ("summary", _TEXT),
            "review_time": ("unixReviewTime", _INTEGER),
        },
    ),
    "products": _build_validation_sql(
        "product_lines",
        {
            "item_id": ("asin", _ID),
            "title": ("title", _TEXT),
            "brand": ("brand", _TEXT),
            "description": ("description", _TEXT_PARTS),
            "image_urls_hi": ("imageURLHighRes", _URLS),
            "image_urls": ("imageURL", _URLS),
        },
    ),
}
DELIVERED_REVIEWS = f"(SELECT * FROM {_VALIDATED_LINES['reviews']} WHERE NOT malformed AND NOT mistyped)"
DELIVERED_PRODUCTS = f"(SELECT * EXCLUDE (file_name) FROM {_VALIDATED_LINES['products']} WHERE NOT malformed AND NOT mistyped)"
REVIEW_COLUMNS = "item_id, user_id, rating, review_text, summary, review_time"
PRODUCT_COLUMNS = "item_id, title, brand, description, image_urls_hi, image_urls"

LOADED_REVIEWS = f"SELECT line_id, {REVIEW_COLUMNS} FROM {DELIVERED_REVIEWS}"

LOADED_PRODUCTS = f"SELECT line_id, {PRODUCT_COLUMNS} FROM {DELIVERED_PRODUCTS}"

FILE_VALIDATION_RESULTS = " UNION ALL ".join(f"""
    SELECT '{dump}' AS dump, file_name, count(*) AS n_lines, count(*) FILTER (WHERE malformed) AS n_malformed,
           count(*) FILTER (WHERE mistyped) AS n_mistyped,
           min(line_id) FILTER (WHERE malformed OR mistyped) AS first_bad_line,
           NOT bool_or(malformed OR mistyped) AS accepted
    FROM {lines} GROUP BY file_name""" for dump, lines in _VALIDATED_LINES.items())

OBSERVED_FIELDS = " UNION ALL ".join(f"""(
    WITH objects AS (SELECT line_id, doc FROM {lines} WHERE NOT malformed),
    entries AS (
        SELECT line_id, entry.key AS field, arg_max(entry.type, entry.id) AS found
        FROM objects, json_each(doc) AS entry GROUP BY line_id, entry.key)
    SELECT '{dump}' AS dump, field,
           CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(found) END AS json_type,
           count(*) AS n_lines,
           ((SELECT count(*) FROM objects) - sum(count(*)) OVER (PARTITION BY field))::BIGINT AS n_absent
    FROM entries GROUP BY 2, 3)""" for dump, lines in _VALIDATED_LINES.items())


def _merged(
    target: str, target_order_by: str, source: str, key_cols: list[str], columns: str
) -> str:
    def build_dedup_sql(table: str, order_by: str) -> str:
        return f"""
            SELECT {columns} FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_cols)}
            QUALIFY row_number() OVER (PARTITION BY {", ".join(key_cols)} ORDER BY {order_by}) = 1"""

    return f"""
        WITH kept AS ({build_dedup_sql(target, target_order_by)}),
        fresh AS ({build_dedup_sql(source, "received_at DESC, line_id DESC")}),
        different AS (SELECT * FROM fresh EXCEPT SELECT * FROM kept)
        SELECT *, 'inserted' AS change FROM different ANTI JOIN kept USING ({", ".join(key_cols)})
        UNION ALL SELECT *, 'updated' FROM different SEMI JOIN kept USING ({", ".join(key_cols)})
        UNION ALL SELECT *, 'unchanged' FROM kept ANTI JOIN different USING ({", ".join(key_cols)})"""


MERGED_CATALOGUE = _merged(
    "products", "product_row", DELIVERED_PRODUCTS, ["item_id"], PRODUCT_COLUMNS
)

MERGED_REVIEWS = _merged(
    "reviews",
    "review_id DESC",
    DELIVERED_REVIEWS,
    ["item_id", "user_id", "review_time"],
    REVIEW_COLUMNS,
)

EXTENDED_ID_INDEX = f"""
    WITH known AS ({ID_INDEX}), delivered AS {DELIVERED_REVIEWS}
    SELECT *, false AS is_new FROM known
    UNION ALL
    SELECT kind, entity_id,
           (SELECT count(*) FROM known WHERE known.kind = seen.kind)
               + row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1, true
    FROM (SELECT 'user' AS kind, user_id AS entity_id FROM delivered UNION SELECT 'item', item_id FROM delivered) seen
    ANTI JOIN known USING (kind, entity_id) WHERE entity_id IS NOT NULL"""
