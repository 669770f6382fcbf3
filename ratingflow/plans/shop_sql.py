"""DuckDB SQL fragments shared by the other ``_sql`` modules."""

_SEPARATORS = r"""[;@#$%&?!*()\[\]{}<>"`“”‘’«»]|--|\.{2,}"""
_RAW_TOKEN = r"[^\s\x0b\x{85}\p{Z}]+"
_CLITIC = "(n''t|''s|''m|''d|''ll|''re|''ve)$"


def tokens(text_expr: str) -> str:
    padded_expr = (
        rf"regexp_replace(lower({text_expr}) || ' ', '({_SEPARATORS})', ' \1 ', 'g')"
    )
    for _ in range(
        2
    ):  # Two passes are needed because a match also consumes a following comma.
        padded_expr = rf"regexp_replace({padded_expr}, '([,:])([^0-9])', ' \1 \2', 'g')"
    trimmed_expr = "rtrim(piece, '.''')"
    word_expr = f"regexp_replace({trimmed_expr}, '{_CLITIC}', '')"
    return rf"""flatten(list_transform(regexp_extract_all({padded_expr}, '{_RAW_TOKEN}'), lambda piece:
        CASE WHEN regexp_full_match(piece, '\.+') THEN [piece] ELSE list_filter(
            if({word_expr} IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [{word_expr}[:3], {word_expr}[4:]], [{word_expr}])
            || [regexp_extract({trimmed_expr}, '{_CLITIC}')] || regexp_extract_all(piece[length({trimmed_expr}) + 1:], '.'),
            lambda token: token <> '') END))"""


def build_clean_text_sql(table: str, key: str, text_expr: str) -> str:
    """Build a subquery that returns ``key`` and the cleaned text as ``clean`` for every row of ``table``."""
    return rf"""(
        WITH tokenized AS (SELECT {key}, {tokens(text_expr)} AS tokens FROM {table}),
        placed AS (SELECT {key}, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized),
        kept AS (
            SELECT {key}, string_agg(coalesce(lemma, token), ' ' ORDER BY place) AS clean
            FROM placed LEFT JOIN lexicon ON word = token
            WHERE regexp_full_match(token, '\p{{L}}+') AND is_stop IS NOT TRUE GROUP BY {key})
        SELECT {key}, if(tokens IS NULL, NULL, coalesce(clean, '')) AS clean
        FROM tokenized LEFT JOIN kept USING ({key}))"""


def build_combined_text_sql(
    table: str, key: str, text_exprs: list[str], output_col: str
) -> str:
    """Build a subquery that returns ``key`` and the cleaned, concatenated ``text_exprs`` as ``output_col``."""
    joins = " ".join(
        f"JOIN {build_clean_text_sql(table, key, text_expr)} t{i} USING ({key})"
        for i, text_expr in enumerate(text_exprs)
    )
    concat_expr = " || ' ' || ".join(
        f"coalesce(t{i}.clean, '')" for i in range(len(text_exprs))
    )
    return f"(SELECT {key}, {concat_expr} AS {output_col} FROM {table} {joins})"


def build_term_counts_sql(table: str, key: str, text_expr: str) -> str:
    """Build a subquery that returns ``key``, ``term`` and the term frequency ``n``."""
    return f"""(
        SELECT {key}, term, count(*) AS n
        FROM (SELECT {key}, unnest(string_split({text_expr}, ' ')) AS term FROM {table})
        WHERE length(term) >= 2 GROUP BY {key}, term)"""


def build_suffix_sql(file_name_expr: str) -> str:
    return rf"regexp_extract({file_name_expr}, '(?s)^.+(\.[^.]+)$', 1)"


def stem(file_name_expr: str) -> str:
    return f"left({file_name_expr}, length({file_name_expr}) - length({build_suffix_sql(file_name_expr)}))"


def build_support_cascade_sql(
    table: str, min_item_rows: object = 5, min_user_rows: object = 2
) -> str:
    return f"""(
        SELECT *, count(user_id) OVER (PARTITION BY user_id) AS user_rows FROM (
            SELECT *, count(item_id) OVER (PARTITION BY item_id) AS item_rows FROM {table}
            QUALIFY item_rows >= {min_item_rows})
        QUALIFY user_rows >= {min_user_rows})"""


HAS_PRODUCT_TEXT = "(title IS NOT NULL OR brand IS NOT NULL OR description IS NOT NULL)"
SUPPORTED_REVIEWS = build_support_cascade_sql("reviews")
SUPPORTED_WITH_TEXT = f"(SELECT * FROM {SUPPORTED_REVIEWS} WHERE review_text IS NOT NULL OR summary IS NOT NULL)"
USER_TEXTS = build_combined_text_sql(
    "reviews", "review_id", ["review_text", "summary"], "user_text"
)
ITEM_TEXTS = build_combined_text_sql(
    "products",
    "product_row",
    ["title", "brand", "array_to_string(description, ' ')"],
    "item_text",
)

# SQL cannot decode images, so a file is considered readable if it has a PNG signature and IEND trailer.
ITEM_IMAGE_FILES = f"""(
    SELECT {stem("file_name")} AS item_id, min(file_name) AS file_name,
           arg_min(hex(content) LIKE '89504E470D0A1A0A%49454E44AE426082', file_name) AS readable
    FROM image_files GROUP BY 1)"""
USABLE_REVIEWS = f"""(
    SELECT * FROM {SUPPORTED_WITH_TEXT}
    WHERE item_id IN (SELECT item_id FROM products WHERE {HAS_PRODUCT_TEXT})
      AND item_id IN (SELECT item_id FROM {ITEM_IMAGE_FILES} WHERE readable))"""
