"""The Porter2 (Snowball) English stemmer, implemented as projections over a DataFrame of words."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words with a fixed stem.
EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
# Words that are not stemmed further once the plural suffix is removed.
INVARIANT_WORDS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
# Suffix replacements for steps 2, 3 and 4.
STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

_VOWEL, _OTHER = "[aeiouy]", "[^aeiouy]"
_SYLLABLE = f"{_OTHER}*+{_VOWEL}*+{_OTHER}?"
_R1_PREFIX_PATTERN = f"^(?:gener|commun|arsen|{_SYLLABLE})"

# SQL predicates on `base`, the word without the candidate suffix.
_IN_R1 = "length(base) >= r1"
_IN_R2 = "length(base) >= r2"
_ENDS_WITH_SHORT_SYLLABLE = (
    f"base RLIKE '({_OTHER}{_VOWEL}[^aeiouywxY]|^{_VOWEL}{_OTHER})$'"
)


def with_stems(words: DataFrame) -> DataFrame:
    """Return (word, stem) for a DataFrame of lowercase, alphabetic ``word`` values."""
    # Mark a y that acts as a consonant as Y; it is restored in the final step.
    df = words.selectExpr(
        "word", f"regexp_replace(word, '(^|{_VOWEL})y', '$1Y') AS stem"
    ).selectExpr(
        "*",
        f"length(regexp_extract(stem, '{_R1_PREFIX_PATTERN}', 0)) AS r1",
        f"length(regexp_extract(stem, '{_R1_PREFIX_PATTERN}{_SYLLABLE}', 0)) AS r2",
    )
    df = _strip_plural(df).withColumn("singular", F.col("stem"))
    df = _strip_tense(df).withColumn(
        "stem", F.expr(f"regexp_replace(stem, '^(.+{_OTHER})[yY]$', '$1i')")
    )
    has_valid_preceding_letter = "CASE ending WHEN 'ogi' THEN base LIKE '%l' WHEN 'li' THEN base RLIKE '[cdeghkmnrt]$' END"
    df = _replace_suffixes(
        df,
        STEP_2_SUFFIXES,
        f"{_IN_R1} AND coalesce({has_valid_preceding_letter}, true)",
    )
    df = _replace_suffixes(
        df, STEP_3_SUFFIXES, f"if(ending = 'ative', {_IN_R2}, {_IN_R1})"
    )
    df = _replace_suffixes(
        df, STEP_4_SUFFIXES, f"{_IN_R2} AND (ending != 'ion' OR base RLIKE '[st]$')"
    )
    should_drop_e = f"{_IN_R2} OR ({_IN_R1} AND NOT {_ENDS_WITH_SHORT_SYLLABLE})"
    df = _replace_suffixes(
        df,
        {"e": "", "l": ""},
        f"if(ending = 'e', {should_drop_e}, {_IN_R2} AND base LIKE '%l')",
    )
    default_stem_sql = f"if(length(word) < 3, word, if(singular IN {INVARIANT_WORDS}, singular, translate(stem, 'Y', 'y')))"
    return df.selectExpr(
        "word",
        f"coalesce({_build_map_sql(EXCEPTIONS)}[word], {default_stem_sql}) AS stem",
    )


def _strip_plural(df: DataFrame) -> DataFrame:
    return _apply_suffix_rule(
        df,
        ("sses", "ied", "ies", "us", "ss", "s"),
        f"""CASE WHEN ending = 'sses' THEN base || 'ss'
                 WHEN ending IN ('ied', 'ies') THEN base || if(length(base) > 1, 'i', 'ie')
                 WHEN ending = 's' AND base RLIKE '{_VOWEL}.' THEN base END""",
    )


def _strip_tense(df: DataFrame) -> DataFrame:
    return _apply_suffix_rule(
        df,
        ("eed", "eedly", "ed", "edly", "ing", "ingly"),
        f"""CASE WHEN ending IN ('eed', 'eedly') THEN if({_IN_R1}, base || 'ee', stem)
                 WHEN ending = '' OR base NOT RLIKE '{_VOWEL}' THEN stem
                 WHEN base RLIKE '(at|bl|iz)$' THEN base || 'e'
                 WHEN base RLIKE '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$' THEN left(base, length(base) - 1)
                 WHEN length(base) = r1 AND {_ENDS_WITH_SHORT_SYLLABLE} THEN base || 'e'
                 ELSE base END""",
    )


def _replace_suffixes(
    df: DataFrame, replacements: Mapping[str, str], condition: str
) -> DataFrame:
    return _apply_suffix_rule(
        df,
        replacements,
        f"CASE WHEN {condition} THEN base || {_build_map_sql(replacements)}[ending] END",
    )


def _apply_suffix_rule(
    df: DataFrame, suffixes: Iterable[str], new_stem_sql: str
) -> DataFrame:
    """Split the stem into ``base`` and its longest matching suffix, ``ending``, then apply ``new_stem_sql`` where non-null."""
    return (
        df.withColumn(
            "ending", F.expr(f"regexp_extract(stem, '({'|'.join(suffixes)})$', 0)")
        )
        .withColumn("base", F.expr("left(stem, length(stem) - length(ending))"))
        .withColumn("stem", F.expr(f"coalesce({new_stem_sql}, stem)"))
    )


def _build_map_sql(entries: Mapping[str, str]) -> str:
    return (
        "map("
        + ", ".join(f"'{key}', '{value}'" for key, value in entries.items())
        + ")"
    )
