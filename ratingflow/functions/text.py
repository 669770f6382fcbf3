"""Regex-based tokenisation that runs in the JVM.

The rules follow the Penn Treebank conventions: punctuation and clitics become separate tokens,
while hyphens, slashes and periods inside a word do not split it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TERM_LENGTH = 2

# Characters that always form a separate token.
_PUNCTUATION = r';@#$%&?!*()\[\]{}<>"`“”‘’«»'
# Suffixes that are split off a word.
_CLITICS = "n't|'s|'m|'d|'ll|'re|'ve"
# Contractions that are split after their third letter.
_FUSED_CONTRACTIONS = "cannot|gimme|gonna|gotta|lemme|wanna"

_SPACE = r"\p{IsWhite_Space}"
_PIECE_START = rf"(?<![^{_SPACE}])"
_PIECE_END = rf"(?![^{_SPACE}])"

# Applied in order: split off punctuation, then trailing periods and apostrophes,
# and then clitics.
_SPLIT_RULES = (
    (rf"[{_PUNCTUATION}]|--|\.{{2,}}|[,:](?![0-9])", " $0 "),
    (rf"(?=[.'])(?!\.\.)(?:\G(?!\A)|(?<![.'])(?=[.']++{_PIECE_END})).", " $0"),
    (rf"(?=[n'])(?:{_CLITICS}){_PIECE_END}", " $0"),
)
_TOKEN_PATTERN = (
    rf"(?=(?:{_FUSED_CONTRACTIONS}){_PIECE_END}){_PIECE_START}...|[^{_SPACE}]+"
)

_DELIMITER_CHARS = _PUNCTUATION + _SPACE
_WORD_START = rf"(?: |(?=\p{{L}})(?:\G|(?<=[{_DELIMITER_CHARS},:])|(?<=\.\.)))"
_WORD_END = (
    rf"(?=[.,]? |(?:{_CLITICS})?[.']*?(?:[{_DELIMITER_CHARS}]|\z|\.\.|[,:](?![0-9])))"
)
_WORD_PATTERN = rf"{_WORD_START}((?=[cglw][aeio][mn])(?=(?:{_FUSED_CONTRACTIONS}){_WORD_END})...|\p{{L}}+{_WORD_END})"


def tokens(text: Column | str) -> Column:
    """Split text into lowercase word, clitic and punctuation tokens: "Can't!" becomes ca, n't and !."""
    spaced_text = F.lower(text)
    for pattern, replacement in _SPLIT_RULES:
        spaced_text = F.regexp_replace(spaced_text, pattern, replacement)
    return _extract_matches(spaced_text, _TOKEN_PATTERN)


def words(text: Column | str) -> Column:
    """Extract the purely alphabetic subset of `tokens` in a single scan."""
    return _extract_matches(
        F.replace(F.lower(text), F.lit("--"), F.lit(" ")), _WORD_PATTERN, group=1
    )


def terms(cleaned_text: Column | str) -> Column:
    """Extract the space-separated words of cleaned text that are long enough to be vocabulary terms."""
    return _extract_matches(cleaned_text, f"[^ ]{{{MIN_TERM_LENGTH},}}")


def extract_raw_terms(text: Column | str) -> Column:
    """Extract terms from raw text as lowercase sequences of letters, numbers and underscores."""
    return _extract_matches(F.lower(text), rf"[\p{{L}}\p{{N}}_]{{{MIN_TERM_LENGTH},}}")


def flatten(parts: Column | str) -> Column:
    """Join the non-null elements of a string array with single spaces."""
    return F.array_join(parts, " ")


def pool(*texts: Column | str) -> Column:
    """Concatenate text columns with single spaces. Nulls are treated as empty and keep their separator."""
    return F.array_join(F.array(*texts), " ", "")


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)
