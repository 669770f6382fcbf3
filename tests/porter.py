"""Word-by-word reference Porter2 stemmer, used to verify the library's column expressions."""

from ratingflow.operators.stemming import (
    EXCEPTIONS,
    INVARIANT_WORDS,
    STEP_2_SUFFIXES,
    STEP_3_SUFFIXES,
    STEP_4_SUFFIXES,
)

VOWELS = set("aeiouy")
PLURAL_SUFFIXES = ("sses", "ied", "ies", "us", "ss", "s")
TENSE_SUFFIXES = ("eed", "eedly", "ed", "edly", "ing", "ingly")
ALL_SUFFIXES = (
    *PLURAL_SUFFIXES,
    *TENSE_SUFFIXES,
    *STEP_2_SUFFIXES,
    *STEP_3_SUFFIXES,
    *STEP_4_SUFFIXES,
)


def stem(token: str) -> str:
    if token in EXCEPTIONS or len(token) < 3:
        return EXCEPTIONS.get(token, token)
    word = ""
    for letter in token:
        word += "Y" if letter == "y" and (not word or word[-1] in VOWELS) else letter
    r1 = next(
        (
            len(prefix)
            for prefix in ("gener", "commun", "arsen")
            if word.startswith(prefix)
        ),
        _find_region_start(word, 0),
    )
    r2 = _find_region_start(word, r1)

    base, suffix = _split_suffix(word, PLURAL_SUFFIXES)
    if suffix == "sses":
        word = base + "ss"
    elif suffix in ("ied", "ies"):
        word = base + ("i" if len(base) > 1 else "ie")
    elif suffix == "s" and VOWELS & set(base[:-1]):
        word = base
    if word in INVARIANT_WORDS:
        return word

    base, suffix = _split_suffix(word, TENSE_SUFFIXES)
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and VOWELS & set(base):
        if base.endswith(tuple(2 * letter for letter in "bdfgmnprt")):
            word = base[:-1]
        else:
            word = base + "e" * (
                base.endswith(("at", "bl", "iz"))
                or (len(base) <= r1 and _ends_with_short_syllable(base))
            )
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    valid_preceding_letters = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
    for replacements, region_start in (
        (STEP_2_SUFFIXES, r1),
        (STEP_3_SUFFIXES, r1),
        (STEP_4_SUFFIXES, r2),
    ):
        base, suffix = _split_suffix(word, replacements)
        in_region = len(base) >= (r2 if suffix == "ative" else region_start)
        if (
            suffix
            and in_region
            and base[-1] in valid_preceding_letters.get(suffix, base)
        ):
            word = base + replacements[suffix]

    base = word[:-1]
    drop_final_e = word[-1] == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_with_short_syllable(base))
    )
    return (
        base if drop_final_e or (word.endswith("ll") and len(base) >= r2) else word
    ).replace("Y", "y")


def _find_region_start(word: str, start: int) -> int:
    for i in range(start + 1, len(word)):
        if word[i - 1] in VOWELS and word[i] not in VOWELS:
            return i + 1
    return len(word)


def _split_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def _ends_with_short_syllable(word: str) -> bool:
    vowel_pattern = [letter in VOWELS for letter in word[-3:]]
    return vowel_pattern == [True, False] or (
        vowel_pattern == [False, True, False] and word[-1] not in "wxY"
    )
