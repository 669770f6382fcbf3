"""Identify the language of web pages by combining four signals with Bayes' rule.

The posterior P(language | page) is proportional to::

    P(text | language) * P(declared | language) * P(language | suffix, domain, host)

The text model is naive Bayes over byte trigrams. Each page casts a soft vote based on its text alone, and the
other terms are estimated by aggregating those votes per group, so declarations and suffixes are weighted by
their reliability in this crawl. The prior is smoothed hierarchically: crawl, suffix (top-level domain), domain,
host. To avoid double counting, each level is a leave-one-out estimate: the suffix level excludes the page's
domain, the domain level excludes its host, and the host level excludes the page itself.
"""

from __future__ import annotations

import html
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.batches import from_matrix
from ratingflow.llm.corpus import (
    SPACE,
    split_batches,
    flatten_normalised_bytes,
    pad_text,
)
from ratingflow.operators.lookup import join_lookup
from ratingflow.session import batch_udf, map_batches, materialize

UNDETERMINED = "und"
# Together with the bucket count below, this caps the model size at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_GRAM_BYTES = 3

# Default language for each country-code TLD. This is only a prior, which the votes can override.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(("au", "ie", "nz", "uk", "us"), "en"),
    **dict.fromkeys(("ar", "cl", "es", "mx", "pe"), "es"),
    **{
        "at": "de",
        "br": "pt",
        "cn": "zh",
        "cz": "cs",
        "dk": "da",
        "gr": "el",
        "jp": "ja",
        "kr": "ko",
        "se": "sv",
    },
    **{
        code: code
        for code in (
            "de",
            "fi",
            "fr",
            "hu",
            "it",
            "nl",
            "no",
            "pl",
            "pt",
            "ro",
            "ru",
            "tr",
        )
    },
}
# Assumed accuracy of a declared language and of a country-code TLD before any votes are counted.
_DECLARED_TRUST, _SUFFIX_TRUST = 0.9, 0.7

# Comments, scripts and styles. If unclosed, they extend to the end of the page, as in a browser.
_COMMENT_SCRIPT_STYLE_PATTERN = (
    r"<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
)
# Closed nav and footer elements, allowing one level of same-tag nesting. The search for the closing tag stops at
# any other tag of that name to avoid quadratic time. For an unclosed element, only the tag is stripped.
_INNER_HTML_PATTERN = r"[^<]++|<(?!/?\2[\s/>])"
_BOILERPLATE_PATTERN = rf"<(nav|footer)(?=[\s/>])(?:{_INNER_HTML_PATTERN}|<\2(?:{_INNER_HTML_PATTERN})*+</\2\s*>)*+</\2\s*>"
_NON_CONTENT_PATTERN = (
    rf"(?is){_COMMENT_SCRIPT_STYLE_PATTERN}|{_BOILERPLATE_PATTERN}|<[^<>]*>"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
# The registered domain: two labels, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TrigramLanguageModel:
    """The log probability of each hashed byte trigram in each of ``languages``."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> TrigramLanguageModel:
        """Fit on the full ``text`` of rows labelled with a ``lang``. With no labels, the model predicts ``und``."""
        labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
            "lang", pad_text("text").alias("text")
        )
        language_rows = (
            docs.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        languages = sorted(lang for (lang,) in language_rows) or [UNDETERMINED]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")

        def count_trigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
            for batch in split_batches(batches, "text"):
                row, bucket = _hash_trigrams(batch["text"])
                language_offsets = (
                    np.searchsorted(languages, batch["lang"].to_pylist())
                    << _BUCKET_BITS
                )
                np.add.at(counts, language_offsets[row] + bucket, 1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        totals = (
            map_batches(labelled, count_trigrams, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        # Interpolate with a uniform distribution so the unseen-trigram penalty is independent of training set size.
        probabilities = (
            0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            + 0.01 / counts.shape[1]
        )
        return cls(languages, np.log(probabilities).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each padded text in each language, relative to its best language.

        Scores are divided by three because trigrams overlap.
        """
        scores = [np.zeros((0, len(self.languages)))]
        for batch in split_batches([pa.record_batch({"text": texts})], "text"):
            row, bucket = _hash_trigrams(batch["text"])
            scores.append(
                np.column_stack(
                    [
                        np.bincount(row, logp[bucket], len(batch))
                        for logp in self.log_probabilities
                    ]
                )
            )
        scaled_scores = np.concatenate(scores) / _GRAM_BYTES
        return scaled_scores - scaled_scores.max(axis=1, keepdims=True)


def identify_languages(
    pages: DataFrame, model: TrigramLanguageModel, smoothing: float = 4.0
) -> DataFrame:
    """Return the most probable ``lang`` and its ``probability`` for each row of ``pages`` (page_id, url, html).

    Also returns the signals: ``text_lang``, ``declared_lang``, ``suffix``, ``host`` and ``host_lang``.
    ``smoothing`` is a pseudo-count: the number of votes at which a group starts to outweigh its parent level.

    Null, empty or unparseable signals are neutral, and pages without text cast no vote. A page with no
    signals gets the most common language in the crawl, and ties go to the code that sorts first.
    Long pages are not truncated. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    signals = materialize(_extract_language_signals(pages, model), columnar=True)
    n_langs = len(model.languages)
    lang_codes = F.lit(list(model.languages))

    def sum_votes(alias: str) -> Column:
        return F.array(
            *(F.coalesce(F.sum(F.col("vote")[i]), F.lit(0.0)) for i in range(n_langs))
        ).alias(alias)

    def smooth_votes(votes_col: str, excluded_col: str, prior: Column) -> Column:
        """Return a group's vote distribution, excluding one subgroup and smoothed towards ``prior``."""
        other_votes = F.zip_with(
            votes_col,
            excluded_col,
            lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
        )
        return _normalise_probabilities(
            F.zip_with(
                F.coalesce(other_votes, F.lit([0.0] * n_langs)),
                prior,
                lambda n, p: n + smoothing * p,
            )
        )

    global_votes = np.array(signals.agg(sum_votes("votes")).first()[0]) + 1
    global_prior = F.lit((global_votes / global_votes.sum()).tolist())

    def build_prior(lang_hint: Column, weight: float) -> Column:
        mixture = F.zip_with(
            lang_codes,
            global_prior,
            lambda code, p: (1 - weight) * p + weight * (code == lang_hint).cast("int"),
        )
        return F.when(F.array_contains(lang_codes, lang_hint), mixture).otherwise(
            global_prior
        )

    hosts = materialize(
        signals.dropna(subset="host")
        .groupBy("suffix", "domain", "host")
        .agg(sum_votes("vote"))
    )
    sites = join_lookup(
        hosts, hosts.groupBy("domain").agg(sum_votes("domain_votes")), "domain"
    )
    sites = join_lookup(
        sites, hosts.groupBy("suffix").agg(sum_votes("suffix_votes")), "suffix"
    )
    suffix_lang = F.create_map(
        *(F.lit(item) for pair in SUFFIX_LANGUAGES.items() for item in pair)
    )[F.col("suffix")]
    sites = sites.withColumn(
        "given_suffix",
        smooth_votes(
            "suffix_votes", "domain_votes", build_prior(suffix_lang, _SUFFIX_TRUST)
        ),
    )
    given_domain = smooth_votes("domain_votes", "vote", F.col("given_suffix"))
    sites = sites.select(
        "host", F.col("vote").alias("host_votes"), given_domain.alias("given_domain")
    )
    declarations = signals.groupBy("declared_lang").agg(sum_votes("declared_votes"))
    joined = join_lookup(
        join_lookup(signals, declarations, "declared_lang", "left"),
        sites,
        "host",
        "left",
    )
    factors = joined.withColumns(
        {
            "given_host": smooth_votes(
                "host_votes", "vote", F.coalesce("given_domain", global_prior)
            ),
            "given_declared": smooth_votes(
                "declared_votes",
                "vote",
                build_prior(F.col("declared_lang"), _DECLARED_TRUST),
            ),
            "overall": global_prior,
        }
    )
    # P(evidence | language) is proportional to P(language | evidence) / P(language).
    product_sql = "text * (given_declared[i] / overall[i]) * given_host[i]"
    posteriors = factors.withColumn(
        "posterior",
        _normalise_probabilities(
            F.expr(f"transform(likelihoods, (text, i) -> {product_sql})")
        ),
    )

    def argmax_language(scores_col: str) -> Column:
        return F.element_at(
            lang_codes,
            F.expr(f"int(array_position({scores_col}, array_max({scores_col})))"),
        )

    return posteriors.select(
        "page_id",
        argmax_language("posterior").alias("lang"),
        F.array_max("posterior").alias("probability"),
        F.when(F.array_max("vote") > 0, argmax_language("vote")).alias("text_lang"),
        "declared_lang",
        "suffix",
        "host",
        F.when(F.col("host").isNotNull(), argmax_language("given_host")).alias(
            "host_lang"
        ),
    )


def _extract_language_signals(
    pages: DataFrame, model: TrigramLanguageModel
) -> DataFrame:
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        unescaped = pa.array(
            (html.unescape(text.as_py()) for text in texts), pa.large_string()
        )
        return from_matrix(np.exp(broadcast_model.value.log_likelihoods(unescaped)))

    def extract_or_null(source: str | Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(source, pattern, 1), F.lit(""))

    # Strip character references of over eight digits: they are invalid, and Python rejects very long integers.
    visible_text = pad_text(
        F.regexp_replace("html", _NON_CONTENT_PATTERN + r"|&#\d{9,}", " ")
    )
    parsed = pages.select(
        "page_id",
        extract_or_null(F.lower("url"), _HOST_PATTERN).alias("host"),
        F.lower(
            F.coalesce(
                *(
                    extract_or_null("html", pattern)
                    for pattern in _LANG_DECLARATION_PATTERNS
                )
            )
        ).alias("declared_lang"),
        batch_udf(pages.sparkSession, compute_likelihoods, "array<double>")(
            visible_text
        ).alias("likelihoods"),
    )
    zero_vote = F.array_repeat(F.lit(0.0), len(model.languages))
    return parsed.withColumns(
        {
            "domain": F.coalesce(extract_or_null("host", _DOMAIN_PATTERN), "host"),
            "suffix": F.substring_index("host", ".", -1),
            "vote": F.when(
                F.array_min("likelihoods") < 1,
                _normalise_probabilities(F.col("likelihoods")),
            ).otherwise(zero_vote),
        }
    )


def _normalise_probabilities(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(values, lambda x: x / total),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each trigram whose middle byte belongs to a letter."""
    data, offsets = flatten_normalised_bytes(texts)
    data[data <= ord("9")] = SPACE
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    starts = np.flatnonzero(data[1:-1] != SPACE)
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return row, trigrams[starts] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
