"""Detect licences using the Dice coefficient of word bigrams, in pure Spark SQL.

A licence is usually a small part of a document and may directly follow another, so matching works on spans:
every sequence of consecutive sentences or lines within a passage of licence-like text.
Dice(A, B) = 2|A & B| / (|A| + |B|) can reach t only if a fraction of at least r = t / (2 - t) of A's bigrams
occurs in the template, and the template's size is between r|A| and |A| / r. The overlap bound filters out
ordinary prose, and the size bound prunes candidate spans and templates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.corpus import get_document_texts
from ratingflow.llm.license_templates import TEMPLATES
from ratingflow.sources.tables import create_small_table

# Capped because the templates are broadcast and their bigrams are inlined in the query plan.
MAX_TEMPLATE_CHARS = 16 << 20
# Maximum number of consecutive non-licence sentences within a passage. They still lower the match score.
_MAX_GAP = 2
_SENTENCE_END_PATTERN = r"[\n\r]|[.!?][ \t]"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match every document against ``templates``, a sequence of (licence name, template text) pairs.

    Matching ignores case, punctuation, comment markers, line wrapping and the spelling "licence". Returns
    ``doc_id``; ``matches``, the spans that reach ``threshold``, each with its best template and its first
    and last sentence; their distinct ``licenses``; and the ``license`` and ``dice`` of the match with the highest
    weight (Dice times the number of shared bigrams). Ties go to the name that sorts first. Overlaps are
    resolved by keeping the disjoint spans with the highest total weight.

    Null, empty and unlicensed texts have no matches and a null licence. Long texts are not truncated.
    Rows are deduplicated by doc_id, null doc_ids are dropped, and other columns are ignored.
    """
    if (
        not 0 < threshold <= 1
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"threshold must lie in (0, 1], and templates hold at most {MAX_TEMPLATE_CHARS} characters"
        )
    min_overlap = threshold / (2 - threshold) - 1e-9
    templates_df = _template_bigrams(docs.sparkSession, templates)
    template_hashes = [hashes for (hashes,) in templates_df.select("hashes").collect()]
    max_bigrams = int(max(map(len, template_hashes), default=0) / min_overlap)
    spans = _candidate_spans(
        _find_license_passages(
            get_document_texts(docs),
            set().union(*template_hashes),
            min(min_overlap, 0.5),
        ),
        max_bigrams,
    )

    # Explode each template into every log2 size band that its bounds cover, so this becomes an equi-join.
    banded_templates = templates_df.selectExpr(
        "license",
        "wording",
        f"ceil(size(wording) * {min_overlap}D) AS fewest",
        f"floor(size(wording) / {min_overlap}D) AS most",
    ).selectExpr(
        "*", "explode(sequence(floor(log2(fewest)), floor(log2(most)))) AS band"
    )
    join_condition = F.expr(
        "band = floor(log2(size(bigrams))) AND size(bigrams) BETWEEN fewest AND most"
    )
    candidates = spans.join(
        F.broadcast(banded_templates), join_condition, "left"
    ).withColumn("n_shared", F.array_size(F.array_intersect("bigrams", "wording")))
    scored = candidates.withColumn(
        "dice", F.expr("2 * n_shared / (size(bigrams) + size(wording))")
    )
    match = F.expr(
        f"if(dice >= {threshold}D, struct(first, last, -dice AS rank, license, dice, n_shared), NULL)"
    )
    ranked = scored.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(match)).alias("ranked")
    )
    best_per_span_sql = "filter(ranked, (m, i) -> i = 0 OR m.first != ranked[i - 1].first OR m.last != ranked[i - 1].last)"
    top_match_sql = "array_min(transform(best, m -> struct(m.rank * m.n_shared, m.license, m.dice)))"
    return ranked.selectExpr(
        "doc_id", f"{_best_disjoint_matches_sql(best_per_span_sql)} AS best"
    ).selectExpr(
        "doc_id",
        f"{top_match_sql}.license AS license",
        f"{top_match_sql}.dice AS dice",
        "sort_array(array_distinct(best.license)) AS licenses",
        "transform(best, m -> struct(m.license, m.dice, m.first, m.last)) AS matches",
    )


def _normalise_text(text_col: str) -> Column:
    return F.replace(F.lower(text_col), F.lit("licenc"), F.lit("licens"))


def _bigrams_sql(words: str, pair_format: str = "concat({}, ' ', {})") -> str:
    pairs_sql = f"transform({words}, (word, i) -> {pair_format.format(f'get({words}, i - 1)', 'word')})"
    return f"array_distinct(slice({pairs_sql}, 2, size({words})))"


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    templates_df = create_small_table(spark, templates, "license string, text string")
    words = templates_df.select(
        "license",
        F.regexp_extract_all(_normalise_text("text"), F.lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    return words.filter("size(words) > 1").selectExpr(
        "license",
        f"{_bigrams_sql('words')} AS wording",
        f"{_bigrams_sql('words', 'xxhash64({}, {})')} AS hashes",
    )


def _find_license_passages(
    texts: DataFrame, vocabulary: set[int], min_overlap: float
) -> DataFrame:
    """Return the ``start`` and ``sentences`` of each licence-like passage, or one null row if a document has none."""
    raw_sentences = F.split(_normalise_text("text"), _SENTENCE_END_PATTERN)
    sentences = F.transform(
        raw_sentences,
        lambda sentence: F.regexp_extract_all(sentence, F.lit(_WORD_PATTERN), 0),
    )
    vocabulary_sql = ", ".join(f"{value}L" for value in sorted(vocabulary)) or "NULL"
    is_candidate_sql = f"size(filter(hashes, h -> h IN ({vocabulary_sql}))) >= greatest(1, {min_overlap}D * size(hashes))"
    hashes_sql = (
        f"transform(sentences, words -> {_bigrams_sql('words', 'xxhash64({}, {})')})"
    )
    passages_sql = f"""zip_with(
        filter(alike, (place, i) -> i = 0 OR place - alike[i - 1] > {_MAX_GAP + 1}),
        filter(alike, (place, i) -> i = size(alike) - 1 OR alike[i + 1] - place > {_MAX_GAP + 1}),
        (low, high) -> named_struct('start', low, 'sentences', slice(sentences, low + 1, high - low + 1)))"""
    return (
        texts.select(
            "doc_id",
            F.filter(sentences, lambda words: F.size(words) > 0).alias("sentences"),
        )
        .withColumn(
            "alike",
            F.expr(
                f"array_compact(transform({hashes_sql}, (hashes, n) -> if({is_candidate_sql}, n, NULL)))"
            ),
        )
        .selectExpr("doc_id", f"inline_outer({passages_sql})")
    )


def _candidate_spans(passages: DataFrame, max_bigrams: int) -> DataFrame:
    """Return the ``first`` and ``last`` sentence and the ``bigrams`` of each span with at most ``max_bigrams``.

    A span whose first or last sentence adds no new bigram scores the same as a shorter span and can be skipped.
    This keeps the cost linear in the passage length, no matter how often its lines repeat.
    """

    def count_bigrams_sql(start: str, length: str) -> str:
        words_sql = f"flatten(slice(sentences, {start} + 1, {length}))"
        return (
            f"transform(array({words_sql}), words -> size({_bigrams_sql('words')}))[0]"
        )

    # Exponential search: double the window length until it is too long, then negate it to mark the search as done.
    window_length_sql = f"""aggregate(sequence(0, int(log2(size(sentences)))), 2, (n, step) -> CASE
        WHEN n < 0 OR place + n >= size(sentences) THEN n
        WHEN exists(array({count_bigrams_sql("place", "n")}), k -> k <= {max_bigrams} AND k > {count_bigrams_sql("place + 1", "n - 1")}) THEN 2 * n
        ELSE -n END, n -> abs(n))"""
    windows_sql = f"""transform(sentences, (sentence, place) ->
        named_struct('first', start + place, 'ahead', slice(sentences, place + 1, {window_length_sql})))"""
    with_previous_word_sql = "transform(ahead, (own, n) -> if(n = 0, own, concat(slice(ahead[n - 1], -1, 1), own)))"
    # Bigrams stay in order of first occurrence, so each span's bigrams are a prefix of the accumulated array.
    spans_sql = f"""aggregate(
        transform({with_previous_word_sql}, words -> {_bigrams_sql("words")}),
        named_struct('next', first, 'seen', cast(array() AS array<string>),
            'ends', cast(array() AS array<struct<last: int, n: int>>)),
        (state, own) -> transform(array(array_union(state.seen, own)), seen -> if(size(state.seen) > {max_bigrams}, state,
            named_struct('next', state.next + 1, 'seen', seen, 'ends',
                if(size(seen) > size(state.seen) AND size(seen) <= {max_bigrams},
                    array_append(state.ends, named_struct('last', state.next, 'n', size(seen))), state.ends))))[0],
        state -> transform(state.ends, e -> named_struct('last', e.last, 'bigrams', slice(state.seen, 1, e.n))))"""
    return passages.selectExpr("doc_id", f"inline_outer({windows_sql})").selectExpr(
        "doc_id", "first", f"inline_outer({spans_sql})"
    )


def _best_disjoint_matches_sql(matches: str) -> str:
    """Build SQL that selects the disjoint matches with the highest total weight (weighted interval scheduling).

    ``matches`` must be sorted by first sentence. Each entry in ``choices`` is the best solution ending in a
    given match. Among solutions that end before the current match, only the best is kept.
    """
    matches_type = "array<struct<first: int, last: int, rank: double, license: string, dice: double, n_shared: int>>"
    predecessor = "array_min(filter(choices, c -> c.last < m.first))"
    return f"""aggregate(
        {matches},
        array(named_struct('cost', 0D, 'last', -1, 'chosen', cast(array() AS {matches_type}))),
        (choices, m) -> concat(filter(choices, c -> c.last >= m.first), array({predecessor}, named_struct(
            'cost', {predecessor}.cost + m.rank * m.n_shared, 'last', m.last, 'chosen', concat({predecessor}.chosen, array(m))))),
        choices -> array_min(choices).chosen)"""
