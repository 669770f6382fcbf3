"""Normalise free text to lower-case lemmas or stems, removing stop words, numbers and punctuation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import text
from ratingflow.functions.scalars import nested_literal
from ratingflow.operators.lookup import LookupTable
from ratingflow.operators.stemming import with_stems
from ratingflow.session import materialize
from ratingflow.sources.tables import SCHEMAS, create_small_table

MAX_INLINED_WORDS = 30_000
# Spark map lookups are linear scans, so inlined words are hash-bucketed into many small maps.
_N_BUCKETS = 2_048
_DROP_SENTINEL = "\x00"
# Fraction of rows sampled to estimate word frequencies. Affects which words are inlined, never the output.
SAMPLE_FRACTION = 0.02

# Differences from Spark's English stop word list: modal verbs that convey sentiment
# are kept, and fragments left by tokenising contractions are dropped.
_RETAINED_MODALS = "cannot could ought would".split()
_CONTRACTION_FRAGMENTS = (
    "ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mustn needn o re shan shouldn ve "
    "wasn weren won wouldn y"
).split()


def default_lexicon(spark: SparkSession) -> DataFrame:
    """Return a fallback lexicon of English stop words with no lemmas."""
    words = (
        set(StopWordsRemover.loadDefaultStopWords("english"))
        .difference(_RETAINED_MODALS)
        .union(_CONTRACTION_FRAGMENTS)
    )
    return create_small_table(
        spark, [(word, True, None) for word in sorted(words)], SCHEMAS["lexicon"]
    )


class TextCleaner:
    """Extracts alphabetic tokens and maps each one through a (word, replacement) table in a single pass.

    A null replacement drops the word, and unmatched words are left unchanged. A table of up to
    `MAX_INLINED_WORDS` rows is inlined as a literal, so cleaning needs neither a shuffle nor a Python UDF.
    For larger tables, only the most frequent words in the input are inlined and the rest are resolved by a join.
    """

    def __init__(self, replacements_df: DataFrame):
        entries = replacements_df.select(_bucket("word"), "word", "replacement").take(
            MAX_INLINED_WORDS + 1
        )
        self._maps = self._table = None
        if len(entries) > MAX_INLINED_WORDS:
            self._table = LookupTable.of(
                replacements_df.fillna(_DROP_SENTINEL, "replacement"), "word"
            )
        else:
            self._maps = _build_lexicon_literal(entries)

    @classmethod
    def lemmatizing(cls, lexicon: DataFrame) -> TextCleaner:
        """Create a cleaner that drops the lexicon's stop words and replaces other words with their lemma, if any."""
        entries_df = lexicon.filter("is_stop OR lemma IS NOT NULL")
        return cls(
            entries_df.selectExpr("word", "if(is_stop, NULL, lemma) AS replacement")
        )

    @classmethod
    def stemming(
        cls, lexicon: DataFrame, corpus_df: DataFrame, text_col: str
    ) -> TextCleaner:
        """Create a cleaner that drops stop words and stems the rest. Each distinct corpus word is stemmed once."""
        stems_df = with_stems(
            corpus_df.select(F.explode(text.words(text_col)).alias("word")).distinct()
        )
        stop_words_df = lexicon.filter("is_stop").select("word", "is_stop")
        changed_df = stems_df.join(stop_words_df, "word", "left").filter(
            "is_stop OR stem != word"
        )
        return cls(
            materialize(
                changed_df.selectExpr("word", "if(is_stop, NULL, stem) AS replacement")
            )
        )

    def clean(
        self, rows: DataFrame, key: str, text_cols: Mapping[str, Column | str]
    ) -> DataFrame:
        """Add a cleaned column for each name in ``text_cols``, preserving nulls. ``key`` must be unique per row."""
        words = {name: text.words(column) for name, column in text_cols.items()}
        if self._maps is None:
            return self._clean_by_join(rows, key, words)
        return rows.withColumns(
            {
                name: _join_words(F.transform(words[name], self._rewrite))
                for name in words
            }
        )

    def pool(
        self, rows: DataFrame, key: str, text_cols: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Clean each text column and concatenate them into ``name`` with single spaces, treating nulls as empty."""
        parts = {f"_part_{i}": column for i, column in enumerate(text_cols)}
        return (
            self.clean(rows, key, parts)
            .withColumn(name, text.pool(*parts))
            .drop(*parts)
        )

    def _rewrite(self, word: Column) -> Column:
        return F.coalesce(_lookup_replacement(self._maps, word), word)

    def _clean_by_join(
        self, rows: DataFrame, key: str, words: Mapping[str, Column]
    ) -> DataFrame:
        """Replace frequent words inline. Explode and join only the rare words, then restore the token order."""
        frequent_maps = self._frequent_words(rows, words)

        def build_entries(tokens: Column) -> Column:
            def build_entry(word: Column, pos: Column) -> Column:
                return F.struct(
                    pos.alias("place"),
                    _lookup_replacement(frequent_maps, word).alias("rewritten"),
                    word.alias("word"),
                )

            return F.transform(tokens, build_entry)

        unmatched = (
            F.filter(build_entries(column), lambda x: x["rewritten"].isNull())
            for column in words.values()
        )
        # The outer explode prevents Spark from inferring a filter that would tokenise each text a second time.
        fields_df = rows.select(
            key, F.posexplode_outer(F.array(*unmatched)).alias("field", "entries")
        )
        rare_words_df = materialize(
            fields_df.select(key, "field", F.inline("entries")).drop("rewritten")
        )
        entry_expr = (
            "struct(place, coalesce(replacement, word) AS rewritten, '' AS word)"
        )
        field_aggs = (
            F.expr(f"collect_set({entry_expr}) FILTER (WHERE field = {i})")
            for i in range(len(words))
        )
        resolved_df = (
            self._table.join(rare_words_df, "left")
            .groupBy(key)
            .agg(F.array(*field_aggs).alias("_rare"))
        )

        def reassemble_text(field_idx: int, tokens: Column) -> Column:
            merged_entries = F.concat(
                build_entries(tokens), F.coalesce(F.col("_rare")[field_idx], F.array())
            )
            return _join_words(F.sort_array(merged_entries)["rewritten"])

        cleaned_cols = {
            name: reassemble_text(i, words[name]) for i, name in enumerate(words)
        }
        return (
            rows.join(resolved_df, key, "left").withColumns(cleaned_cols).drop("_rare")
        )

    def _frequent_words(self, rows: DataFrame, words: Mapping[str, Column]) -> Column:
        """Build replacement maps for the most frequent words. Words not in the table map to themselves."""
        sample_df = rows.sample(SAMPLE_FRACTION, seed=0).select(
            F.explode_outer(F.array(*words.values())).alias("words")
        )
        counts_df = (
            sample_df.select(F.explode("words").alias("word")).groupBy("word").count()
        )
        top_words_df = materialize(
            counts_df.orderBy(F.desc("count"), "word").limit(MAX_INLINED_WORDS)
        )
        entries_df = self._table.join(top_words_df, "left").select(
            _bucket("word"), "word", F.coalesce("replacement", "word")
        )
        return _build_lexicon_literal(entries_df.collect())


def _build_lexicon_literal(entries: Iterable[Row]) -> Column:
    maps = [{} for _ in range(_N_BUCKETS)]
    for bucket, word, replacement in entries:
        maps[bucket][word] = _DROP_SENTINEL if replacement is None else replacement
    return nested_literal(maps, "array<map<string, string>>")


def _lookup_replacement(maps: Column, word: Column) -> Column:
    return F.try_element_at(F.get(maps, _bucket(word)), word)


def _bucket(word: Column | str) -> Column:
    return F.pmod(F.hash(word), F.lit(_N_BUCKETS))


def _join_words(words: Column) -> Column:
    return F.array_join(F.array_remove(words, _DROP_SENTINEL), " ")
