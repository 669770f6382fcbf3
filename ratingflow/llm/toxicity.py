"""Toxicity scoring with a classifier chain (Read et al. 2011).

Categories are predicted in order by logistic regression models. Each uses word and prefix counts from the
text's highest-scoring window, text shape features, and the probabilities of the preceding categories. During
training those probabilities are out-of-fold predictions, so later models weight them by their accuracy
on unseen text. The window slides over the whole text and term weights are non-negative, so a
passage contributes the same score regardless of the length of the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.batches import (
    from_matrix,
    to_list_array,
    to_matrix,
    as_contiguous_array,
)
from ratingflow.llm.corpus import (
    SMALL_BATCHES,
    SPACE,
    split_batches,
    sliding_uint64,
    flatten_normalised_bytes,
    map_and_release,
    pad_text,
    partition_count,
    hash_uint64,
)
from ratingflow.operators.ranking import top_k_per_group
from ratingflow.session import batch_udf, materialize, settings_applied
from ratingflow.sources.tables import create_small_table

_PREFIX_BYTES = range(4, 9)
_N_SHAPE_FEATURES = 3
# Term hash width. Leaves room to pack a row or group index into the same 64-bit integer.
_TERM_BITS = 44
_TERM_MASK = (1 << _TERM_BITS) - 1
_PREFILTER_BITS = 20
# A term's strength is the G statistic of its association with the label. This is the critical value at p = 0.001.
_MIN_CHI_SQUARE = 10.83
# The maximum G statistic of n unrelated words is about 2 ln n, so the window is sized to match the threshold.
_WINDOW_WORDS = int(np.exp(_MIN_CHI_SQUARE / 2))
# Divisor for the first shape feature, the log word count. The count is capped at one
# window, so all longer texts have the same decision threshold.
_LOG_WORDS_UNIT = 8
_LASSO, _RIDGE, _SWEEPS = 1.0, 0.01, 25
# Each entry adds one training copy of every text, keeping that fraction of its terms.
_DROPOUT_KEEP_RATES = (1.0, 0.5, 0.5, 0.5)
_MODEL_SCHEMA = "place int, category string, terms array<long>, weights array<double>, input_weights array<double>"


class TextFeatures(NamedTuple):
    """Term occurrences sorted by ``row`` and word ``position``, plus each text's shape features."""

    row: np.ndarray
    position: np.ndarray
    term: np.ndarray
    shape: np.ndarray

    def best_windows(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, index into sorted ``terms``, sublinear TF) for the terms in each text's highest-scoring window."""
        in_vocabulary = np.isin(self.term, terms)
        row = self.row[in_vocabulary].astype(np.int64)
        column = np.searchsorted(terms, self.term[in_vocabulary])
        locations = row << 32 | self.position[in_vocabulary]
        # Score change as each occurrence enters or leaves the window. Fixed-point integers keep the sums exact.
        enter_deltas, exit_deltas = np.zeros((2, len(locations) + 1), np.int64)
        indices_by_term = np.split(
            np.argsort(column, kind="stable"), np.cumsum(np.bincount(column))
        )
        for weight, indices in zip(weights, indices_by_term):
            rank = np.arange(len(indices))
            n_preceding = rank - np.searchsorted(
                locations[indices], locations[indices] - _WINDOW_WORDS, "right"
            )
            n_following = (
                np.searchsorted(locations[indices], locations[indices] + _WINDOW_WORDS)
                - rank
                - 1
            )
            increments = np.diff(
                np.rint(weight * 2**20 * _sublinear_tf(np.arange(len(indices) + 1)))
            )
            enter_deltas[indices + 1], exit_deltas[indices + 1] = (
                increments[n_preceding],
                increments[n_following],
            )
        window_scores = (
            enter_deltas.cumsum()[1:]
            - exit_deltas.cumsum()[
                np.searchsorted(locations, locations - _WINDOW_WORDS, "right")
            ]
        )
        max_scores, window_ends = np.zeros((2, len(self.shape)), np.int64)
        np.maximum.at(max_scores, row, window_scores)
        np.maximum.at(
            window_ends, row, np.where(window_scores == max_scores[row], locations, 0)
        )
        in_window = (window_ends[row] - _WINDOW_WORDS < locations) & (
            locations <= window_ends[row]
        )
        pairs, counts = np.unique(
            row[in_window] << _TERM_BITS | column[in_window], return_counts=True
        )
        return pairs >> _TERM_BITS, pairs & _TERM_MASK, _sublinear_tf(counts)


@dataclass(frozen=True)
class CategoryClassifier:
    """Binary classifier for one category. ``input_weights`` cover the intercept, shape features and earlier probabilities."""

    category: str
    terms: np.ndarray
    weights: np.ndarray
    input_weights: np.ndarray

    def evidence(self, texts: TextFeatures) -> np.ndarray:
        row, column, tf = texts.best_windows(self.terms, self.weights)
        return np.bincount(row, self.weights[column] * tf, len(texts.shape))

    def predict(self, texts: TextFeatures, earlier: Sequence[np.ndarray]) -> np.ndarray:
        return _sigmoid(
            self.evidence(texts)
            + _build_dense_features(texts, earlier) @ self.input_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    links: Sequence[CategoryClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_rows: int = 20_000,
        max_terms: int = 1000,
        n_folds: int = 4,
    ) -> ClassifierChain:
        """Fit on ``labels``, which has a doc_id and a 0/1 column for each of ``categories``, given in chain order.

        At most ``max_rows`` labelled documents are used, sampled by a hash of their id, and each model
        selects from its top ``max_terms`` terms. Identical texts are deduplicated, so they cannot span folds.
        Conflicting labels resolve to 1, and a null label excludes a row from that category's model only.
        A category with no labels gets probabilities near zero.
        """
        sample = _sample_labelled_texts(docs, labels, categories, max_rows, n_folds)
        with settings_applied(docs.sparkSession, SMALL_BATCHES):
            candidates = _select_candidate_terms(
                sample, n_folds, len(categories), max_terms
            )
            vocabulary = np.unique(
                np.concatenate([terms for terms, _ in candidates.values()])
            )
            texts, folds, answers = _collect_training_data(
                sample, vocabulary, len(categories)
            )
        classifiers, earlier = [], []
        for category_idx, category in enumerate(categories):
            fit = partial(_fit_link, category, texts, earlier[:category_idx], folds)
            classifiers.append(
                fit(*candidates[n_folds, category_idx], answers[:, category_idx])
            )
            if category_idx < len(categories) - 1:
                out_of_fold = np.zeros(len(folds))
                for fold in range(n_folds):
                    classifier = fit(
                        *candidates[fold, category_idx],
                        np.where(folds == fold, -1, answers[:, category_idx]),
                    )
                    out_of_fold[folds == fold] = classifier.predict(texts, earlier)[
                        folds == fold
                    ]
                earlier.append(out_of_fold)
        return cls(classifiers)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``scores``, a struct of one probability per category, replacing any column of that name.

        Each row is scored independently on its full ``text`` without a shuffle, so duplicate rows and
        nulls in other columns pass through. A null text is scored as an empty string.
        """
        vocabulary = np.unique(
            np.concatenate([classifier.terms for classifier in self.links])
        )

        def predict(column: pa.Array) -> pa.Array:
            texts = _extract_vocabulary_terms(column, vocabulary)
            probabilities = []
            for classifier in self.links:
                probabilities.append(classifier.predict(texts, probabilities))
            return pa.StructArray.from_arrays(
                probabilities, [classifier.category for classifier in self.links]
            )

        fields = ", ".join(
            f"`{classifier.category}`: double" for classifier in self.links
        )
        score_udf = batch_udf(docs.sparkSession, predict, f"struct<{fields}>")
        return docs.withColumn("scores", score_udf(pad_text("text")))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (category_idx, category, *(array.tolist() for array in arrays))
            for category_idx, (category, *arrays) in enumerate(map(astuple, self.links))
        ]
        create_small_table(spark, rows, _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClassifierChain:
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        return cls(
            [
                CategoryClassifier(
                    name, np.array(terms, np.int64), *map(np.array, weight_lists)
                )
                for _, name, terms, *weight_lists in rows
            ]
        )


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    n_folds: int,
) -> DataFrame:
    """Sample distinct texts with a ``fold`` and one label per category in ``answers``: 1, 0, or -1 if missing."""
    label_columns = [
        f"answer_{category_idx}" for category_idx in range(len(categories))
    ]
    encoded_labels = labels.selectExpr(
        "doc_id", *(f"coalesce(int(int(`{name}`) > 0), -1)" for name in categories)
    )
    matched_labels = encoded_labels.toDF("doc_id", *label_columns).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), *label_columns).limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = (
        texts.groupBy("text")
        .agg(F.array(*map(F.max, label_columns)).alias("answers"))
        .select(
            pad_text("text").alias("text"),
            F.pmod(F.xxhash64("text"), n_folds).alias("fold"),
            "answers",
        )
    )
    return materialize(sample)


def _select_candidate_terms(
    sample: DataFrame, n_folds: int, n_categories: int, max_terms: int
) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """Return the top terms and their G statistics by (held-out fold, category). Fold ``n_folds`` means no holdout."""
    label_counts = sample.groupBy("fold", "answers").count().collect()
    term_counts = map_and_release(
        sample, _count_terms, "term long, fold long, answers array<int>, n long"
    )
    fold_categories = [
        (fold, category_idx)
        for fold in range(n_folds + 1)
        for category_idx in range(n_categories)
    ]
    contingency_tables = ", ".join(
        f"""named_struct('cell', {cell_id},
            'holding', sum(if(fold != {fold} AND answers[{category_idx}] >= 0, n, 0)),
            'both', sum(if(fold != {fold} AND answers[{category_idx}] = 1, n, 0)),
            'known', {sum(n for other_fold, answers, n in label_counts if other_fold != fold and answers[category_idx] >= 0)}D,
            'positive', {sum(n for other_fold, answers, n in label_counts if other_fold != fold and answers[category_idx] == 1)}D)"""
        for cell_id, (fold, category_idx) in enumerate(fold_categories)
    )
    # Repartition first: counts are already summed per batch, so a partial aggregate would only widen the rows.
    repartitioned = term_counts.repartition(
        partition_count(sample.sparkSession), "term"
    )
    by_term = repartitioned.groupBy("term").agg(
        F.expr(f"array({contingency_tables}) AS tables"), F.sum("n").alias("n")
    )
    positive_terms = (
        by_term.filter("n > 1")
        .selectExpr("term", "inline(tables)")
        .filter("both * known > holding * positive")
    )
    outcomes = ("both", "positive"), ("(holding - both)", "(known - positive)")
    g_statistic = " + ".join(
        f"nvl(2 * {observed} * ln(try_divide({observed} * known, holding * {class_count})), 0)"
        for observed, class_count in outcomes
    )
    significant_terms = positive_terms.selectExpr(
        "cell", "term", f"round({g_statistic}, 6) AS strength"
    ).filter(f"strength >= {_MIN_CHI_SQUARE}")
    top_terms = (
        top_k_per_group(
            significant_terms, ["cell"], [F.desc("strength"), "term"], max_terms
        )
        .toArrow()
        .sort_by("term")
    )
    cell_ids, terms, strengths = (
        top_terms[name].to_numpy() for name in ("cell", "term", "strength")
    )
    return {
        key: (terms[cell_ids == cell_id], strengths[cell_ids == cell_id])
        for cell_id, key in enumerate(fold_categories)
    }


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch, grouped by fold and label combination."""
    for rows in split_batches(batches, "text", 1 << 22):
        answers = rows["answers"].flatten().to_numpy().reshape(len(rows), -1)
        groups, group = np.unique(
            np.column_stack([rows["fold"].to_numpy(), answers]),
            axis=0,
            return_inverse=True,
        )
        keys, counts = np.unique(
            np.concatenate(list(_iter_distinct_terms(rows, group))), return_counts=True
        )
        group_values = groups[keys >> _TERM_BITS]
        answers = from_matrix(group_values[:, 1:].astype(np.int32))
        yield pa.record_batch(
            {
                "term": keys & _TERM_MASK,
                "fold": group_values[:, 0].copy(),
                "answers": answers,
                "n": counts,
            }
        )


def _iter_distinct_terms(
    rows: pa.RecordBatch, group: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each text's distinct terms packed with its ``group`` index, one chunk of texts at a time."""
    for chunk in split_batches([rows], "text"):
        row, _, term, _ = _extract_all_terms(chunk["text"])
        pairs = _deduplicate_sorted(row << _TERM_BITS | term)
        yield group[pairs >> _TERM_BITS] << _TERM_BITS | pairs & _TERM_MASK
        group = group[len(chunk) :]


def _collect_training_data(
    sample: DataFrame, vocabulary: np.ndarray, width: int
) -> tuple[TextFeatures, np.ndarray, np.ndarray]:
    """Collect the sample's features, folds and labels to the driver. Raw texts stay on the executors."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _extract_vocabulary_terms(batch["text"], vocabulary)
            terms_per_row = np.bincount(texts.row, minlength=len(batch))
            features = batch.drop_columns("text").append_column(
                "positions", to_list_array(terms_per_row, texts.position)
            )
            features = features.append_column(
                "terms", to_list_array(terms_per_row, texts.term)
            )
            yield features.append_column("shape", from_matrix(texts.shape))

    schema = "fold long, answers array<int>, positions array<int>, terms array<long>, shape array<double>"
    rows = map_and_release(sample, extract_features, schema).toArrow()
    positions, terms = (
        as_contiguous_array(rows[name]).flatten().to_numpy()
        for name in ("positions", "terms")
    )
    row_indices = (
        as_contiguous_array(rows["positions"]).value_parent_indices().to_numpy()
    )
    texts = TextFeatures(
        row_indices, positions, terms, to_matrix(rows["shape"], _N_SHAPE_FEATURES)
    )
    return texts, rows["fold"].to_numpy(), to_matrix(rows["answers"], width, np.int64)


def _fit_link(
    category: str,
    texts: TextFeatures,
    earlier: Sequence[np.ndarray],
    folds: np.ndarray,
    terms: np.ndarray,
    strengths: np.ndarray,
    answers: np.ndarray,
) -> CategoryClassifier:
    """Fit the term weights, then calibrate the classifier on out-of-fold scores.

    Dropout copies that lose their predictive terms bias all scores upward, so that without calibration one word could flip a prediction.
    """
    dense_features = _build_dense_features(texts, earlier)
    out_of_fold = np.zeros(len(answers))
    classifier = _fit_category_classifier(
        category, texts, dense_features, terms, strengths, answers
    )
    in_vocabulary = np.isin(texts.term, terms)
    pairs = _deduplicate_sorted(
        texts.row[in_vocabulary].astype(np.int64) << _TERM_BITS
        | np.searchsorted(terms, texts.term[in_vocabulary])
    )
    for fold in np.unique(folds[answers >= 0]):
        train_labels = np.where(folds == fold, -1, answers)
        fold_strengths = _score_terms(
            pairs >> _TERM_BITS, pairs & _TERM_MASK, len(terms), train_labels
        )
        fold_classifier = _fit_category_classifier(
            category,
            texts,
            dense_features,
            terms[fold_strengths >= _MIN_CHI_SQUARE],
            fold_strengths[fold_strengths >= _MIN_CHI_SQUARE],
            train_labels,
        )
        out_of_fold[folds == fold] = fold_classifier.evidence(texts)[folds == fold]
    _, (*input_weights, scale) = _fit_logistic_regression(
        np.zeros((3, 0), int),
        0,
        np.column_stack([dense_features, out_of_fold]),
        answers,
    )
    # Fall back to the uncalibrated classifier if there are too few labels to generalise across folds.
    return (
        CategoryClassifier(
            category,
            classifier.terms,
            scale * classifier.weights,
            np.array(input_weights),
        )
        if scale > 0
        else classifier
    )


def _score_terms(
    row: np.ndarray, column: np.ndarray, n_terms: int, answers: np.ndarray
) -> np.ndarray:
    """Compute each term's G statistic over the labelled rows, from distinct (row, column) pairs."""
    observed = np.array(
        [
            np.bincount(column[answers[row] == label], minlength=n_terms)
            for label in (0, 1)
        ]
    )
    class_counts = np.bincount(answers[answers >= 0], minlength=2)[:, None]
    return (
        2
        * observed
        * np.log(
            np.maximum(observed * class_counts.sum(), 1)
            / np.maximum(observed.sum(axis=0) * class_counts, 1)
        )
    ).sum(axis=0)


def _fit_category_classifier(
    category: str,
    texts: TextFeatures,
    dense_features: np.ndarray,
    terms: np.ndarray,
    strengths: np.ndarray,
    answers: np.ndarray,
) -> CategoryClassifier:
    """Fit on each text's best window by term strength, then refit on the windows selected by the fitted weights."""
    weights = strengths
    for _ in range(2):
        sparse_features = _augment_with_dropout(
            *texts.best_windows(terms, weights), terms, texts.shape
        )
        weights, input_weights = _fit_logistic_regression(
            sparse_features, len(terms), dense_features, answers
        )
    return CategoryClassifier(
        category, terms[weights > 0], weights[weights > 0], input_weights
    )


def _fit_logistic_regression(
    sparse_features: Sequence[np.ndarray],
    n_terms: int,
    dense_features: np.ndarray,
    answers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on the labelled rows by coordinate descent.

    Term weights are non-negative and L1-regularised, which drops terms that only co-occur with toxic ones.
    """
    dense_features, answers = np.tile(
        dense_features, (len(_DROPOUT_KEEP_RATES), 1)
    ), np.tile(answers, len(_DROPOUT_KEEP_RATES))
    rows, columns, tf_values = (
        values[answers[sparse_features[0]] >= 0] for values in sparse_features
    )
    indices_by_term = np.split(
        np.argsort(columns, kind="stable"),
        np.cumsum(np.bincount(columns, minlength=n_terms)),
    )
    weights = np.zeros(n_terms)
    input_weights = np.zeros(dense_features.shape[1])
    labelled_rows = np.flatnonzero(answers >= 0)
    input_weights[0] = np.log(
        ((answers == 1).sum() + 1e-3) / ((answers == 0).sum() + 1)
    )
    logits = np.full(len(answers), input_weights[0])
    train_dense = dense_features[labelled_rows]
    ridge = np.diag([0.0, *np.ones(len(input_weights) - 1)])

    for _ in range(_SWEEPS if len(labelled_rows) else 0):
        gradients = np.bincount(
            columns, (answers - _sigmoid(logits))[rows] * tf_values, n_terms
        )
        active_set = np.flatnonzero((weights > 0) | (gradients > _LASSO))
        for column in active_set[
            np.argsort(-gradients[active_set].round(6), kind="stable")
        ]:
            term_rows = rows[indices_by_term[column]]
            tf = tf_values[indices_by_term[column]]
            probabilities = _sigmoid(logits[term_rows])
            gradient = (
                (answers[term_rows] - probabilities) @ tf
                - _LASSO
                - _RIDGE * weights[column]
            )
            step = max(
                -weights[column],
                -2,
                min(
                    2, gradient / (probabilities * (1 - probabilities) @ tf**2 + _RIDGE)
                ),
            )
            weights[column] += step
            logits[term_rows] += step * tf
        probabilities = _sigmoid(logits[labelled_rows])
        hessian = (
            train_dense.T * (probabilities * (1 - probabilities)) @ train_dense
            + ridge
            + _RIDGE * np.eye(len(ridge))
        )
        newton_step = np.linalg.solve(
            hessian,
            train_dense.T @ (answers[labelled_rows] - probabilities)
            - ridge @ input_weights,
        )
        newton_step /= max(1, np.abs(newton_step).max())
        input_weights += newton_step
        logits += dense_features @ newton_step
    return weights, input_weights


def _augment_with_dropout(
    row: np.ndarray,
    column: np.ndarray,
    tf: np.ndarray,
    terms: np.ndarray,
    shape: np.ndarray,
) -> list[np.ndarray]:
    """Replicate the window features with term dropout, so a term must be predictive without co-occurring terms.

    Dropout is seeded by each text's shape features, so it does not depend on row order.
    """
    hashes = hash_uint64(shape.sum(axis=1).view(np.uint64))[row] ^ terms[column].view(
        "u8"
    )
    copies = []
    for copy_idx, keep_rate in enumerate(_DROPOUT_KEEP_RATES):
        keep_mask = (hashes := hash_uint64(hashes)) <= keep_rate * 2.0**64
        copies.append(
            (row[keep_mask] + copy_idx * len(shape), column[keep_mask], tf[keep_mask])
        )
    return [np.concatenate(parts) for parts in zip(*copies)]


def _extract_vocabulary_terms(column: pa.Array, vocabulary: np.ndarray) -> TextFeatures:
    """Extract the ``vocabulary`` terms from padded texts. A hash-prefix bitmap prefilters nearly all other terms."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> (_TERM_BITS - _PREFILTER_BITS)] = True
    parts = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int32),
            vocabulary[:0],
            np.zeros((0, _N_SHAPE_FEATURES)),
        )
    ]
    row_offset = 0
    for rows in split_batches([pa.record_batch({"text": column})], "text"):
        row, position, term, shape = _extract_all_terms(rows["text"])
        matches = np.flatnonzero(prefilter[term >> (_TERM_BITS - _PREFILTER_BITS)])
        matches = matches[
            vocabulary.take(np.searchsorted(vocabulary, term[matches]), mode="clip")
            == term[matches]
        ]
        matches = matches[np.lexsort((position[matches], row[matches]))]
        parts.append(
            (row[matches] + row_offset, position[matches], term[matches], shape)
        )
        row_offset += len(rows)
    return TextFeatures(*map(np.concatenate, zip(*parts)))


def _extract_all_terms(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, position and hash of each word and word prefix, plus each row's shape features.

    A word's hash is computed from its length and its first and last eight bytes.
    """
    data, offsets = flatten_normalised_bytes(column)
    word_boundaries = np.flatnonzero(np.diff(data != SPACE)) + 1
    starts = word_boundaries[0::2]
    lengths = word_boundaries[1::2] - word_boundaries[0::2]
    n_words = np.diff(np.searchsorted(starts, offsets))
    row = np.repeat(np.arange(len(column)), n_words)
    byte_windows = sliding_uint64(data.tobytes())
    n_letters = np.bincount(row, lengths, len(column))
    log_word_count = np.log1p(np.minimum(n_words, _WINDOW_WORDS)) / _LOG_WORDS_UNIT
    density = n_letters / np.diff(offsets)
    shape = np.column_stack(
        [log_word_count, density, np.log1p(n_letters / (n_words + 1))]
    )

    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    word_masks = masks[np.minimum(lengths, 8)]
    prefixes = byte_windows[starts] & word_masks
    suffixes = byte_windows[starts + np.maximum(lengths - 8, 0)] & word_masks
    position = (np.arange(len(row)) - (np.cumsum(n_words) - n_words)[row]).astype(
        np.int32
    )
    rows = [row]
    positions = [position]
    terms = [hash_uint64(hash_uint64(prefixes) + suffixes) + lengths.astype(np.uint64)]
    for size in _PREFIX_BYTES:
        longer_words = np.flatnonzero(lengths > size)
        row = row[longer_words]
        position = position[longer_words]
        prefixes = prefixes[longer_words]
        lengths = lengths[longer_words]
        rows.append(row)
        positions.append(position)
        terms.append(prefixes & masks[size])
    hashes = hash_uint64(np.concatenate(terms)) >> np.uint64(64 - _TERM_BITS)
    return np.concatenate(rows), np.concatenate(positions), hashes.view(np.int64), shape


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency (TF) scaling, where a count of one maps to one."""
    return np.log2(1 + counts)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _build_dense_features(
    texts: TextFeatures, earlier: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack([np.ones(len(texts.shape)), texts.shape, *earlier])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
