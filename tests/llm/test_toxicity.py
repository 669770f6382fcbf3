"""Test the classifier chain's accuracy on held-out documents. The abusive words are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.llm import jobs, toxicity
from ratingflow.llm.corpus import read_corpus
from tests.compare import collect_rows
from tests.llm.samples import collect_by_id, make_random_text, stored, table

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"


def make_labels(doc_id):
    return int(doc_id % 3 == 0), int(doc_id % 4 == 0), int(doc_id % 12 == 0)


def make_comment(doc_id):
    insult, threat, _ = make_labels(doc_id)
    return f"{make_random_text(doc_id, 25)} {f'“Zorpl{make_random_text(doc_id, 1)}”' * insult} {'KRUNK!' * threat} {make_random_text(-doc_id, 9)}"


@pytest.fixture(scope="module")
def fitted(spark):
    """Return the fitted chain and the arguments of every ``_fit_link`` call made during training."""
    docs = [(n, make_comment(n)) for n in range(600)] + [
        (0, make_comment(0)),
        (None, "krunk"),
        (601, None),
        (605, ""),
    ]
    labels = [(n, *make_labels(n)) for n in range(610)] + [
        (3, 0, None, 0),
        (5, None, None, None),
        (None, 1, 1, 1),
    ]
    calls, fit_link = [], toxicity._fit_link
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            toxicity, "_fit_link", lambda *args: calls.append(args) or fit_link(*args)
        )
        return (
            toxicity.ClassifierChain.fit(
                table(spark, docs), table(spark, labels, LABELS_SCHEMA), CATEGORIES
            ),
            calls,
        )


def test_reloaded_chain_predicts_all_categories_on_unseen_comments(
    spark, fitted, tmp_path
):
    fitted[0].save(spark, str(tmp_path / "chain"))
    chain = toxicity.ClassifierChain.load(spark, str(tmp_path / "chain"))
    actual = collect_by_id(
        chain.score(table(spark, [(n, make_comment(n)) for n in range(1000, 1200)]))
    )
    assert {
        n: tuple(map(round, row["scores"].values())) for n, row in actual.items()
    } == {n: make_labels(n) for n in actual}


def test_downstream_models_train_on_out_of_fold_probabilities(fitted):
    chain, (_, *fold_calls, (_, features, (input_probs,), *_)) = (
        fitted[0],
        fitted[1][:6],
    )
    held_out_counts = np.zeros(len(input_probs), int)
    for args in fold_calls:
        held_out = args[-1] < 0
        assert np.allclose(
            input_probs[held_out],
            toxicity._fit_link(*args).predict(features, [])[held_out],
        )
        held_out_counts += held_out
    assert (held_out_counts == 1).all()
    assert (chain.links[2].input_weights[-2:] > 0.5).all()


def test_scores_every_edge_case_row_on_full_text(spark, fitted):
    long_text = make_random_text("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} krunk"),
        (None, "krunk"),
        (None, "krunk"),
    ]
    actual = collect_rows(
        fitted[0]
        .score(table(spark, rows))
        .selectExpr("doc_id", "scores.threat > 0.5 AS is_threat")
    )
    flags = sorted((row["doc_id"] or 0, row["is_threat"]) for row in actual)
    assert flags == [
        (0, True),
        (0, True),
        (1, False),
        (2, False),
        (3, False),
        (4, True),
    ]
    assert fitted[0].score(table(spark, [])).isEmpty()


def test_detects_rare_toxic_word_regardless_of_text_length(spark):
    docs = [
        (
            n,
            f"{'plain ' * 9}{'krunk' if n < 3 else 'zorpl' if n < 12 else 'clean'} {n:05}",
        )
        for n in range(100)
    ]
    labels_df = table(
        spark, [(n, int(n < 12)) for n in range(100)], "doc_id long, toxic int"
    )
    chain = toxicity.ClassifierChain.fit(table(spark, docs), labels_df, ["toxic"])
    texts = [
        (n, "plain " * n + "krunk " * 3 + "plain " * n) for n in (5, 150, 1000, 50_000)
    ]
    scores = {
        n: row["scores"]["toxic"]
        for n, row in collect_by_id(chain.score(table(spark, texts))).items()
    }
    assert min(scores.values()) > 0.5
    assert scores[50_000] == pytest.approx(scores[150], abs=0.001)


def test_best_windows_match_brute_force():
    rng = np.random.default_rng(0)
    window_size = toxicity._WINDOW_WORDS
    words = rng.integers(0, 400, (6, 700))
    weights = rng.random(10)
    features = toxicity.TextFeatures(
        *np.indices(words.shape).reshape(2, -1), words.ravel(), np.zeros((6, 3))
    )
    row_indices, column_indices, values = features.best_windows(np.arange(10), weights)
    windows = np.lib.stride_tricks.sliding_window_view(words, window_size, axis=1)
    window_scores = (
        np.log2(1 + (windows[..., None] == np.arange(10)).sum(axis=2)) @ weights
    )
    assert np.bincount(row_indices, weights[column_indices] * values) == pytest.approx(
        window_scores.max(axis=1)
    )


def test_scores_are_near_zero_without_training_labels(spark):
    chain = toxicity.ClassifierChain.fit(
        table(spark, []), table(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert max(chain.score(table(spark, [(1, "krunk")])).first().scores) < 0.01


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    data_dir = small_dir.replace("sf0.01", "sf0.1")
    docs_df = read_corpus(spark, data_dir, "documents")
    labels_df = read_corpus(spark, data_dir, "labels")
    chain = toxicity.ClassifierChain.fit(
        docs_df, labels_df.filter("doc_id % 4 != 0"), ["toxic"]
    )
    held_out_df = chain.score(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    )
    predictions_df = held_out_df.selectExpr("toxic", "int(scores.toxic >= 0.5) AS flag")
    positive_rate_by_label = dict(predictions_df.groupBy("toxic").avg("flag").collect())
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01


def test_job_scores_every_document(spark, small_dir):
    actual = collect_by_id(jobs.toxicity_scores(spark, small_dir))
    labels = stored(small_dir, "labels", "doc_id", "toxic")
    assert actual.keys() == stored(small_dir, "documents", "doc_id", "lang").keys()
    assert (
        np.mean([actual[doc_id]["toxic"] == label for doc_id, label in labels.items()])
        > 0.96
    )


def test_count_terms_peak_memory_is_small_multiple_of_input_size():
    texts = [f" {make_random_text(n % 3, 200) * 10} " for n in range(300)]
    batch = pa.record_batch(
        {"text": texts, "fold": [n % 3 for n in range(300)], "answers": [[1]] * 300}
    )
    list(
        toxicity._count_terms([batch[:1]])
    )  # Warm up so lazy imports do not count toward peak memory.
    tracemalloc.start()
    try:
        (counts,) = toxicity._count_terms([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    terms = [
        set(toxicity._extract_all_terms(pa.array([text]))[2].tolist())
        for text in texts[:3]
    ]
    actual = zip(*counts.select(["fold", "term", "n"]).to_pydict().values())
    assert sorted(actual) == sorted(
        (fold, term, 100) for fold in range(3) for term in terms[fold]
    )
    assert peak_bytes < 4 * batch["text"].nbytes
