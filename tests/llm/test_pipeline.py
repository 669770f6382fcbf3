"""Test the corpus pipeline on documents with injected quality issues. All text, including abusive words, is synthetic."""

import pytest

import corpus_pipeline
from ratingflow.session import materialize
from ratingflow.sources.tables import write_tables
from tests.llm.samples import collect_by_id, make_random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = make_random_text("passage", 60)
QUESTION = make_random_text("question", 20)
CLEAN_DOCS = {n: make_random_text(n, 80) for n in range(1, 120)} | {
    120: make_random_text("long", 40_000),
    121: None,
    122: f"<{PASSAGE}>",
}
TOXIC_DOCS = {
    200 + n: f"{make_random_text(-n, 40)} krunk {make_random_text(n + 0.5, 40)}"
    for n in range(30)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[5], 301: f"{CLEAN_DOCS[120]} more", 302: ""}
REPEATED_PASSAGE_DOCS = {
    400: f"{make_random_text('own', 300)}[{PASSAGE}]",
    401: CLEAN_DOCS[120][5000:5400],
}
CONTAMINATED_DOCS = {500: f"{make_random_text('leak', 50)} {QUESTION}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id % 4]
    tables = {
        "documents": table(
            spark, [*rows, rows[0], (None, "no id", None, None, None)], DOCUMENTS_SCHEMA
        ),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(
            spark, [(1, QUESTION), (2, None)], "item_id long, text string"
        ),
    }
    write_tables(spark, tables, path := str(tmp_path_factory.mktemp("corpus")))
    return path


def test_each_stage_removes_only_its_targeted_content(spark, folder):
    docs_df, expected = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS,
    )
    expected_changes = [
        (TOXIC_DOCS, {}),
        (DUPLICATE_DOCS, {}),
        ([401], {400: f"{make_random_text('own', 300)}[]"}),
        (CONTAMINATED_DOCS, {}),
    ]
    for (_, stage), (dropped, rewritten) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = materialize(
            stage(
                spark, docs_df.selectExpr("*", "1 AS kept_bytes", "2 AS n_hit"), folder
            ),
            columnar=True,
        )
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        } | rewritten
        assert collect_by_id(docs_df) == {
            doc_id: {
                "text": text,
                "lang": None,
                "source": "web",
                "n_chars": len(text) if text else None,
            }
            for doc_id, text in expected.items()
        }


def test_full_pipeline_encodes_remaining_documents(spark, folder):
    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    assert actual.keys() == {*CLEAN_DOCS, 400}
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in actual.values())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), folder).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition):
        return lambda spark, docs_df, sf_dir: docs_df.filter(condition)

    argv = ["--data", folder, "--output", str(tmp_path)]
    failing_stage = make_filter_stage("raise_error('stopped') IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id >= 400")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv, spark)
    assert capsys.readouterr().out == "first: 3 documents left\n"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage("doc_id < 500"))],
    )
    corpus_pipeline.main(argv, spark)
    assert (
        capsys.readouterr().out == "first: 3 documents left\nsecond: 2 documents left\n"
    )
