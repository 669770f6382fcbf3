"""Test the helpers shared by the corpus operators."""

from ratingflow.llm.corpus import get_document_texts
from tests.compare import get_query_plan
from tests.llm.samples import table

ROWS = [(1, "a"), (1, "b"), (1, None), (2, "c"), (3, None), (3, None), (None, "d")]


def test_deduplicates_few_duplicate_ids_with_broadcast_anti_join(spark):
    deduplicated_df = get_document_texts(table(spark, ROWS))
    assert sorted(deduplicated_df.collect()) == [(1, "b"), (2, "c"), (3, "")]
    assert "LeftAnti, BuildRight" in get_query_plan(deduplicated_df)


def test_deduplication_returns_same_rows_above_broadcast_threshold(
    spark, beyond_broadcast
):
    deduplicated_df = get_document_texts(table(spark, ROWS))
    assert sorted(deduplicated_df.collect()) == [(1, "b"), (2, "c"), (3, "")]
    assert "Broadcast" not in get_query_plan(deduplicated_df)
