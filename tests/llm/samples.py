"""Small test corpora and shared test helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.sources.tables import create_small_table
from tests.compare import collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "count",
    "size",
    "spans",
    "scores",
    "words",
    "fingerprint",
    "start",
    "shard",
    "kept_text",
    "vote",
)


def make_random_text(seed: object, n_words: int, alphabet: str = "abcdefghé") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal columns."""
    return (
        create_small_table(spark, list(rows), schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def make_edge_case_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create documents from ``texts``, adding a duplicate row, a duplicate ID and a null ID that must not affect results."""
    doc_id, text = next(row for row in texts.items() if row[1])
    return table(spark, [*texts.items(), (doc_id, text), (doc_id, None), (None, text)])


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = collect_rows(df)
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def stored(data_dir: str, table_name: str, key_column: str, value_column: str) -> dict:
    return dict(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=[key_column, value_column]
            )
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    positions = set(positions)
    starts = sorted(p for p in positions if p - 1 not in positions)
    ends = sorted(p for p in positions if p + 1 not in positions)
    return [{"start": start, "end": last + 1} for start, last in zip(starts, ends)]
