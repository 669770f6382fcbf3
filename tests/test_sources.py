"""Tests for JSON dumps, versioned tables, CSV outputs and the shared folder. All corrupt lines are synthetic."""

import gzip
import json
import math
import random
from types import SimpleNamespace

import pytest
from ratingflow.session import materialize, settings_applied, get_shared_folder
from ratingflow.sources import dumps
from ratingflow.sources.tables import read_table, create_small_table
from ratingflow.sources.versions import VersionedTable
from tests.compare import get_query_plan
from tests.odd_shop import EDGE_CASE_LINES


def reference_parse_line(line: str) -> tuple:
    """Parse a line with Python's JSON parser. Return (error type, None) if invalid, otherwise (None, item ID)."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_text(value) -> bool:
        return type(value) is str or (
            type(value) is list and all(x is None or type(x) is str for x in value)
        )

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(record, dict):
        return "malformed", None
    validators = {
        "asin": lambda value: type(value) is str,
        "overall": lambda value: type(value) in (int, float),
        "unixReviewTime": lambda value: type(value) is int
        and -(2**63) <= value < 2**63,
        "summary": is_text,
    }
    if any(
        record.get(key) is not None and not is_valid(record[key])
        for key, is_valid in validators.items()
    ):
        return "mistyped", None
    return None, record.get("asin")


def test_parse_lines_matches_strict_reference_parser(spark):
    rng = random.Random(3)
    valid_line = '{"asin": 1, "overall": -4.5, "x": {"y": [true], "y": 2}, "summary": ["a", null], '
    valid_line += '"unixReviewTime": 17, "asin": "A"}'
    lines = [valid_line, '{"asin": "A", "asin": null}', "\ufeff{}", *EDGE_CASE_LINES]
    for _ in range(8_000):
        pos = rng.randrange(len(valid_line) + 1)
        inserted = rng.choice([*"{}[]\",:\\ \t0e.+-/#'", ""])
        lines.append(
            valid_line[:pos] + inserted + valid_line[pos + rng.choice([0, 1, 3, 200]) :]
        )
    parsed_df = dumps.parse_lines(
        create_small_table(spark, [(line,) for line in lines], "raw_line string"),
        dumps.REVIEWS,
    )
    for row in parsed_df.collect():
        actual = (row.reason.split()[0], None) if row.reason else (None, row.item_id)
        assert actual == reference_parse_line(row.raw_line), row.raw_line


def test_read_dump_numbers_lines_across_files_and_splits(spark, tmp_path):
    lines = [json.dumps({"asin": str(i), "summary": "é" * 40}) for i in range(300)]
    lines[5], lines[200] = "", "{broken"
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "a.json.gz").write_bytes(
        gzip.compress("\n".join(lines[:100]).encode())
    )
    (tmp_path / "dump" / "b.json").write_text("\r\n".join(lines[100:]) + "\n")
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        valid_df = dumps.read_dump(
            spark,
            f"{tmp_path}/dump",
            dumps.REVIEWS,
            "review_id",
            quarantine=f"{tmp_path}/bad",
        )
    assert sorted(row[:2] for row in valid_df.collect()) == [
        (n, str(n)) for n in range(300) if n not in (5, 200)
    ]
    quarantined_df = (
        VersionedTable(spark, f"{tmp_path}/bad")
        .read_latest()
        .select("line_id", "file_name", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        (5, "a.json.gz", "malformed"),
        (200, "b.json", "malformed"),
    ]


def test_read_dump_preserves_source_keys_and_quarantines_by_line_number(
    spark, tmp_path
):
    (tmp_path / "dump.json").write_text(
        '{"n": 70, "asin": "A"}\n{broken\n{"asin": "B"}\n{"n": 9, "asin": "C"}'
    )
    valid_df = dumps.read_dump(
        spark,
        f"{tmp_path}/dump.json",
        dumps.REVIEWS,
        "review_id",
        "n",
        f"{tmp_path}/bad",
    )
    assert sorted(row[:2] for row in valid_df.collect()) == [(9, "C"), (70, "A")]
    quarantined_df = (
        VersionedTable(spark, f"{tmp_path}/bad")
        .read_latest()
        .select("line_id", "reason")
    )
    assert sorted(quarantined_df.collect()) == [(1, "malformed"), (2, "no key")]


def test_load_strict_is_all_or_nothing_per_file(spark, odd_dir, tmp_path):
    file_results = dumps.load_strict(
        read_table(spark, odd_dir, "review_lines"), dumps.REVIEWS, str(tmp_path)
    ).collect()
    loaded_counts_df = (
        VersionedTable(spark, f"{tmp_path}/rows")
        .read_latest()
        .groupBy("file_name")
        .count()
    )
    assert {row.accepted for row in file_results} == {True, False}
    assert dict(loaded_counts_df.collect()) == {
        row.file_name: row.n_lines for row in file_results if row.accepted
    }


def test_versioned_table_writes_are_atomic_and_committed_versions_are_immutable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read_latest() is None and table.read_all().count() == 0
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(spark.range(9).filter("id < 8 OR raise_error('stopped') IS NULL"))
    assert table.read_latest().count() == 2
    table.write(spark.range(3))
    table.write(spark.range(50), number=2)
    assert (
        table.read_latest().count(),
        table.read_all().count(),
        table.read_all(before=2).count(),
    ) == (3, 5, 2)


def test_intermediate_results_use_configured_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    assert "ExistingRDD" in get_query_plan(materialize(spark.range(3)))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
