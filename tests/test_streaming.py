"""Tests that streaming output is independent of micro-batch boundaries and restarts. All input is synthetic."""

import json
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from ratingflow.operators.images import Embedder
from ratingflow.operators.lookup import BROADCAST_BYTES_CONF
from ratingflow.sources.tables import SCHEMAS, create_small_table
from ratingflow.streaming.catalogue import CatalogueUpsert, ImageVectors
from ratingflow.streaming.job import StreamJob, read_table_stream
from ratingflow.streaming.monitoring import ScorerErrors
from ratingflow.streaming.support_gate import SupportGate
from tests import png_files


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month, tzinfo=timezone.utc)


def make_line(line_id: int, received_day: int = 1, **record) -> tuple:
    return line_id, "delivery.json.gz", day(received_day), json.dumps(record)


def run_job_on_rows(
    job: StreamJob, table_name: str, rows: list[tuple], crash: bool = False
) -> list[tuple]:
    """Run the job on new rows. If ``crash`` is set, fail once after the write so the batch is replayed."""
    input_dir = f"{job.folder}/inbox"
    create_small_table(job.spark, rows, SCHEMAS[table_name]).write.parquet(
        input_dir, mode="append"
    )
    if crash:
        write_batch = job.write_batch

        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("crash")

        job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="crash"):
            job.catch_up(read_table_stream(job.spark, input_dir, table_name))
        del job.write_batch
    job.catch_up(read_table_stream(job.spark, input_dir, table_name))
    return sorted(map(tuple, job.result().collect()))


def test_catalogue_upsert_keeps_latest_record(spark, tmp_path):
    job = CatalogueUpsert(spark, str(tmp_path))
    latest_line = make_line(5, 9, asin="A", title="new")
    job.batches_per_snapshot = 2
    run_job_on_rows(
        job,
        "product_lines",
        [latest_line, make_line(6, 1, asin="B", title="first"), make_line(7)],
    )
    second_batch = [
        latest_line,
        make_line(8, 2, asin="A", title="old"),
        make_line(9, 1, asin="B"),
    ]
    rows = run_job_on_rows(job, "product_lines", second_batch, crash=True)
    assert [(*row[:3], row[-1]) for row in rows] == [
        ("A", 5, "new", 2),
        ("B", 9, None, 2),
    ]
    rows = run_job_on_rows(
        job, "product_lines", [make_line(10, 3, asin="B", title="after the snapshot")]
    )
    assert [row[1] for row in rows] == [5, 10] and list(
        job.table("snapshots").versions()
    ) == [1]


def test_support_filter_emits_pending_lines_exactly_once(spark, tmp_path):
    history_df = create_small_table(
        spark,
        [("A", "x", 1.0), ("B", "u", 1.0)],
        "item_id string, user_id string, rating double",
    )
    job = SupportGate(spark, str(tmp_path), history_df, min_item_rows=2)
    pending_on_user = make_line(1, asin="A", reviewerID="u")
    pending_on_item = make_line(2, asin="C", reviewerID="x")
    assert (
        run_job_on_rows(
            job, "review_lines", [pending_on_user, pending_on_item, pending_on_item]
        )
        == []
    )
    # A line without a user brings item B to minimum support, and B's historical review then qualifies user u.
    rows = run_job_on_rows(
        job,
        "review_lines",
        [make_line(3, asin="B"), make_line(4, asin="C", reviewerID="alone")],
        crash=True,
    )
    assert [row[0] for row in rows] == [1, 2]


def test_support_filter_reads_only_snapshot_and_subsequent_batches(spark, tmp_path):
    history_df = create_small_table(
        spark, [("A", "u", 1.0)], "item_id string, user_id string, rating double"
    )
    job = SupportGate(spark, str(tmp_path), history_df, min_item_rows=2)
    job.batches_per_snapshot = 2
    for line_id, item_id in enumerate("ABB"):
        rows = run_job_on_rows(
            job, "review_lines", [make_line(line_id, asin=item_id, reviewerID="u")]
        )
    assert [row[0] for row in rows] == [0, 1, 2]
    assert (
        len({path.rpartition("/")[0] for path in job.entries_before(4).inputFiles()})
        == 2
    )
    assert [
        row.item_id
        for row in job.entries_before(3).filter("entry = 'waiting'").collect()
    ] == ["B"]


def test_image_vectors_keep_smallest_file_name_and_embed_each_file_at_most_once(
    spark, tmp_path
):
    log_path = tmp_path / "log"

    def logging_model(tensors):
        with log_path.open("a") as log_file:
            log_file.write("x" * len(tensors))
        return tensors[:, 0, 0, :1]

    def make_image_row(file_name: str, grey_level: int | None) -> tuple:
        return (
            file_name,
            day(1),
            (
                b""
                if grey_level is None
                else png_files.encode(np.full((1, 1, 1), grey_level), 0)
            ),
        )

    job = ImageVectors(spark, f"{tmp_path}/job", Embedder(logging_model))
    run_job_on_rows(
        job,
        "image_files",
        [
            make_image_row("a.png", 1),
            make_image_row("b.png", 2),
            make_image_row("c.jpg", 3),
        ],
    )
    rows = run_job_on_rows(
        job,
        "image_files",
        [
            make_image_row("a.jpg", 4),
            make_image_row("b.jpg", None),
            make_image_row("c.png", 5),
        ],
    )
    assert rows == [
        ("a", 2, "a.jpg", [4.0]),
        ("b", 2, "b.jpg", None),
        ("c", 2, "c.jpg", [3.0]),
    ]
    assert log_path.read_text() == "x" * 5


def test_scorer_totals_survive_a_restart(spark, tmp_path):
    reviews_df = create_small_table(
        spark, [(1, 5.0), (2, None)], "review_id bigint, rating double"
    )
    job = ScorerErrors(spark, str(tmp_path), reviews_df)
    first_score = (1, "s", 4.0, day(1))
    run_job_on_rows(
        job, "outside_scores", [first_score, (2, "s", 4.0, day(2))], crash=True
    )
    rows = run_job_on_rows(
        job,
        "outside_scores",
        [first_score, (1, "s", -2.0, day(1)), (1, "s", float("nan"), day(1))],
    )
    assert rows == [
        ("s", date(2025, 1, 1), 2, 1, 4.0, 5.0),
        ("s", date(2025, 1, 2), 0, 1, None, None),
    ]
