"""End-to-end tests for the CLI commands, from input files to output files."""

import csv

import pytest

from ratingflow import cli
from ratingflow.plans.pictures import list_assets
from ratingflow.sources import dumps
from ratingflow.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, tiny_dir, tmp_path_factory) -> list[str]:
    input_dir = tmp_path_factory.mktemp("inputs")
    for dump in (dumps.PRODUCTS, dumps.REVIEWS):
        dumps.write_dump(
            read_table(spark, tiny_dir, dump.name), dump, f"{input_dir}/{dump.name}"
        )
    list_assets(spark, tiny_dir, f"{input_dir}/pictures")
    return [
        "--catalogue",
        f"{input_dir}/products",
        "--reviews",
        f"{input_dir}/reviews",
        "--pictures",
        f"{input_dir}/pictures",
    ]


def read_csv_rows(output_dir) -> list[dict]:
    part_files = output_dir.glob("part-*.csv")
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_experiment_writes_outputs_and_reuses_state_on_rerun(
    spark, inputs, tmp_path, capsys
):
    path_args = ["--output", f"{tmp_path}/out", "--state", f"{tmp_path}/state"]
    command = ["experiment", *inputs, *path_args, "--max-epochs", "2"]
    cli.main(command, spark)
    report = capsys.readouterr().out
    history, result, full_result = (
        read_csv_rows(tmp_path / f"out/{name}_.csv")
        for name in ("history", "result", "result_full")
    )
    assert [row["epoch"] for row in history] == [
        "1",
        "2",
    ] and "val_root_mean_squared_error" in history[0]
    assert list(result[0]) == ["real", "predict"] and len(result) == len(full_result)
    assert {"user_idx", "item_idx", "term_weights", "image_vec", "predict"} < set(
        full_result[0]
    )
    mae = sum(abs(float(row["real"]) - float(row["predict"])) for row in result) / len(
        result
    )
    assert f"mae: {mae:.5f}" in report and "p_value" in report

    cli.main(command, spark)
    assert capsys.readouterr().out == report and len(
        read_csv_rows(tmp_path / "out/result_.csv")
    ) == len(result)
    with pytest.raises(ValueError, match="other settings"):
        cli.main([*command, "--emb-size", "8"], spark)


@pytest.mark.parametrize(
    "options", ["--no-use-content --emb-size 8", "--stems --max-terms 9 --emb-size 40"]
)
def test_experiment_variants(spark, inputs, tmp_path, options):
    run_args = ["--max-epochs", "1", "--run-parameters", "a", "1"]
    cli.main(
        ["experiment", *inputs, "--output", str(tmp_path), *options.split(), *run_args],
        spark,
    )
    assert all(
        0 < float(row["predict"]) < 9
        for row in read_csv_rows(tmp_path / "result_a_1.csv")
    )


def test_load_run_and_stream_commands(spark, inputs, tiny_dir, tmp_path, capsys):
    cli.main(
        ["load", "reviews", "--files", inputs[3], "--output", f"{tmp_path}/loaded"],
        spark,
    )
    assert (
        capsys.readouterr().out
        == f"{read_table(spark, tiny_dir, 'reviews').count()} rows loaded\n"
    )
    cli.main(
        [
            "run",
            "image_manifest",
            "--data",
            tiny_dir,
            "--output",
            f"{tmp_path}/manifest",
        ],
        spark,
    )
    assert "file_name" in spark.read.parquet(f"{tmp_path}/manifest").columns
    read_table(spark, tiny_dir, "review_lines").write.parquet(f"{tmp_path}/inbox")
    cli.main(
        [
            "stream",
            "load_reviews",
            "--inbox",
            f"{tmp_path}/inbox",
            "--folder",
            f"{tmp_path}/stream",
        ],
        spark,
    )
    assert list(tmp_path.glob("stream/rows/v000000-*/_SUCCESS"))


def test_download_command_reports_failures(spark, tmp_path):
    # Synthetic catalogue record with a non-HTTP URL, which is rejected before any connection is attempted.
    (tmp_path / "catalogue.json").write_text(
        '{"sku": "A", "photos": ["ftp://shop.example/a.png"]}\n'
    )
    path_args = [
        "--catalogue",
        f"{tmp_path}/catalogue.json",
        "--pictures",
        f"{tmp_path}/pictures",
    ]
    cli.main(
        [
            "download",
            *path_args,
            "--id-key",
            "sku",
            "--url-keys",
            "photos",
            "--report",
            f"{tmp_path}/report",
        ],
        spark,
    )
    (row,) = spark.read.parquet(f"{tmp_path}/report").collect()
    assert (row.file_name, row.outcome, row.failure) == (
        "A.png",
        "failed",
        "not an HTTP address",
    )
