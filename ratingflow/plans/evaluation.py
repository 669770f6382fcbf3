"""Evaluation of externally produced predictions and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import metrics, support, training_logs
from ratingflow.operators.encoding import ENTITY_KINDS
from ratingflow.operators.lookup import LookupTable
from ratingflow.session import map_concurrently, make_scratch_path
from ratingflow.sources.csv_outputs import CsvOutputs, output_name_column
from ratingflow.sources.tables import read_table

ACTIVITY_BANDS = (1, 2, 5, 20, 100)
ERROR_PERCENTS = (50, 90, 99)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scorer's latest finite prediction per review to that review's ids and rating."""
    scored = metrics.attach(
        read_table(spark, data_dir, "outside_scores"),
        read_table(spark, data_dir, "reviews"),
    )
    return scored.select(
        "scorer", "review_id", "item_id", "user_id", "rating", "prediction"
    )


def evaluate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's MAE, RMSE, and Pearson correlation with its p-value."""
    return metrics.evaluate(attach_predictions(spark, data_dir), ["scorer"])


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each scorer's error by true rating, user activity and item popularity to show where it underperforms."""
    reviews = read_table(spark, data_dir, "reviews")

    def count_reviews(kind: str) -> LookupTable:
        return LookupTable.of(
            support.count_by_key(reviews, f"{kind}_id", f"{kind}_rows"), f"{kind}_id"
        )

    user_counts, item_counts = map_concurrently(spark, count_reviews, ENTITY_KINDS)
    segments = {"rating": "floor(rating)"}
    for kind in ENTITY_KINDS:
        when_clauses = " ".join(
            f"WHEN {kind}_rows >= {band} THEN {band}"
            for band in reversed(ACTIVITY_BANDS)
        )
        segments[f"{kind}_reviews"] = f"CASE {when_clauses} ELSE 0 END"
    scored = user_counts.join(
        attach_predictions(spark, data_dir), "left", keys_from=reviews
    )
    return metrics.by_segment(
        item_counts.join(scored, "left", keys_from=reviews), segments
    )


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scorers pairwise on the reviews both scored, with the standard error of the difference."""
    return metrics.head_to_head(attach_predictions(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each scorer's absolute error."""
    return metrics.error_quantiles(attach_predictions(spark, data_dir), ERROR_PERCENTS)


def write_predictions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write true and predicted ratings to one CSV output per scorer, and read them back."""
    scored = attach_predictions(spark, data_dir).withColumnsRenamed(
        {"rating": "real", "prediction": "predict"}
    )
    rows = scored.select(output_name_column("result", ["scorer"]), "real", "predict")
    return _write_and_read_back(rows, folder or make_scratch_path(spark, "results"))


def write_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the logged epochs to one CSV output per embedding and batch size, and read them back."""
    epochs = training_logs.latest_epochs(read_table(spark, data_dir, "training_log"))
    output_name = output_name_column("history", ["emb_size", "batch_size"])
    rows = epochs.select(
        "run_id", "epoch", output_name, *training_logs.history_columns()
    )
    return _write_and_read_back(rows, folder or make_scratch_path(spark, "histories"))


def simulate_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's stop epoch and loss under early stopping with a patience of ten epochs."""
    return training_logs.stopping_points(
        read_table(spark, data_dir, "training_log")
    ).drop("emb_size", "batch_size")


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logged runs by embedding size and batch size after simulating early stopping."""
    runs = training_logs.stopping_points(read_table(spark, data_dir, "training_log"))
    return runs.groupBy("emb_size", "batch_size").agg(
        F.expr("count(*) AS n_runs"),
        F.expr("count_if(stopped_early) AS n_stopped_early"),
        F.expr("count_if(kept_val_loss IS NULL) AS n_failed"),
        F.expr("avg(stop_epoch) AS mean_stop_epoch"),
        F.expr("avg(kept_val_loss) AS mean_val_loss"),
        F.expr(
            "min_by(run_id, struct(kept_val_loss, run_id)) FILTER (WHERE kept_val_loss IS NOT NULL) AS best_run_id"
        ),
    )


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    outputs = CsvOutputs(rows.sparkSession, folder)
    return outputs.read(rows.schema, outputs.write_each(rows)).select(rows.columns)
