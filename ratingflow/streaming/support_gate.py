"""Buffer incoming reviews until their item and user meet the minimum support thresholds."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import support
from ratingflow.operators.lookup import LookupTable
from ratingflow.sources import dumps
from ratingflow.streaming.job import StreamJob, parse_new_lines

_ROW_COLUMNS = ("line_id", "item_id", "user_id", "rating")
_STATE_LOG_SCHEMA = "entry string, gate string, line_id bigint, item_id string, user_id string, rating double"


class SupportGate(StreamJob):
    """Emits exactly the streamed lines that pass the support filters over stored and streamed rows combined.

    Rows are filtered by item support, then by user support. State is an append-only log of the keys that
    have reached their threshold and the rows that were buffered, always fewer per key than the threshold.
    Each batch is pre-aggregated by key before any shuffle, so a hot item cannot overload one task. The log
    is periodically compacted into a snapshot that omits released rows, which bounds what a batch reads.
    """

    batches_per_snapshot = 50

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_reviews: DataFrame,
        min_item_rows: int = support.MIN_ITEM_ROWS,
        min_user_rows: int = support.MIN_USER_ROWS,
    ):
        super().__init__(spark, folder)
        self._stored = stored_reviews.withColumn(
            "line_id", F.lit(None).cast("bigint")
        ).select(*_ROW_COLUMNS)
        self._thresholds = {"item_id": min_item_rows, "user_id": min_user_rows}
        self._ledger = self.table("ledger", _STATE_LOG_SCHEMA)
        self._snapshots = self.table("snapshots", _STATE_LOG_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return dumps.select_valid_rows(parse_new_lines(stream, dumps.REVIEWS)).select(
            *_ROW_COLUMNS
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write released rows and update the state log. Stored reviews seed version 0; batch n writes version n + 1."""
        if not self._ledger.versions(0):
            self._ledger.write(self._admit(self._stored, 0)[1], 0)
        if not self._ledger.versions(batch_id + 1):
            released_df, entries_df = self._admit(batch_df, batch_id + 1)
            self.table("released").write(
                released_df.filter("line_id IS NOT NULL"), batch_id
            )
            self._ledger.write(entries_df, batch_id + 1)
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            self._snapshots.write(
                _compact_state_log(self.entries_before(batch_id + 2)), batch_id + 1
            )

    def result(self) -> DataFrame:
        return self.table("released").read_all().select(*_ROW_COLUMNS)

    def entries_before(self, version: int) -> DataFrame:
        """Read the state log up to ``version`` (exclusive) from the latest earlier snapshot and subsequent entries."""
        snapshot_version = max(
            (number for number in self._snapshots.versions() if number < version),
            default=-1,
        )
        return self._snapshots.read_all(
            snapshot_version - 1, snapshot_version + 1
        ).union(self._ledger.read_all(snapshot_version, version))

    def _admit(self, df: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        state_df = self.entries_before(version)
        entry_dfs = []
        for key, min_rows in self._thresholds.items():
            df, entries_df = _apply_support_threshold(
                df.dropna(subset=key), state_df.filter(f"gate = '{key}'"), key, min_rows
            )
            entry_dfs.append(entries_df.withColumn("gate", F.lit(key)))
        return df, reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), entry_dfs
        )


def _compact_state_log(state_df: DataFrame) -> DataFrame:
    keyed_df = state_df.withColumn(
        "key", F.expr("if(gate = 'item_id', item_id, user_id)")
    )
    supported_df = keyed_df.filter("entry = 'open'")
    return (
        keyed_df.join(supported_df, ["gate", "key"], "left_anti")
        .unionByName(supported_df)
        .select(state_df.columns)
    )


def _apply_support_threshold(
    batch_df: DataFrame, state_df: DataFrame, key: str, min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming and buffered rows that now meet the threshold, and the new state log entries."""
    batch_counts = LookupTable.of(support.count_by_key(batch_df, key, "n"), key)
    prior_state_df = batch_counts.join(state_df, "left_semi")
    prior_counts_df = prior_state_df.selectExpr(
        key, "bigint(entry = 'waiting') AS n", "entry = 'open' AS was_open"
    )
    grouped = prior_counts_df.unionByName(
        batch_counts.rows.withColumn("was_open", F.lit(False))
    ).groupBy(key)
    totals_df = grouped.agg(
        F.expr("sum(n) AS n"), F.expr("bool_or(was_open) AS was_open")
    )
    supported_keys = LookupTable.of(
        totals_df.filter(f"was_open OR n >= {min_rows}").drop("n"), key
    )
    newly_supported_keys = supported_keys.with_rows(
        supported_keys.rows.filter("NOT was_open").select(key)
    )
    released_df = newly_supported_keys.join(
        state_df.filter("entry = 'waiting'"), "left_semi"
    )
    passed_df = supported_keys.join(batch_df, "left_semi").unionByName(
        released_df.select(*_ROW_COLUMNS)
    )
    pending_df = supported_keys.join(batch_df, "left_anti").withColumn(
        "entry", F.lit("waiting")
    )
    return passed_df, pending_df.unionByName(
        newly_supported_keys.rows.withColumn("entry", F.lit("open")),
        allowMissingColumns=True,
    )
