"""Skew-aware many-to-one joins using broadcasting or hot-key salting."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from ratingflow.session import materialize_with_aggregates

BROADCAST_BYTES_CONF = "spark.ratingflow.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.ratingflow.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES_CONF: 64 << 20, HOT_KEY_ROWS_CONF: 500_000}

# Cap on the number of salted keys. Any less frequent key holds under 0.001% of the rows.
_MAX_HOT_KEYS = 100_000
# Key counts are estimated from a sample. This is the expected sample count for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 200


def get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per join key, plus its row count and estimated size.

    Joins broadcast it if it fits within ``spark.ratingflow.broadcastBytes``. Otherwise both sides are
    shuffled, and keys with more than ``spark.ratingflow.hotKeyRows`` rows are salted across tasks.
    """

    rows: DataFrame
    key: str
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> LookupTable:
        materialized_df, stats = materialize_with_aggregates(
            df, n_rows="count(*)", n_bytes=f"coalesce(sum({row_bytes_sql(df)}), 0)"
        )
        return cls(materialized_df, key, **stats)

    @classmethod
    def for_keys_of(
        cls, facts: DataFrame, lookup_df: DataFrame, key: str
    ) -> LookupTable:
        """Filter a large ``lookup_df`` to the keys in a small ``facts`` table, without shuffling ``lookup_df``."""
        return cls.of(
            cls.of(facts.select(key).distinct(), key).join(lookup_df, "left_semi"), key
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_int_conf(
            self.rows.sparkSession, BROADCAST_BYTES_CONF
        )

    def with_rows(self, df: DataFrame, key: str | None = None) -> LookupTable:
        """Wrap ``df`` with the existing size statistics. It must have no more rows and a similar row width."""
        return replace(self, rows=df, key=key or self.key)

    def select(self, *columns: str) -> LookupTable:
        """Select the join key and the given columns."""
        return self.with_rows(self.rows.select(self.key, *columns))

    def combine(self, other: LookupTable, how: str = "inner") -> LookupTable:
        """Join with another lookup table on the same key, so that the fact table needs only one join."""
        joined_df = self.rows.join(
            other.rows.hint("broadcast" if other.fits_broadcast else "merge"),
            self.key,
            how,
        )
        return replace(self, rows=joined_df, n_bytes=self.n_bytes + other.n_bytes)

    def join(
        self, facts: DataFrame, how: str = "inner", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join onto ``facts``; ``how`` is inner, left, left_semi or left_anti. Null keys never match.

        If ``facts`` is expensive to compute, pass its stored source table as ``keys_from``. Hot keys
        are then detected from that table's key column, and ``facts`` is computed only once.
        """
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), self.key, how)
        hot_keys = _detect_hot_keys(facts if keys_from is None else keys_from, self.key)
        if hot_keys is None:
            return facts.join(self.rows.hint("merge"), self.key, how)

        def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            with_salt_counts = df.join(
                F.broadcast(hot_keys),
                F.expr(f"xxhash64({self.key}) = _hot_key"),
                "left",
            )
            return with_salt_counts.withColumn("_salt", F.expr(salt_sql)).drop(
                "_hot_key", "_n_salts"
            )

        # Hashing the id columns spreads a key that arrives in one partition; the partition id spreads exact duplicates.
        # Neither depends on row order, so salts are deterministic across task retries.
        id_columns = [
            f"`{name}`"
            for name in facts.columns
            if name.rpartition("_")[2] in ("id", "row")
        ]
        row_hash = f"hash({', '.join(id_columns)})" if id_columns else "0"
        salted_facts = add_salt(
            facts,
            f"pmod(bigint({row_hash}) + spark_partition_id(), coalesce(_n_salts, 1))",
        )
        salted_lookup = add_salt(
            self.rows, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
        )
        return salted_facts.join(
            salted_lookup.hint("merge"), [self.key, "_salt"], how
        ).drop("_salt")


def join_lookup(
    facts: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, onto ``facts``. See `LookupTable`."""
    return LookupTable.of(lookup_df, key).join(facts, how)


def row_bytes_sql(df: DataFrame) -> str:
    """Build a SQL expression that estimates the uncompressed size of a row in bytes."""
    return " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )


def _detect_hot_keys(facts: DataFrame, key: str) -> DataFrame | None:
    """Return the hash and salt count of each hot key (including null), or None if there are no hot keys.

    Key counts are estimated from a sample. They affect only task assignment, never the join result.
    """
    rows_per_task = get_int_conf(facts.sparkSession, HOT_KEY_ROWS_CONF)
    threshold = min(rows_per_task, _SAMPLES_PER_HOT_KEY)
    sampled_keys = facts.selectExpr(f"xxhash64({key}) AS _hot_key").sample(
        threshold / rows_per_task, seed=0
    )
    hot_key_counts = (
        sampled_keys.groupBy("_hot_key")
        .count()
        .filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
    )
    salt_counts = hot_key_counts.limit(_MAX_HOT_KEYS).selectExpr(
        "_hot_key", f"int(ceil(count / {threshold})) AS _n_salts"
    )
    hot_keys, stats = materialize_with_aggregates(salt_counts, n_keys="count(*)")
    return hot_keys if stats["n_keys"] else None


def _value_bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({value_sql}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        element_bytes = (
            4 if isinstance(data_type.elementType, (FloatType, IntegerType)) else 8
        )
        return f"(24L + {element_bytes}L * coalesce(array_size({value_sql}), 0))"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"(24L + coalesce(16L * size({value_sql}) + octet_length(to_json({value_sql})), 0))"
    return "8L"
