"""Baseline models that use only user and item ids, for benchmarking the network."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions import vectors
from ratingflow.operators.encoding import ENTITY_KINDS
from ratingflow.operators.lookup import (
    HOT_KEY_ROWS_CONF,
    LookupTable,
    join_lookup,
    get_int_conf,
)
from ratingflow.operators.ranking import add_row_numbers
from ratingflow.operators.sampling import DEFAULT_SEED
from ratingflow.session import map_concurrently, materialize_with_aggregates
from ratingflow.sources.tables import estimate_partition_count

_RATINGS_PER_BLOCK = 20_000_000


@dataclass(frozen=True)
class BiasModel:
    """Global mean rating plus a bias (``offset``) per user and per item. Both tables also include ``n_rows``."""

    mean: float
    users: LookupTable
    items: LookupTable

    @classmethod
    def fit(
        cls, ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
    ) -> BiasModel:
        """Minimise squared error with an L2 ``penalty`` on the offsets, converging to approximately ``tolerance``.

        With item offsets fixed, the optimal user offsets are damped means. Substituting them gives a linear system
        over items, which is solved by preconditioned conjugate gradients with one Spark job per iteration.
        """
        # Co-locate each user's pairs so that every iteration shuffles one partial sum per user rather than per pair.
        pair_stats = ratings.groupBy("user_id", "item_id").agg(
            F.expr("count(*) AS n"), F.expr("sum(rating) AS total")
        )
        sorted_pairs = pair_stats.orderBy("user_id", "item_id")
        pairs, stats = materialize_with_aggregates(
            sorted_pairs, mean="coalesce(sum(total) / sum(n), 0D)"
        )
        system = _OffsetSystem(
            pairs.withColumn("total", F.expr(f"total - n * {stats['mean']!r}D")),
            penalty,
        )
        items = system.solve(tolerance)
        users = system.users_given(items.select("offset"), "total - n * offset")
        return cls(
            stats["mean"],
            users.with_rows(users.rows.withColumnRenamed("user_value", "offset")),
            items,
        )

    @property
    def sides(self) -> tuple[LookupTable, LookupTable]:
        return self.users, self.items

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the predicted rating as column ``name``. Unseen ids get a zero offset."""
        for kind, table in zip(ENTITY_KINDS, self.sides):
            rows = (
                table.select("offset")
                .join(rows, "left")
                .withColumnRenamed("offset", f"_{kind}")
            )
        prediction = F.expr(f"{self.mean!r}D + coalesce(_user, 0) + coalesce(_item, 0)")
        return rows.withColumn(name, prediction).drop("_user", "_item")


class _OffsetSystem:
    """Normal equations for the item offsets, built from (user_id, item_id, n, total) rows."""

    def __init__(self, pairs: DataFrame, penalty: float):
        self._pairs, self._penalty = pairs, penalty
        self._users = LookupTable.of(self._per_user(pairs, "total"), "user_id")

    def users_given(self, items: LookupTable, value_sql: str) -> LookupTable:
        """Compute each user's damped mean of ``value_sql``, a per-pair expression that may use columns of ``items``."""
        return self._users.with_rows(self._per_user(items.join(self._pairs), value_sql))

    def solve(self, tolerance: float) -> LookupTable:
        """Solve for each item's ``offset``. Each iteration's job also computes the sums for the next search direction."""
        by_item = self._users.select("user_value").join(self._pairs).groupBy("item_id")
        initial_state = by_item.agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(total - n * user_value) AS residual"),
        )
        diagonal = f"(n_rows + {self._penalty!r}D)"
        items = LookupTable.of(
            initial_state.selectExpr(
                "*", "0D AS offset", f"residual / {diagonal} AS direction"
            ),
            "item_id",
        )
        while True:
            state, stats = materialize_with_aggregates(
                self._with_product(items, diagonal),
                error=f"coalesce(max(abs(residual) / {diagonal}), 0D)",
                curvature="sum(direction * product)",
                residual=f"sum(residual * residual / {diagonal})",
                mixed=f"sum(residual * product / {diagonal})",
                product=f"sum(product * product / {diagonal})",
            )
            if not stats["error"] > tolerance:
                return items.with_rows(state.select("item_id", "n_rows", "offset"))
            step_size = stats["residual"] / stats["curvature"]
            residual_after_step = (
                stats["residual"]
                - 2 * step_size * stats["mixed"]
                + step_size * step_size * stats["product"]
            )
            beta = max(0.0, residual_after_step / stats["residual"])
            next_state = state.selectExpr(
                "item_id",
                "n_rows",
                "direction",
                f"offset + {step_size!r}D * direction AS offset",
                f"residual - {step_size!r}D * product AS residual",
            )
            direction = F.expr(f"residual / {diagonal} + {beta!r}D * direction")
            items = items.with_rows(next_state.withColumn("direction", direction))

    def _with_product(self, items: LookupTable, diagonal: str) -> DataFrame:
        """Add ``product``, the system matrix multiplied by ``direction``."""
        users = self.users_given(items.select("direction"), "n * direction").select(
            "user_value"
        )
        user_contributions = users.join(self._pairs).selectExpr(
            "item_id", "n * user_value AS echo"
        )
        passthrough_columns = (
            F.expr(f"max({name}) AS {name}")
            for name in ("n_rows", "offset", "residual", "direction")
        )
        combined = items.rows.unionByName(user_contributions, allowMissingColumns=True)
        aggregated = combined.groupBy("item_id").agg(
            *passthrough_columns, F.expr("sum(echo) AS echo")
        )
        return aggregated.withColumn(
            "product", F.expr(f"{diagonal} * direction - echo")
        ).drop("echo")

    def _per_user(self, pairs: DataFrame, value_sql: str) -> DataFrame:
        damped_mean = F.expr(
            f"sum({value_sql}) / (sum(n) + {self._penalty!r}D) AS user_value"
        )
        return pairs.groupBy("user_id").agg(F.expr("sum(n) AS n_rows"), damped_mean)


@dataclass(frozen=True)
class FactorModel:
    """`BiasModel` plus the dot product of user and item ``factors``, fitted to its residuals with ALS."""

    offsets: BiasModel
    users: LookupTable
    items: LookupTable

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        key: str,
        rank: int = 32,
        penalty: float = 0.3,
        sweeps: int = 8,
        seed: int = DEFAULT_SEED,
    ) -> FactorModel:
        """Fit the model. ALS solves each id in one task, so hot keys are salted into shards whose factors are averaged."""
        spark = ratings.sparkSession
        bias_model = BiasModel.fit(ratings, tolerance=1e-2)
        if bias_model.users.n_rows == 0:  # ALS fails on empty input.
            empty_tables = [
                (table.rows.withColumn("factors", F.lit([0.0])), table.key)
                for table in bias_model.sides
            ]
            return cls(
                bias_model,
                *(
                    LookupTable.of(*table_args).select("factors")
                    for table_args in empty_tables
                ),
            )
        shards = map_concurrently(spark, _assign_shards, bias_model.sides)
        rows = bias_model.predict(ratings.select(key, "user_id", "item_id", "rating"))
        for kind, table in zip(ENTITY_KINDS, shards):
            shard_id = F.expr(
                f"int(first_shard + pmod(xxhash64('{kind}', {key}), n_shards))"
            )
            rows = (
                table.join(rows)
                .withColumn(kind, shard_id)
                .drop("first_shard", "n_shards")
            )
        residuals = rows.selectExpr(
            "`user`", "item", "float(rating - prediction) AS rating"
        )
        residuals, stats = materialize_with_aggregates(residuals, n="count(*)")

        als = ALS(
            rank=rank, regParam=penalty, maxIter=sweeps, seed=seed, checkpointInterval=4
        )
        model = als.setNumBlocks(
            estimate_partition_count(spark, stats["n"], _RATINGS_PER_BLOCK)
        ).fit(residuals)
        return cls(
            bias_model,
            *map_concurrently(
                spark,
                _average_shard_factors,
                shards,
                (model.userFactors, model.itemFactors),
            ),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``. Unseen ids get a zero offset and no interaction term."""
        rows = self.offsets.predict(rows)
        for kind, table in zip(ENTITY_KINDS, (self.users, self.items)):
            rows = table.join(rows, "left").withColumnRenamed("factors", f"_{kind}")
        interaction = F.coalesce(vectors.dot("_user", "_item"), F.lit(0.0))
        return rows.withColumn("prediction", F.col("prediction") + interaction).drop(
            "_user", "_item"
        )


def _assign_shards(entities: LookupTable) -> LookupTable:
    """Assign each entity ``n_shards`` consecutive shard ids, starting at ``first_shard``."""
    rows_per_shard = get_int_conf(entities.rows.sparkSession, HOT_KEY_ROWS_CONF)
    exploded = entities.rows.selectExpr(
        entities.key, f"explode(sequence(1, ceil(n_rows / {rows_per_shard}))) AS part"
    )
    numbered = add_row_numbers(exploded, [entities.key, "part"], "shard")
    shard_ranges = numbered.groupBy(entities.key).agg(
        F.expr("min(shard) AS first_shard"), F.expr("count(*) AS n_shards")
    )
    return LookupTable.of(shard_ranges, entities.key)


def _average_shard_factors(shards: LookupTable, factors: DataFrame) -> LookupTable:
    """Return each entity's factors as float32, matching ALS. Only entities with multiple shards need averaging."""
    shard_ids_sql = "explode(sequence(first_shard, first_shard + n_shards - 1)) AS id"
    shard_mapping = shards.rows.selectExpr(
        shards.key, "n_shards > 1 AS is_split", shard_ids_sql
    )
    single_shard, multi_shard = (
        join_lookup(factors, shard_mapping.filter(predicate).drop("is_split"), "id")
        for predicate in ("NOT is_split", "is_split")
    )
    mean_factors = vector_to_array(
        Summarizer.mean(array_to_vector("features")), "float32"
    ).alias("factors")
    return LookupTable.of(
        multi_shard.groupBy(shards.key)
        .agg(mean_factors)
        .union(single_shard.select(shards.key, "features")),
        shards.key,
    )
