"""Connected components of an edge list (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.session import materialize, materialize_with_aggregates


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for every node linked to another node.

    Alternates large-star and small-star steps until each component is a star, which takes roughly
    log(diameter) iterations. Neighbours are aggregated to their minimum rather than collected, and Spark
    splits the skewed join partitions of high-degree nodes. Each iteration is materialized to shared storage.
    """
    edges = (
        links.filter(f"{src_col} != {dst_col}")
        .select(F.greatest(src_col, dst_col), F.least(src_col, dst_col))
        .toDF("high", "low")
    )
    while True:
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr("explode(array(high, low)) AS id", "low")
        nodes, metrics = materialize_with_aggregates(
            endpoints.groupBy("id").agg(
                F.min("low").alias("component_id"), F.count("*").alias("degree")
            ),
            n_unsettled="count_if(component_id < id AND degree > 1)",
        )
        if not metrics["n_unsettled"]:
            return nodes.drop("degree")
        large_star_edges = materialize(
            edges.join(nodes, F.expr("low = id")).selectExpr(
                "high", "component_id AS low"
            )
        )
        min_neighbours = materialize(
            large_star_edges.groupBy("high").agg(F.min("low").alias("centre"))
        )
        edges = large_star_edges.join(min_neighbours, "high").selectExpr(
            "if(low = centre, high, low) AS high", "centre AS low"
        )
