"""Connected components of an edge table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a long, b long) with its component's smallest node.

    Returns (node, label) for each node that has an edge.  Every round points
    nodes at the smallest neighbour of their neighbours until nothing moves,
    which takes about log(longest path) rounds; each round is written to the
    checkpoint folder.  Repeated edges and loops do no harm.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        both = _both(links, ("node", "low"), ("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        large = (both.join(least, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        links = (_both(large.join(least, "node"), ("node", "least"), ("low", "least"))
                 .where("node <> low").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return _both(links, ("node", "low"), ("low", "low")).distinct().toDF("node", "label")
        before = now


def _both(df: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """For each row, one (node, low) row from every pair of columns named."""
    rows = [F.struct(F.col(node).alias("node"), F.col(low).alias("low")) for node, low in ends]
    return df.select(F.inline(F.array(*rows)))
