"""Connected components of a link table, by minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyweave.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` holds ``a`` and ``b`` (long), in either direction. In each round a
    node takes the smallest label among its neighbours and then the label of that
    label, so labels travel twice as far in every round. Each round is written to
    the shared work area. Only node ids and labels move, and the joins read
    written tables, so Spark can split the rows of a node with very many links.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "labels")
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).select(both["a"].alias("node"), "root")
        nearer = saved(labels.union(seen).groupBy("node").agg(F.min("root").alias("root")), "labels")
        far = nearer.select(F.col("node").alias("_at"), F.col("root").alias("_root"))
        jumped = saved(
            nearer.join(far, nearer["root"] == far["_at"]).select("node", F.col("_root").alias("root")), "labels"
        )
        moved = jumped.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if moved == labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]:
            return jumped
        labels = jumped
