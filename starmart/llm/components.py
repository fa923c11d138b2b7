"""Connected components of a graph too large for one machine.

Every round joins each node to the neighbour of lowest priority in its closed
neighbourhood and contracts the graph accordingly. The first round prefers
small ids, which collapses star graphs at once; later rounds use a hash of the
id, so that long chains shrink by a constant share per round too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node with an edge; ``edges`` has columns a and b.

    The component is its smallest node id. Null ends and loops are ignored.
    """
    edges = stored(edges.select("a", "b").where("a <> b"), "edges")
    spark = edges.sparkSession
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = (lambda c: F.lit(0)) if not steps else F.xxhash64
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("to"))).alias("near")
        )
        own = F.struct(rank(F.col("node")).alias("rank"), F.col("node").alias("to"))
        step = stored(near.select("node", F.least("near", own)["to"].alias("to")), "contraction")
        left, right = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        edges = stored(
            edges.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "edges",
        )
        steps.append(step)
    if not steps:
        return spark.createDataFrame([], "id long, component long")
    root = steps.pop()
    while steps:
        later = root.toDF("to", "root")
        root = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    root = stored(root, "roots")
    least = root.groupBy("to").agg(F.min("node").alias("component"))
    return stored(root.join(stored(least, "least"), "to").select(F.col("node").alias("id"), "component"), "components")
