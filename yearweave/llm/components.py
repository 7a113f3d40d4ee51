"""Distributed connected components of a document graph, without collecting any component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.llm.corpus import stored
from yearweave.operators.balance import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc` to its component's minimum node, given edges from `doc` to a smaller `parent`.

    Each iteration links both endpoints of an edge to the minimum of their parents, which also
    halves long paths. Iterations are materialized, so losing an executor costs at most one of them.
    """
    edges = stored(edges)
    while True:
        min_parents = stored(edges.groupBy("doc").agg(F.min("parent").alias("least")))
        joined = lookup(
            edges.join(min_parents, "doc"),
            min_parents.toDF("parent", "above"),
            ["parent"],
        )
        endpoint_parents = F.col("least"), F.coalesce("above", "parent")
        relinked = joined.select(
            F.explode(F.array("doc", F.greatest(*endpoint_parents))).alias("doc"),
            F.least(*endpoint_parents).alias("parent"),
            (F.least(*endpoint_parents) != F.col("parent")).alias("moved"),
        )
        relinked = relinked.filter("doc != parent").groupBy("doc", "parent")
        edges = stored(relinked.agg(F.bool_or("moved").alias("moved")))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
