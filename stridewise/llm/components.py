"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridewise.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (columns a, b, both long).

    component is the smallest node of the component. Every round each node takes
    the smallest label among its neighbours', hands it to its own label's node
    and follows labels two steps at a time, so long chains shrink by a factor
    each round. Labels only ever fall; the work ends when their sum stands still.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")).withColumnRenamed("a", "node")
    before = None
    while True:
        labels = checkpointed(labels)
        total = labels.agg(F.sum(F.col("up").cast("decimal(20,0)"))).first()[0]
        if total == before:
            return labels.withColumnRenamed("up", "component")
        before = total
        above = labels.select(F.col("node").alias("up"), F.col("up").alias("top"))
        raised = labels.join(above, "up")
        offered = (both.join(raised.select(F.col("node").alias("b"), "top"), "b")
                       .groupBy("a").agg(F.min("top").alias("best")))
        offers = raised.join(offered, raised["node"] == offered["a"])
        labels = (raised.select("node", F.col("top").alias("up"))
                        .union(offers.select("node", "best"))
                        .union(offers.select("up", "best"))
                        .groupBy("node").agg(F.min("up").alias("up")))
