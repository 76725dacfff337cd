"""Connected components of a graph that lies in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa.session import materialize


def nearer_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with a < b that connect the same nodes, and of which few name the same node as ``b``.

    A node that several smaller ones are linked with keeps the link with the smallest
    of them; the others are linked with that one instead. So what was found time and
    again for the same nodes, each time from another one, becomes one link for each node.
    """
    ordered = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    least = ordered.withColumn("least", F.min("a").over(Window.partitionBy("b")))
    return least.select(F.col("least").alias("a"), F.when(F.col("a") == F.col("least"), F.col("b")).otherwise(F.col("a")).alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the smallest node of its component.

    Every node keeps the smallest node it knows of. In each round it learns what
    its neighbours know, and then what that node knows itself, so what it knows
    reaches twice as far each time. The smallest value is found by partial sums in
    each task, so a node with very many links is no burden. Rounds end when
    nothing changes; what is known lies in a table of the shared folder.
    """
    links = materialize(nearer_links(links), "links")
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        heard = both.join(known, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "root").unionAll(known)
        least = heard.groupBy("node").agg(F.min("root").alias("root"))
        further = known.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = materialize(least.join(further, "root").select("node", F.least("root", "next").alias("root")), "roots")
        changed = new.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first() != known.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()
        known = new
        if not changed:
            return known
