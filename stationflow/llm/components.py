"""Connected components of a link table, by alternating large-star and small-star steps.

Every step rewires links towards smaller ids, so long chains collapse in a logarithmic
number of rounds. Only aggregates and joins of links are used: no component is gathered in
one task, and the links are written to the checkpoint folder after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rewired(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the node's smallest neighbour (or itself).

    ``links`` has ``b > a``. The large star moves the larger neighbours, the small star
    the smaller ones and the node.
    """
    down = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if smaller_only:
        least = down.groupBy("node").agg(F.min("other").alias("root"))
        moved = down.join(least, "node").select(F.explode(F.array("node", "other")).alias("b"), F.col("root").alias("a"))
    else:
        both = down.unionByName(links.select(F.col("a").alias("node"), F.col("b").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        up = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        moved = up.join(least, "node").select(F.col("other").alias("b"), F.col("root").alias("a"))
    return moved.where("b > a").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one comparable type; their order, repeated
    links, self links and links with a null don't matter. No links give an empty table.
    """
    links = (
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    )
    before = None
    while True:
        # All links are stars around the smallest node once a round changes nothing.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = _rewired(_rewired(links, False), True).checkpoint()
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)
