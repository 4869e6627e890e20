"""Connected components of nodes that share group memberships.

Nodes are linked when they belong to the same group. Rather than materialising every
pair of nodes inside a group, which grows with the square of a large group, labels are
propagated through the groups: each group takes the smallest label of its members and
each node the smallest label of its groups. Every round is two aggregates and two
joins; the labels table is checkpointed after each round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def membership_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """``(node, label)`` where label is the smallest node id of the node's component.

    ``nodes`` has a ``node`` column of comparable ids; ``memberships`` has ``(node,
    group)`` rows. A node without memberships is its own component. Rounds continue
    until no label changes, which takes about half the component diameter.
    """
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    members = memberships.select("node", "group").distinct().checkpoint()
    while True:
        group_min = members.join(labels, "node").groupBy("group").agg(F.min("label").alias("glabel"))
        offered = members.join(group_min, "group").groupBy("node").agg(F.min("glabel").alias("offer"))
        updated = (
            labels.join(offered, "node", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = (
            updated.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") < F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels
