"""Connected components by label propagation over a bipartite link table.

Links are (node, group) pairs: nodes sharing a group are connected.  Keeping
groups as their own vertices means a group of a million nodes costs a
million links, never the million-squared pairs an explicit edge list would
need.  Each round pulls the smallest label of every group to its nodes
(two grouped aggregations, combined map-side) and lets labels jump along
their owners, and the labels are checkpointed to the shared checkpoint
folder so the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, labels: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest label of each node's component.

    ``links``: (node, group).  ``labels``: (node, label), one row per node,
    labels orderable and unique.  Returns (node, component).

    Each round pulls labels two hops (node to group to node), then jumps: a
    node takes the current label of the node that owns its label, when that
    is smaller.  Jumping flattens long chains, so the number of rounds grows
    with the logarithm of a component's diameter rather than the diameter."""
    links = links.select("node", "group").distinct().checkpoint(eager=True)
    owners = labels.select(F.col("label").alias("_owned"), F.col("node").alias("_owner")).checkpoint(eager=True)
    current = labels.select("node", F.col("label").alias("component")).checkpoint(eager=True)
    for _ in range(max_rounds):
        group_min = links.join(current, "node").groupBy("group").agg(F.min("component").alias("_g"))
        pulled = links.join(group_min, "group").groupBy("node").agg(F.min("_g").alias("_p"))
        moved = current.join(pulled, "node", "left").select(
            "node", "component", F.least("component", "_p").alias("_m"))
        owner_now = current.select(F.col("node").alias("_owner"), F.col("component").alias("_oc"))
        jumped = (
            moved.join(owners, moved["_m"] == owners["_owned"], "left")
            .join(owner_now, "_owner", "left")
            .select("node", "component", F.least("_m", "_oc").alias("_next"))
        )
        nxt = jumped.select(
            "node",
            F.col("_next").alias("component"),
            (F.col("_next") < F.col("component")).alias("_changed"),
        ).checkpoint(eager=True)
        done = nxt.where("_changed").limit(1).count() == 0
        current = nxt.drop("_changed")
        if done:
            return current
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def component_sizes(components: DataFrame) -> DataFrame:
    """(component, size) for a (node, component) table."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
