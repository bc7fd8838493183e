"""Connected groups of accounts that share listings.

Customers and listings form a bipartite graph. Every customer starts with its own id as
label; each round sends the smallest label of a listing's customers back to all of them and
then lets each customer adopt the label of its label (pointer jumping), so labels spread
several hops per round. The rounds stop when no label changes. Each round's labels are
checkpointed to the cluster's shared folder, so the plan never grows with the number of rounds
and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(memberships: DataFrame, nodes: DataFrame, node: str = "customer_id",
                     hub: str = "provider_id") -> DataFrame:
    """(node, group_id, group_size) for every node: group_id is the smallest node id of its
    connected component, where two nodes are linked when they share a hub.

    ``memberships`` holds (node, hub) pairs; ``nodes`` lists every node, linked or not.
    """
    links = memberships.where(F.col(node).isNotNull() & F.col(hub).isNotNull()) \
        .select(node, hub).distinct().checkpoint()
    labels = nodes.where(F.col(node).isNotNull()).select(node).distinct() \
        .select(node, F.col(node).alias("_label")).checkpoint()
    changed = 1
    while changed:  # labels only ever fall, so the rounds come to an end
        hub_min = links.join(labels, node).groupBy(hub).agg(F.min("_label").alias("_hub_label"))
        offered = links.join(hub_min, hub).groupBy(node).agg(F.min("_hub_label").alias("_offer"))
        spread = (labels.join(offered, node, "left")
                  .select(node, F.least("_label", F.coalesce("_offer", "_label")).alias("_label")))
        target = spread.select(F.col(node).alias("_target"), F.col("_label").alias("_target_label"))
        jumped = (spread.join(target, spread["_label"] == target["_target"], "left")
                  .select(node, F.least("_label", F.coalesce("_target_label", "_label")).alias("_label")))
        new_labels = jumped.checkpoint()
        changed = (new_labels.join(labels.withColumnRenamed("_label", "_old"), node)
                   .where(F.col("_label") != F.col("_old")).limit(1).count())
        labels = new_labels
    sizes = labels.groupBy("_label").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return labels.join(sizes, "_label").select(node, F.col("_label").alias("group_id"), "group_size")
