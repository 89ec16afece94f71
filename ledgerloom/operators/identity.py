"""Entity resolution of customer records by shared identifiers, through chains of links.

Records and identifier values form a bipartite graph: each record points to its
valid PAN, GST number and phone. Connected components are found by min-label
propagation on that graph. Each round is two grouped minimums (identifier ->
records, record -> identifiers), both combinable, so an identifier shared by
millions of records costs one partial row per task and no pairs are ever
formed. Each round then jumps pointers: a node also takes its label's label
(always a member of the same component), which shortens long chains of links
geometrically. That lookup is keyed by label, and a large component makes one
label hot, so it goes through the salted lookup join. Labels are checkpointed
every round, which bounds the lineage and lets a lost executor recompute only
the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import salted_join


def link_table(nodes: DataFrame, node_col: str, identifiers: dict[str, object]) -> DataFrame:
    """(node, identifier) pairs; ``identifiers`` maps a kind to the Column giving that identifier or null."""
    parts = [
        nodes.select(F.col(node_col).alias("node"), F.concat(F.lit(kind + ":"), ident).alias("ident"))
        for kind, ident in identifiers.items()
    ]
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    return links.where(F.col("ident").isNotNull()).distinct()


def _jump(labels: DataFrame) -> DataFrame:
    """Replace each label by the smaller of itself and its own label."""
    pointers = labels.select(F.col("node").alias("label"), F.col("label").alias("__next"))
    joined = salted_join(labels, pointers, "label", "left", salt_by="node")
    return joined.select("node", F.least("label", F.coalesce("__next", "label")).alias("label"))


def connected_components(
    nodes: DataFrame, links: DataFrame, checkpoint: bool = True, jump: bool = True
) -> DataFrame:
    """(node, component) with component the smallest node of the node's connected component.

    ``nodes`` has a ``node`` column; ``links`` has (node, ident). Runs until no
    label changes; the number of rounds grows with the longest chain, not with
    the data size.
    """
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    links = links.select("node", "ident")
    if checkpoint:
        links = links.checkpoint()
        labels = labels.checkpoint()
    while True:
        ident_min = links.join(labels, "node").groupBy("ident").agg(F.min("label").alias("ident_label"))
        proposed = links.join(ident_min, "ident").groupBy("node").agg(F.min("ident_label").alias("proposed"))
        merged = labels.join(proposed, "node", "left").select(
            "node", F.least("label", F.coalesce("proposed", "label")).alias("label"), F.col("label").alias("__old")
        )
        if jump:
            jumped = _jump(merged.select("node", "label"))
            merged = merged.select("node", "__old").join(jumped, "node")
        updated = merged.select("node", "label", "__old")
        if checkpoint:
            updated = updated.checkpoint()
        changed = updated.where(F.col("label") != F.col("__old")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
