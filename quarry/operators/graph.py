"""Connected components of a membership graph, as iterated Spark joins.

Members (artists) are linked when they share a group (a title). Instead of
emitting every pair of members within a group, which grows with the square
of a group's size, the graph is kept bipartite: one edge per (member, group).

Each round, every member takes the smallest label among the groups it
belongs to, and every group the smallest label among its members (min-label
propagation); then each label jumps to its own label (pointer jumping), which
halves long chains so that convergence takes few rounds even on long paths.
Labels only decrease and are always members of the same component, so when a
round changes nothing, each member's label is the smallest member of its
component.

All steps are aggregations and equi-joins; a hot member or group is handled
by partial aggregation and adaptive skew-join splitting. The label table is
checkpointed to the shared checkpoint folder every round, which cuts the
lineage and lets a job lose executors without recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """(member, component, component_size): component is the smallest member connected
    to it (itself included), comparing values in Spark's binary string order."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct() \
        .filter(F.col("m").isNotNull() & F.col("g").isNotNull())
    links = links.checkpoint()
    labels = edges.select(F.col(member).alias("m")).filter(F.col("m").isNotNull()).distinct() \
        .withColumn("label", F.col("m")).checkpoint()
    while True:
        group_min = links.join(labels, "m").groupBy("g").agg(F.min("label").alias("gl"))
        member_min = links.join(group_min, "g").groupBy("m").agg(F.min("gl").alias("cand"))
        spread = labels.join(member_min, "m", "left") \
            .select("m", F.least("label", F.coalesce("cand", "label")).alias("label"))
        parents = spread.select(F.col("m").alias("label"), F.col("label").alias("parent"))
        jumped = spread.join(parents, "label", "left") \
            .select("m", F.least("label", F.coalesce("parent", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "m") \
            .filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("m").alias("member"), F.col("label").alias("component"),
                                              "component_size")
