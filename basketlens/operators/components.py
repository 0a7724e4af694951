"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex that has an edge with the smallest vertex of its group.

    Minimum-label propagation with pointer jumping: each round, every vertex
    takes the smallest label among its own and its neighbours', then adopts
    its label's label. Rounds run until no label changes, so their number grows
    with the graph's diameter, not its size. Each round's labels are
    checkpointed to the session's checkpoint folder, which keeps the plan short
    and lets a lost executor recompute only the last round. A label never
    grows and the set of vertices never changes, so a round changed nothing
    exactly when the sum of all labels stayed the same: the check is one scan
    of the checkpointed labels, not a join with the previous round. Returns
    ``vertex, component``.
    """
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    links = (both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
             .distinct().checkpoint(eager=True))
    labels = (links.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("label"))
              .withColumnRenamed("a", "vertex").checkpoint(eager=True))
    total = _label_sum(labels)
    while True:
        offered = (links.join(labels.withColumnRenamed("vertex", "b"), "b")
                   .groupBy("a").agg(F.min("label").alias("offer"))
                   .withColumnRenamed("a", "vertex"))
        step = (labels.join(offered, "vertex", "left")
                .select("vertex", F.least("label", F.coalesce("offer", "label")).alias("label")))
        target = step.select(F.col("vertex").alias("label"), F.col("label").alias("label_of_label"))
        jumped = (step.join(target, "label", "left")
                  .select("vertex", F.least("label", F.coalesce("label_of_label", "label"))
                          .alias("label"))
                  .checkpoint(eager=True))
        labels, previous, total = jumped, total, _label_sum(jumped)
        if total == previous:
            return labels.withColumnRenamed("label", "component")


def _label_sum(labels: DataFrame):
    """Exact sum of all labels (a 38-digit decimal cannot overflow on vertex ids)."""
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
