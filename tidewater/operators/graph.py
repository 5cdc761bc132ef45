"""Operators on follow graphs: distinct edges from ``follower`` to ``followee``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

#: Steps that are planned together before their result is written.
STEPS_PER_WRITE = 4


def influence(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``node`` and ``influence`` for every node: where a reader ends up who
    follows edges at random and starts anew with chance ``1 - damping``, or where
    there is no edge to follow.

    Up to a factor, that is the sum over all walks that reach a node: each
    follower passes the weight of its walks on in equal parts, damped.  Dividing by
    the total shares out the weight of nodes that follow nobody, so they need no
    step of their own.  Walks are lengthened until the last step adds less than
    ``tolerance`` of its sum to any node; what is left is then a few times that.

    Each step joins the edges with the nodes reached so far and adds up a node's
    followers before the shuffle, so a node that all follow costs no more than others.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    degree = edges.groupBy("follower").agg(F.count(F.lit(1)).alias("n"))
    links = edges.join(degree, "follower").select(
        "follower", "followee", (F.lit(damping) / F.col("n")).alias("share")).checkpoint()
    reached = nodes.select("node", F.lit(1.0).alias("total"), F.lit(1.0).alias("last")).checkpoint()
    while True:
        step, steps = reached.where("last > 0").select("node", "last"), []
        for _ in range(STEPS_PER_WRITE):
            step = (links.join(step, links.follower == step.node).groupBy(F.col("followee").alias("node"))
                    .agg(F.sum(F.col("share") * F.col("last")).alias("last")))
            steps.append(step)
        added = reached.select("node", "total", F.lit(0.0).alias("last"))
        for n, step in enumerate(steps, 1):
            newest = F.col("last") if n == STEPS_PER_WRITE else F.lit(0.0)
            added = added.unionByName(step.select("node", F.col("last").alias("total"), newest.alias("last")))
        reached = added.groupBy("node").agg(F.sum("total").alias("total"), F.sum("last").alias("last")).checkpoint()
        largest, total = reached.agg(F.max(F.col("last") / F.col("total")), F.sum("total")).first()
        if largest is None or largest <= tolerance:
            return reached.select("node", (F.col("total") / F.lit(total)).alias("influence"))


def common_followees(edges: DataFrame, followers_per_task: int = 100_000) -> DataFrame:
    """``account``, ``candidate`` and ``common``: how many of the accounts that
    ``account`` follows follow ``candidate``, for pairs that are not edges.

    Every two-step path goes through the account in its middle.  The followers
    of an account in the middle are split into pieces of about
    ``followers_per_task``, each joined with all that it follows, so that one
    followed by nearly all is not a single task's work.  Existing edges travel with
    the counts and cancel their pairs in the same aggregation.
    """
    pieces = edges.groupBy(F.col("followee").alias("middle")).agg(
        F.ceil(F.count(F.lit(1)) / followers_per_task).cast("int").alias("pieces"))
    first = (edges.select(F.col("follower").alias("account"), F.col("followee").alias("middle")).join(pieces, "middle")
             .select("account", "middle", F.pmod(F.xxhash64("account"), F.col("pieces")).cast("int").alias("piece")))
    second = (edges.select(F.col("follower").alias("middle"), F.col("followee").alias("candidate"))
              .join(pieces, "middle")
              .select("middle", "candidate", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")))
    paths = first.join(second, ["middle", "piece"]).where("account <> candidate").select(
        "account", "candidate", F.lit(1).alias("path"))
    known = edges.select(F.col("follower").alias("account"), F.col("followee").alias("candidate"),
                         F.lit(None).cast("int").alias("path"))
    return (paths.unionByName(known).groupBy("account", "candidate")
            .agg(F.count("path").alias("common"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("common") == F.col("rows")).drop("rows"))
