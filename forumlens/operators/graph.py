"""The comment graph: who commented on whose posts. Communities and influence ranking.

Both algorithms iterate DataFrame joins and aggregations until they converge. Each round's
result is written to the shared ``spark.checkpoint.dir`` so the plan stays one round deep
and a lost executor recomputes at most one round. The driver only receives one number per
round (how many labels changed, or the largest score change).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import stored


def interaction_edges(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Directed edges author -> post owner with the number of such distinct comments.

    Only comments whose post exists, with both ends non-null ids present in users, and an
    author other than the owner. Rows are reduced to (author, owner) pairs before the user-id
    checks, so a prolific author costs one row per distinct owner.
    """
    owners = posts.select(F.col("id").alias("post_id"), F.col("owner_user_id").alias("dst")).dropDuplicates(["post_id"])
    pairs = (comments.select("post_id", F.col("user_id").alias("src"))
             .join(owners, "post_id")
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
    ids = users.select(F.col("id")).distinct()
    return (pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select("src", "dst", "weight"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it (itself when isolated).

    Randomised contraction: each round ranks the nodes by a fresh hash. Every node chooses its lowest-ranked
    neighbour and merges into that one or the node which that one chose, whichever ranks lower; only edges
    between different merged nodes stay. A hub with its neighbours merges in one round, and on chains a constant
    share of the nodes disappears per round, so the number of rounds grows with the logarithm of the
    node count at most. The merges are then followed backwards to find each node's root.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (direction is ignored, and
    edges with a null end are left out).
    """
    forward = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a <> b")
    links = stored(forward.unionByName(forward.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                   "component-links")
    merges: list[DataFrame] = []
    while not links.isEmpty():
        def ranked(node: str, seed: int = len(merges)) -> F.Column:
            return F.struct(F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("id"))

        chosen = links.groupBy("a").agg(F.min(ranked("b"))["id"].alias("first"))
        onward = chosen.select(F.col("a").alias("first"), F.col("first").alias("second"))
        merge = stored(chosen.join(onward, "first").select("a", F.least(ranked("first"), ranked("second"))["id"].alias("into")),
                       "component-merges")
        merges.append(merge)
        links = stored(links.join(merge, "a").select(F.col("into").alias("from"), "b")
                       .join(merge.withColumnRenamed("a", "b"), "b")
                       .select(F.col("from").alias("a"), F.col("into").alias("b")).where("a <> b").distinct(),
                       "component-links")
    isolated = nodes.select("node").distinct()
    if not merges:
        return isolated.select("node", F.col("node").alias("label"))
    roots = merges[-1].select(F.col("a").alias("node"), F.col("into").alias("root"))
    for merge in reversed(merges[:-1]):
        later = roots.select(F.col("node").alias("into"), "root")
        roots = merge.join(later, "into", "left").select(F.col("a").alias("node"),
                                                         F.coalesce("root", "into").alias("root"))
    roots = stored(roots, "component-roots")
    labels = stored(roots.groupBy("root").agg(F.min("node").alias("label")), "component-labels")
    linked = roots.join(labels, "root").select("node", "label")
    return isolated.join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Stationary PageRank over weighted directed edges; scores sum to 1.

    score(v) = (1 - d)/N + d * (sum over edges u->v of score(u) * w(u,v)/out(u)
                                + dangling / N),
    where ``dangling`` is the total score of nodes without outgoing edges. Power iteration
    stops when no score changes by more than ``tolerance`` of itself in a round; the remaining
    error is then a small multiple of that (the iteration contracts by ``damping`` each round).
    Each round is one join-and-sum, written once, and one aggregation that yields both the
    largest change and the next round's dangling total.

    ``nodes`` has a ``node`` column; ``edges`` has ``src``, ``dst`` and ``weight``.
    """
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    nodes = (nodes.select("node").distinct()
             .join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    nodes = stored(nodes, "rank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    links = stored(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share")), "rank-links")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    while True:
        flow = (links.join(ranks.select(F.col("node").alias("src"), "score"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("share")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (ranks.select("node", "has_out", F.col("score").alias("old")).join(flow, "node", "left")
                   .select("node", "has_out", "old",
                           (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")))
        updated = stored(updated, "ranks")
        stats = updated.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("change"),
                            F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling")).first()
        ranks = updated.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            return ranks.select("node", "score")


def user_interaction_components(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Communities of users linked by comments on each other's posts: user_id, component_id."""
    nodes = users.select(F.col("id").alias("node")).distinct()
    labels = connected_components(nodes, interaction_edges(users, posts, comments))
    return labels.select(F.col("node").alias("user_id"), F.col("label").alias("component_id"))


def user_interaction_rank(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Influence of each user in the comment graph (PageRank, damping 0.85): user_id, rank_score."""
    nodes = users.select(F.col("id").alias("node")).distinct()
    ranks = pagerank(nodes, interaction_edges(users, posts, comments))
    return ranks.select(F.col("node").alias("user_id"), F.col("score").alias("rank_score"))
