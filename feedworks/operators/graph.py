"""Iterated jobs on graphs kept as edge tables: connected components and link ranks.

Components are found by contraction.  Every node joins its smallest neighbour, which makes trees;
each tree becomes one node, its root, and only the edges between trees go on to the next round.
At most half of the nodes are left after a round, and usually very few.  Each round is written to
the shared work folder, cutting its lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedworks.session import drop_stage, materialize, work_dir


def _climb(tree: DataFrame) -> DataFrame:
    """(node, root) of a stored (node, root) table whose ``root`` is so far any node above ``node``.

    Each pass doubles the steps that every node has climbed, so long chains take few passes.
    """
    while True:
        used = tree.select(F.col("root").alias("node")).distinct()
        above = materialize(tree.where("node <> root").join(used, "node")
                            .select(F.col("node").alias("root"), F.col("root").alias("above")), "above")
        if above.isEmpty():
            drop_stage(above)
            return tree
        higher = materialize(tree.join(above, "root", "left")
                             .select("node", F.coalesce("above", "root").alias("root")), "tree")
        for done in (tree, above):
            drop_stage(done)
        tree = higher


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id reachable from node.

    Ids are compared in their natural order (code points for text).  Self loops and repeated edges
    change nothing.  A node only ever joins a smaller one, so the smallest of a component is
    never absorbed and is the last one left.
    """
    work_dir(edges.sparkSession)
    rest = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "edges")
    rounds = []
    while not rounds or not rest.isEmpty():
        ends = rest.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                             F.struct(F.col("b").alias("node"), F.col("a").alias("near"))))
                           .alias("end")).select("end.*")
        tree = _climb(materialize(ends.groupBy("node").agg(F.min("near").alias("near"))
                                  .select("node", F.least("node", "near").alias("root")), "tree"))
        rounds.append(tree)
        between = (rest.where("a <> b").join(tree.toDF("a", "from"), "a").join(tree.toDF("b", "to"), "b")
                   .where(F.col("from") != F.col("to"))
                   .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct())
        done, rest = rest, materialize(between, "edges")
        drop_stage(done)
    drop_stage(rest)
    found = rounds.pop()
    while rounds:
        lower = rounds.pop()
        whole = materialize(lower.join(found.toDF("root", "last"), "root", "left")
                            .select("node", F.coalesce("last", "root").alias("root")), "tree")
        for done in (lower, found):
            drop_stage(done)
        found = whole
    return found.select("node", F.col("root").alias("component"))


def link_ranks(nodes: DataFrame, links: DataFrame, damping: float = 0.85,
               tolerance: float = 1e-5) -> DataFrame:
    """(node, rank): how likely a walk that follows links at random is at each node.

    ``nodes`` holds every node once, ``links`` distinct (src, dst) pairs of them.  With probability
    1 - ``damping``, and at nodes without links always, the walk goes on at any node.  So the ranks
    are in proportion to x(v) = 1 + damping * sum of x(u) / links of u, over the nodes u that link to v,
    and add up to 1.  Each round passes on only what the round before has added.  Rounds end when
    nothing adds more than ``tolerance`` of a node's own value; all later ones would add a few times
    that at most, since what is passed on shrinks by the damping.
    """
    weighted = materialize(
        links.join(links.groupBy("src").agg((damping / F.count(F.lit(1))).alias("weight")), "src"), "links")
    ranks = materialize(nodes.select("node", F.lit(1.0).alias("x"), F.lit(1.0).alias("added")), "ranks")
    for round_no in count(1):
        passed = (ranks.where("added > 0").select(F.col("node").alias("src"), "added").join(weighted, "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("added") * F.col("weight")).alias("more")))
        more = F.coalesce("more", F.lit(0.0))
        changed = Observation(f"ranks_{round_no}")
        following = (ranks.select("node", "x").join(passed, "node", "left")
                     .select("node", (F.col("x") + more).alias("x"), more.alias("added"))
                     .observe(changed, F.max(F.col("added") / F.col("x")).alias("largest")))
        done, ranks = ranks, materialize(following, "ranks")
        drop_stage(done)
        if (changed.get["largest"] or 0) <= tolerance:
            break
    drop_stage(weighted)
    total = ranks.agg(F.sum("x").alias("total"))
    return ranks.join(F.broadcast(total)).select("node", (F.col("x") / F.col("total")).alias("rank"))
