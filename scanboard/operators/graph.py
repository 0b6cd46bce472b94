"""Connected components and link following on DataFrames.

Components: each round gives every node the smallest label among itself and its
neighbours, then all nodes of a label the smallest that any of them found, until
no label changes; so rounds grow with the logarithm of the graph.  Labels
are written every round so the plan and its size estimates stay short.  Joins on
nodes ask for a merge join: compressed files look small enough to broadcast, and the
whole graph would pass through the driver every round.  Groups are
expressed as node-to-key edges (a card linked to its email), never as all
pairs within a group, so a key shared by many nodes costs one edge each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanboard.session import shared_dir, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as ``(src, dst)`` edges of one
    orderable type.

    Returns ``(node, component)`` where ``component`` is the smallest node
    of the component.  Every node on an edge (other than a self-loop)
    appears once.  Edges with a null end are ignored.  Joins with the result
    are merge joins, as it may be as large as the graph.
    """
    shared_dir(edges.sparkSession)
    e = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                                          & (F.col("src") != F.col("dst")))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = written(both, "edges")
    labels = written(both.groupBy(F.col("src").alias("node")).agg(F.least(F.col("src"), F.min("dst")).alias("label")), "labels")
    while True:
        pulled = (both.join(labels.hint("merge"), both.dst == labels.node)
                  .groupBy(both.src.alias("node")).agg(F.min(labels.label).alias("_cand")))
        merged = (labels.join(pulled.hint("merge"), "node", "left")
                  .select("node", F.col("label").alias("_old"),
                          F.least("label", F.coalesce("_cand", "label")).alias("label")))
        # Adopt the label of one's label, halving chains, and the best that any
        # node of that label found, so groups join as a whole and not node by node.
        # Only labels that some node has and that change are looked up.
        vias = F.array(*[F.struct(F.col(c).alias("_via"), F.lit(c == "label").alias("_used")) for c in ("node", "_old", "label")])
        hop = (merged.select(F.inline(vias), "label").groupBy("_via")
               .agg(F.min("label").alias("_hop"), F.bool_or("_used").alias("_used")).where("_used and _hop < _via").drop("_used"))
        new = (merged.join(hop, merged.label == hop._via, "left")
               .select("node", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"))
        # Written out every round: the plan of a round refers to the
        # previous labels twice, so an uncut lineage would double each round,
        # and so would the digits of a checkpoint's size estimate.
        new = written(new, "labels")
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("_old")).isEmpty():
            return labels.select("node", F.col("label").alias("component")).hint("merge")


def _doubled(walks: DataFrame) -> DataFrame:
    """Twice as many steps: each node goes on from where it is by the steps of the node there."""
    there = walks.select(F.col("node").alias("at"), F.col("at").alias("_at"), F.col("steps").alias("_steps"), F.col("open").alias("_open"))
    return written(walks.drop("open").join(there, "at").select(
        "node", F.col("_at").alias("at"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_open").alias("open")), "walks")


def _first_steps(links: DataFrame) -> DataFrame:
    goes = F.col("next").isNotNull()
    return written(links.select("node", F.coalesce("next", "node").alias("at"), goes.cast("long").alias("steps"), goes.alias("open")), "walks")


def _walk_to_end(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Follow links until no more walk ends; those still ``open`` never do.
    Also returns the positions after 1, 2, 4... steps."""
    levels = [_first_steps(links)]
    still = levels[0].where("open").count()
    while still:
        levels.append(_doubled(levels[-1]))
        # While any walk has further to go, some node on it is half as far and ends now.
        before, still = still, levels[-1].where("open").count()
        if still == before:
            break
    return levels[-1], levels


def follow_links(links: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Follow ``(node, next)`` links from every node to the end, where ``next``
    is null, or around a circle until just before the first repeated node.

    Each node has one row, and each ``next`` is a node.  Returns one row per
    node: ``last`` node and ``steps`` to it; for walks into a circle also
    ``circle`` (its smallest node), ``on_circle`` and ``to_circle`` (the node
    where the walk enters it, and the steps there), that node's ``place``
    (steps on to the smallest node) and the circle's length ``round``.

    The second result moves rows ``(at, left)`` by ``left`` steps each.
    Rounds grow with the logarithm of the longest walk.
    """
    shared_dir(links.sparkSession)
    ended, levels = _walk_to_end(links)
    loose = ended.where("open").select("node")
    free = ended.where("not open").select("node", F.col("at").alias("last"), "steps")

    def lift(rows: DataFrame) -> DataFrame:
        for k, level in enumerate(levels):
            jump = level.select(F.col("node").alias("at"), F.col("at").alias("_to"))
            ahead = F.col("left").bitwiseAND(F.lit(1 << k)) != 0
            rows = written(rows.join(jump, "at").withColumn("at", F.when(ahead, F.col("_to")).otherwise(F.col("at"))).drop("_to"), "lifted")
        return rows

    none = {c: F.lit(None).cast(t) for c, t in (("circle", "string"), ("on_circle", "string"), ("to_circle", "long"), ("place", "long"), ("round", "long"))}
    if loose.isEmpty():
        return free.withColumns(none), lift
    # All walks that are left go round in circles.  Once twice the steps reach
    # no fewer nodes, every walk has arrived, and the nodes reached are the circles.
    reached = levels[-1].where("open").select("at").distinct().count()
    while True:
        levels.append(_doubled(levels[-1]))
        before, reached = reached, levels[-1].where("open").select("at").distinct().count()
        if reached == before:
            break
    around = levels[-1].where("open").select(F.col("at").alias("node")).distinct().join(links, "node").checkpoint()
    named = connected_components(around.select(F.col("node").alias("src"), F.col("next").alias("dst")))
    around = around.join(named, "node", "left").select("node", "next", F.coalesce("component", "node").alias("circle"))
    cut, _ = _walk_to_end(around.select("node", F.when(F.col("node") != F.col("circle"), F.col("next")).alias("next")))
    places = cut.select(F.col("node").alias("on_circle"), F.col("at").alias("circle"), F.col("steps").alias("place"))
    rounds = places.groupBy("circle").agg(F.count(F.lit(1)).alias("round"))
    places = written(places.join(rounds, "circle"), "circles")
    tails = links.join(loose, "node").join(around.select("node", F.lit(True).alias("_on")), "node", "left")
    entered, _ = _walk_to_end(tails.select("node", F.when(F.col("_on").isNull(), F.col("next")).alias("next")))
    before = places.select("circle", F.col("place").alias("_place"), F.col("on_circle").alias("last"))
    arrived = (entered.select("node", F.col("at").alias("on_circle"), F.col("steps").alias("to_circle")).join(places, "on_circle")
               .withColumn("_place", F.pmod(F.col("place") + 1, F.col("round"))))
    circling = arrived.join(before, ["circle", "_place"]).withColumn("steps", F.col("to_circle") + F.col("round") - 1).drop("_place")
    return free.withColumns(none).unionByName(circling), lift
