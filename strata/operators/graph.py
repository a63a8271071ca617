"""Graph algorithms as iterative DataFrame jobs.

Graphs are edge frames ``(src, dst)`` of string node ids. Every algorithm is a
loop of joins and aggregations; after each round the state is checkpointed to
the session's shared checkpoint folder, so plans stay small and a lost
executor recomputes one round, not the whole history. Rounds stop at a fixed
point, detected with a count (a number, not data, reaches the driver).

* ``connected_components``: every node hands its neighbours to the smallest
  node it knows (large star, then small star), which halves distances, so a
  long chain takes a logarithmic number of rounds.
* ``strongly_connected_components``: forward min-colouring, then backward
  reach of each colour's root inside its colour; found components are
  removed and the rest repeats.
* ``path_products``: exact enumeration of simple weighted paths, for
  ownership through chains of companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import cut_lineage

MAX_ROUNDS = 10_000


def _propagate_min(edges: DataFrame, labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Fixed point of label(v) = min(label(v), label(u) for edges u -> v).

    ``labels`` has columns (node, label); nodes without a label row are not
    updated. A node never takes a NULL label.
    """
    labels = cut_lineage(labels)
    for _ in range(MAX_ROUNDS):
        msgs = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"), F.col(label_col).alias("_m"))
            .groupBy("node")
            .agg(F.min("_m").alias("_m"))
        )
        new = labels.join(msgs, "node", "left").select(
            "node",
            F.when(F.col("_m").isNotNull() & (F.col("_m") < F.col(label_col)), F.col("_m"))
            .otherwise(F.col(label_col))
            .alias(label_col),
            (F.col("_m").isNotNull() & (F.col("_m") < F.col(label_col))).alias("_changed"),
        )
        new = cut_lineage(new)
        changed = new.filter("_changed").count()
        labels = new.drop("_changed")
        if changed == 0:
            return labels
    raise RuntimeError("label propagation did not converge")


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links its smaller neighbours and itself to the smallest of them.
    Edges lead from the larger to the smaller node."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, "src").where(F.col("dst") != F.col("least"))
    return moved.select(F.col("dst").alias("src"), F.col("least").alias("dst")).unionByName(
        least.select("src", F.col("least").alias("dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph: (node, component).

    ``component`` is the smallest node id of the component. Nodes may be of any
    type that can be ordered. Ends when a round leaves the edges as they were; by
    then each node is linked to the smallest of its component and nothing else.
    """
    larger, smaller = F.greatest("src", "dst"), F.least("src", "dst")
    state = cut_lineage(edges.select(larger.alias("src"), smaller.alias("dst")).distinct())
    alone = state.where(F.col("src") == F.col("dst")).select("src")
    linked, before = state.where(F.col("src") != F.col("dst")), None
    while True:
        mark = linked.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        linked = cut_lineage(_small_star(_large_star(linked).distinct()).distinct())
    roots = linked.select(F.col("dst").alias("node")).unionByName(alone.select(F.col("src").alias("node"))).distinct()
    found = linked.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return found.unionByName(roots.join(found, "node", "left_anti").withColumn("component", F.col("node")))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Strongly connected components of a directed graph: (node, scc).

    ``scc`` is the smallest node id of the component. Each outer round:
    colour every node with the smallest id that reaches it; a colour's root
    (the node whose colour is itself) together with the nodes of that colour
    that reach the root backwards form one component. Those are removed and
    the remaining graph is coloured again.
    """
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    remaining = (
        e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    )
    remaining = cut_lineage(remaining)
    found: DataFrame | None = None
    for _ in range(MAX_ROUNDS):
        if remaining.limit(1).count() == 0:
            break
        live = remaining.select(F.col("node").alias("src"))
        sub = e.join(live, "src").join(live.withColumnRenamed("src", "dst"), "dst")
        colour = _propagate_min(sub, remaining.withColumn("label", F.col("node")))
        # Backward reach inside each colour, starting from its root.
        same = (
            sub.join(colour.select(F.col("node").alias("src"), F.col("label").alias("c1")), "src")
            .join(colour.select(F.col("node").alias("dst"), F.col("label").alias("c2")), "dst")
            .filter(F.col("c1") == F.col("c2"))
        )
        reversed_edges = same.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        # Reached nodes get label 0 ("reached"), the rest 1; min propagates reach.
        start = colour.select(
            "node", F.when(F.col("node") == F.col("label"), F.lit(0)).otherwise(F.lit(1)).alias("label")
        )
        reach = _propagate_min(reversed_edges, start)
        comp = (
            reach.filter(F.col("label") == 0)
            .join(colour.withColumnRenamed("label", "scc"), "node")
            .select("node", "scc")
        )
        comp = cut_lineage(comp)
        found = comp if found is None else cut_lineage(found.unionByName(comp))
        remaining = cut_lineage(remaining.join(comp, "node", "left_anti"))
    if found is None:
        return edges.sparkSession.createDataFrame([], "node string, scc string")
    return found


def path_products(
    starts: DataFrame,
    steps: DataFrame,
) -> DataFrame:
    """Enumerate simple weighted paths and return every (origin, node) reached.

    ``starts`` has (origin, node, weight): first hops from an origin.
    ``steps`` has (src, dst, weight): further hops between inner nodes.
    A path never visits an inner node twice. Output: (origin, node, weight,
    length) for every path, where ``weight`` is the product along it and
    ``length`` the number of hops. Enumeration is exact; it ends when no path
    can be extended.
    """
    frontier = starts.select(
        "origin", "node", F.col("weight").cast("double").alias("weight"),
        F.lit(1).alias("length"), F.array(F.col("node")).alias("visited"),
    )
    frontier = cut_lineage(frontier)
    results = frontier.drop("visited")
    for _ in range(MAX_ROUNDS):
        nxt = (
            frontier.join(steps.withColumnRenamed("src", "node").withColumnRenamed("weight", "w"), "node")
            .filter(~F.array_contains(F.col("visited"), F.col("dst")))
            .select(
                "origin", F.col("dst").alias("node"), (F.col("weight") * F.col("w")).alias("weight"),
                (F.col("length") + 1).alias("length"), F.array_append("visited", F.col("dst")).alias("visited"),
            )
        )
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            return results
        results = cut_lineage(results.unionByName(nxt.drop("visited")))
        frontier = nxt
    raise RuntimeError("path enumeration did not end")
