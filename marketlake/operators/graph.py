"""Graph algorithms on edge DataFrames.

They run as ordinary joins and aggregations, most of them in a loop.  Every
iteration's result is written into the shared checkpoint folder, which
cuts the lineage (plans do not grow with the iteration count) and makes the
loop restartable from the last written step if executors are lost.

* :func:`connected_components` -- links are rewired towards the smallest node
  nearby until every component is a star around its smallest node.
* :func:`pagerank` -- the rank with uniform teleport and dangling mass spread
  uniformly equals, after normalisation, the solution ``x`` of
  ``x = 1 + d * P'^T x`` where ``P'`` holds the out-edge probabilities and has
  zero rows for dangling nodes.  Iterating that linear system needs no global
  scalar per step, so several steps chain into one job; ``x`` is normalised
  to sum to 1 at the end.
* :func:`core_numbers`, :func:`core_groups` -- how dense a group each node lies in.
* :func:`directed_triangles` -- circles of three nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.keys import materialize
from marketlake.session import checkpoint_root

#: Links that one task rewires, about; few links then do not leave many small files.
LINKS_PER_TASK = 200_000


def _nodes(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (edges.select(F.col(src).alias("node"))
            .unionByName(edges.select(F.col(dst).alias("node")))
            .where(F.col("node").isNotNull()).distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` where component is the smallest node id of its component.

    Every step hangs nodes under the smallest node known near them, first the
    larger neighbours of each node, then the smaller ones.  Paths shrink by a
    constant factor, so a chain of n nodes takes about log n steps.  The loop
    ends when every node hangs under one that hangs under none.
    """
    def written(step: DataFrame) -> DataFrame:
        return materialize(step, "components")

    pairs = written(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    tasks = 1 + pairs.count() // LINKS_PER_TASK
    links = written(pairs.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct().coalesce(tasks))

    def hangs_in_stars() -> bool:
        rows, nodes = links.agg(F.count("*"), F.count_distinct("u")).first()
        return rows == nodes and links.join(links.select(F.col("v").alias("u")), "u", "left_semi").isEmpty()

    while not hangs_in_stars():
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = written(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).coalesce(tasks))
        large = written(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .distinct().coalesce(tasks))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = written(
            large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))))
            .select("col.u", F.col("col.m").alias("v")).where("u != v").distinct().coalesce(tasks))
    return written(_nodes(pairs, "a", "b").join(links.withColumnRenamed("u", "node"), "node", "left")
                   .select("node", F.coalesce("v", "node").alias("component")).coalesce(tasks))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-5, steps_per_check: int = 10) -> DataFrame:
    """``node, score`` for a weighted directed graph; scores sum to 1.

    The loop ends when a step changes every score by less than ``tolerance`` of
    its value.  Changes shrink by ``damping`` with each step, so the scores are
    then within ``tolerance * damping / (1 - damping)`` of the solution.
    """
    checkpoint_root(edges.sparkSession)
    w = edges.groupBy(F.col(src).alias("a"), F.col(dst).alias("b")).agg(
        F.sum(F.col(weight).cast("double")).alias("w"))
    out = w.groupBy("a").agg(F.sum("w").alias("out_w"))
    links = (w.join(out, "a").select("a", "b", (F.col("w") / F.col("out_w")).alias("p"))
             .checkpoint())
    nodes = _nodes(edges, src, dst).checkpoint()
    x = nodes.withColumn("x", F.lit(1.0)).checkpoint()

    def step(cur: DataFrame) -> DataFrame:
        inflow = (links.join(cur.withColumnRenamed("node", "a"), "a")
                  .groupBy(F.col("b").alias("node")).agg(F.sum(F.col("p") * F.col("x")).alias("c")))
        return nodes.join(inflow, "node", "left").select(
            "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x"))

    while True:
        for _ in range(steps_per_check - 1):
            x = step(x)
        before = x.checkpoint()
        x = step(before).checkpoint()
        change = (x.join(before.withColumnRenamed("x", "x0"), "node")
                  .agg(F.max(F.abs(F.col("x") - F.col("x0")) / F.col("x"))).first()[0])
        if change is None or change < tolerance:
            break
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("score"))


def core_numbers(links: DataFrame, full_steps: int = 5) -> DataFrame:
    """``node, density`` for undirected ``links`` (``a``, ``b``; each once, no loops).

    ``density`` is the largest k for which the node lies in a set of nodes that
    all have at least k links inside it.  Every node starts with its number of
    links and then takes the largest k such that k neighbours have at least k.
    Values only fall, and after ``full_steps`` few still do.  From then on only
    nodes are looked at again of which a neighbour just fell below their own
    value; the loop ends when there are none.  Neighbours are counted per value,
    so a node with very many of them never meets all of them in one task.
    """
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "both-ways")
    at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("density")).rowsBetween(Window.unboundedPreceding, 0))

    def step(cores: DataFrame, near: DataFrame = both) -> DataFrame:
        counts = near.join(cores.withColumnRenamed("node", "b"), "b").groupBy("a", "density").agg(F.count("*").alias("n"))
        return counts.withColumn("n", at_least).groupBy(F.col("a").alias("node")).agg(
            F.max(F.least("density", "n")).cast("int").alias("density"))

    def fallen(lower: DataFrame, cores: DataFrame) -> DataFrame:
        return materialize(lower.join(cores.withColumnRenamed("density", "before"), "node").where("density < before"), "fallen")

    before = both.groupBy(F.col("a").alias("node")).agg(F.count("*").cast("int").alias("density"))
    for _ in range(full_steps - 1):
        before = step(before)
    before = materialize(before, "cores")
    cores = materialize(step(before), "cores")
    fell = fallen(cores, before)
    while not fell.isEmpty():
        lost = both.join(fell.select(F.col("node").alias("b"), F.col("density").alias("now"), "before"), "b")
        touched = materialize(lost.join(cores.withColumnRenamed("node", "a"), "a")
                              .where("now < density AND density <= before").select("a").distinct(), "touched")
        fell = fallen(step(cores, both.join(touched, "a", "left_semi")), cores)
        cores = materialize(cores.join(fell.select("node", F.col("density").alias("now")), "node", "left")
                            .select("node", F.coalesce("now", "density").alias("density")), "cores")
    return cores


def core_groups(links: DataFrame, cores: DataFrame) -> DataFrame:
    """``cores`` with ``size``: how many nodes of at least its density a node reaches over such nodes, itself included.

    A link counts at every density up to that of its less dense end, so it is
    repeated as often and all densities are searched for components at once.
    """
    a, b = (cores.select(F.col("node").alias(c), F.col("density").alias(f"{c}_density")) for c in "ab")
    levels = F.explode(F.sequence(F.lit(1), F.least("a_density", "b_density")))
    repeated = links.join(a, "a").join(b, "b").select("a", "b", levels.alias("k")).select(
        F.struct("k", "a").alias("a"), F.struct("k", F.col("b").alias("a")).alias("b"))
    groups = connected_components(repeated, "a", "b")
    sizes = materialize(groups.groupBy("component").agg(F.count("*").alias("size")), "core-sizes")
    at_own = groups.select(F.col("node.k").alias("density"), F.col("node.a").alias("node"), "component")
    return cores.join(at_own, ["node", "density"]).join(sizes, "component").select("node", "density", "size")


def directed_triangles(links: DataFrame) -> DataFrame:
    """``a, b, c`` for every circle a -> b -> c -> a of different nodes; ``a`` is the smallest (``links``: ``src``, ``dst``, distinct).

    Each link points from its node with fewer links to the other, whatever its
    direction.  A node then has few links of its own to follow, also where it has
    very many altogether, and every triangle is found once, from its first node.
    """
    way = F.when(F.col("src") < F.col("dst"), 1).otherwise(2)  # 1: smaller to larger id, 2: back, 3: both
    pairs = materialize(links.where("src != dst").groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
                        .agg(F.sum(way).cast("int").alias("ways")), "pairs")
    degrees = materialize(pairs.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count("*").alias("n")), "degrees")
    u, v = (degrees.select(F.col("node").alias(c), F.struct("n", "node").alias(f"{c}_rank")) for c in "uv")
    swap = F.col("u_rank") > F.col("v_rank")
    forth, back = (F.col("ways").bitwiseAND(bit) > 0 for bit in (1, 2))
    steps = materialize(pairs.join(u, "u").join(v, "v").select(
        F.when(swap, F.col("v")).otherwise(F.col("u")).alias("x"), F.when(swap, F.col("u")).otherwise(F.col("v")).alias("y"),
        F.when(swap, back).otherwise(forth).alias("xy"), F.when(swap, forth).otherwise(back).alias("yx")), "steps")
    onward = steps.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("xy").alias("yz"), F.col("yx").alias("zy"))
    closing = steps.select("x", F.col("y").alias("z"), F.col("xy").alias("xz"), F.col("yx").alias("zx"))
    found = steps.join(onward, "y").where("xy AND yz OR zy AND yx").join(closing, ["x", "z"])
    circles = found.select(F.explode(F.filter(F.array(
        F.when(F.expr("xy AND yz AND zx"), F.array("x", "y", "z")),
        F.when(F.expr("xz AND zy AND yx"), F.array("x", "z", "y"))), lambda t: t.isNotNull())).alias("t"))
    at = F.array_position("t", F.array_min("t")).cast("int") - 1
    return circles.select(*(F.get("t", (at + k) % 3).alias(c) for k, c in enumerate("abc")))
