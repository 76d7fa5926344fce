"""Graph operators on DataFrames: weighted PageRank by power iteration, and connected components.

In each PageRank iteration the mass of nodes without out-edges is spread evenly,
so ranks always sum to 1.  What an iteration still gets wrong then sums to 0 and
fades as fast as the graph mixes, which is faster than by the damping alone.
That mass needs no pass of its own: it is what the edges did not carry.

Each iteration is one join of ranks with the normalized edges and one
aggregation by destination, and ends with a checkpoint to the shared folder, so
a lost executor costs at most one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES_PER_PARTITION = 50_000


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of ``nodes`` (column ``id``) over weighted ``edges`` (``src``, ``dst``, ``weight``).

    Out-edges share a node's rank by weight; nodes without out-edges spread
    theirs evenly over all nodes; ranks sum to 1.  Stops once no rank moved by
    more than ``tol`` in an iteration.  Returns (id, rank).
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank")).limit(0)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    conf = nodes.sparkSession.conf
    session_parts = conf.get("spark.sql.shuffle.partitions")
    n_edges = edges.count()
    parts = max(1, -(-n_edges // EDGES_PER_PARTITION))
    norm = (edges.join(out_weight, "src")
            .select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
            .repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK))
    # The loop's plan shape is fixed and its inputs are pre-partitioned; adaptive
    # re-planning of every small stage only adds latency, so it is paused, and
    # the loop's shuffles use the edge list's partition count so each join
    # finds both sides already partitioned alike.
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        inflow, base = _iterate(norm, n, damping, tol)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)
        conf.set("spark.sql.shuffle.partitions", session_parts)
    norm.unpersist()
    return nodes.select("id").join(inflow, "id", "left").select("id", _rank(base, damping).alias("rank"))


def _rank(base: float, damping: float) -> F.Column:
    """A node's rank: what every node gets, and the damped ``inflow`` over its in-edges, if it has any."""
    return F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))


def _iterate(norm: DataFrame, n: int, damping: float, tol: float) -> tuple[DataFrame, float]:
    """(id, inflow) of the nodes with in-edges, checkpointed, and what every node gets besides."""
    base = (1.0 - damping) / n
    inflow = norm.select(F.col("dst").alias("id")).distinct().select("id", F.lit(1.0 / n).alias("inflow")).checkpoint()
    while True:
        new = (norm.join(inflow.withColumnRenamed("id", "src"), "src", "left").groupBy(F.col("dst").alias("id"))
               .agg(F.sum(_rank(base, damping) * F.col("p")).alias("inflow")).checkpoint())
        change = F.col("inflow") - F.col("old")
        moved = (new.join(inflow.withColumnRenamed("inflow", "old"), "id")
                 .agg(F.sum("inflow").alias("carried"), F.min(change).alias("low"), F.max(change).alias("high"),
                      F.count(F.lit(1)).alias("nodes")).first())
        carried = moved["carried"] or 0.0
        new_base = (1.0 - damping) / n + damping * (1.0 - carried) / n
        moves = [damping * (moved[side] or 0.0) + new_base - base for side in ("low", "high")]
        if moved["nodes"] < n:
            moves.append(new_base - base)
        inflow, base = new, new_base
        if max(map(abs, moves)) <= tol:
            return inflow, base


def component_roots(edges: DataFrame) -> DataFrame:
    """(id, root) for every vertex of ``edges`` (src, dst, undirected): root is the smallest id it can reach.

    Stars are rewired in turn until nothing changes: every vertex sends its
    larger neighbours, then its smaller ones, to the smallest it knows.  A
    path of n vertices collapses in a number of rounds that grows with the
    logarithm of n.  Rounds end with a checkpoint to the shared folder.
    """
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("root")).distinct().checkpoint())
    before = None
    while True:
        # Larger neighbours of each vertex move to its smallest neighbour, or to itself.
        both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("_root"))
        links = (both.join(least, "id").where(F.col("root") > F.col("id"))
                 .select(F.col("root").alias("id"), F.least("id", "_root").alias("root")).distinct())
        # Smaller neighbours, and the vertex, move to the smallest of them.
        least = links.groupBy("id").agg(F.min("root").alias("_root"))
        links = (links.join(least, "id").select(F.explode(F.array(
            F.struct("id", F.col("_root").alias("root")), F.struct(F.col("root").alias("id"), F.col("_root").alias("root"))))
            .alias("l")).select("l.*").where(F.col("id") != F.col("root")).distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every vertex but the roots themselves now has one link, to its root.
    return links.unionByName(links.select(F.col("root").alias("id"), "root").distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest label per connected component.

    ``vertices`` has (id, label): label is what may name a component (NULL for
    helper vertices that must never name one).  ``edges`` has (src, dst) and is
    treated as undirected.  Returns (id, component) where component is the
    smallest non-NULL label reachable from the vertex.
    """
    rooted = (vertices.join(component_roots(edges), "id", "left")
              .select("id", "label", F.coalesce("root", "id").alias("root")).checkpoint())
    names = rooted.groupBy("root").agg(F.min("label").alias("component"))
    return rooted.join(names, "root").select("id", "component")
