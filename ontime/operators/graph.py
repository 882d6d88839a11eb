"""Flight-network algorithms as iterative DataFrame jobs.

Nodes are airports and edges operated flights.  Each algorithm repeats a
join of the edge table with the current node state followed by a grouped
aggregate; after every round the state is checkpointed to the session's
checkpoint folder so the plan and lineage stay short and a lost executor
only recomputes from the last checkpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.workspace import checkpoint_root

CHECKPOINT_EVERY = 1
ROWS_PER_FILE = 100_000


def _cut(df: DataFrame, i: int) -> DataFrame:
    if i % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def weighted_edges(valid: DataFrame) -> DataFrame:
    """(src, dst, w): flights per directed airport pair among operated flights."""
    return (
        valid.where(F.col("cancelled") == 0)
        .groupBy(F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank with the rank of dangling nodes spread evenly.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + dangling / N).
    Iterates until the L1 change falls below ``tol``.  Returns (node, rank).
    """
    edges = _cut(edges, 0)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = _cut(nodes, 0)
    n = nodes.count()
    if not n:
        return nodes.withColumn("rank", F.lit(1.0))
    out_w = _cut(edges.groupBy("src").agg(F.sum("w").alias("out_weight")), 0)
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    trans = _cut(trans, 0)
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    for i in count(1):
        dangling = (
            ranks.join(has_out, "node", "left").where(F.col("has_out").isNull()).agg(F.sum("rank").alias("dm"))
        )
        contrib = (
            trans.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        new = (
            nodes.join(contrib, "node", "left")
            .crossJoin(F.broadcast(dangling))  # a single row
            .select(
                "node",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.coalesce(F.col("dm"), F.lit(0.0)) / n)
                ).alias("rank"),
            )
        )
        new = _cut(new, i)
        delta = (
            new.join(ranks.withColumnRenamed("rank", "old"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        ranks = new
        if delta is None or delta < tol:
            return ranks


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components of ``edges`` (src, dst) as (node, component),
    with component = the smallest node id.

    In every round each label that has a smaller neighbour points to the
    smallest one; pointers are followed to their ends by doubling, and the
    nodes take the labels found there.  At least half of the labels that still
    have edges go in a round, so a long chain needs few rounds.

    No table of a round has more rows than there are edges, so all are kept in
    files of about ``ROWS_PER_FILE`` rows, however many partitions a shuffle has.
    """
    ends = edges.select("src", "dst").where("src is not null and dst is not null")
    links = _cut(ends.union(ends.select("dst", "src")).distinct(), 0)
    files = links.count() // ROWS_PER_FILE + 1

    def kept(df: DataFrame) -> DataFrame:
        return _cut(df.coalesce(files), 0)

    labels = links.select(F.col("src").alias("node")).distinct().withColumn("component", F.col("node"))
    while True:
        links = links.where("src != dst")
        if links.isEmpty():
            return labels
        up = links.groupBy("src").agg(F.min("dst").alias("low"))
        up = kept(up.select(F.col("src").alias("label"), F.least("src", "low").alias("up")))
        while True:
            above = up.select(F.col("label").alias("up"), F.col("up").alias("top"))
            jumped = kept(up.join(above, "up").select("label", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
            up = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        new = F.coalesce("up", "component").alias("component")
        labels = kept(labels.join(up, labels["component"] == up["label"], "left").select("node", new))
        for end in ("src", "dst"):
            links = links.join(up, links[end] == up["label"]).select(*[F.col("up").alias(end) if c == end else c for c in ("src", "dst")])
        links = kept(links.distinct())


def bfs_levels(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest links from a source per graph: ``links`` (g, src, dst) and
    ``sources`` (g, node) give (g, node, legs), sources at 0.

    Each round expands the frontier by one link and keeps only nodes not
    reached before (an anti-join), so every node is visited once.
    """
    links = _cut(links.select("g", "src", "dst").distinct(), 0).withColumnRenamed("g", "lg")
    visited = sources.select("g", "node", F.lit(0).alias("legs"))
    frontier = visited
    for i in count(1):
        nxt = (
            frontier.select("g", "node")
            .join(links, (F.col("g") == F.col("lg")) & (F.col("node") == F.col("src")))
            .select("g", F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("g", "node"), ["g", "node"], "left_anti")
            .withColumn("legs", F.lit(i))
        )
        nxt = _cut(nxt, i)
        if nxt.isEmpty():
            return visited
        visited = _cut(visited.unionByName(nxt), i)
        frontier = nxt
