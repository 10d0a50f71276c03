"""Connected components of an undirected graph given as an edge table.

Local contraction: each round gives every node a fresh pseudo-random rank.
Each Arrow batch of edges first shrinks to links to the lowest-ranked node it
connects, then every node points at the lowest-ranked of its neighbours.  The
edges are then redrawn between the nodes pointed at, which at least halves a
chain in expectation, so the number of rounds grows with the logarithm of the
graph and not with its diameter.  The loop ends when no edge is left; there is
no round limit.  Labels are then read back through the rounds.

Every round is one grouped minimum (combined map-side, so a popular node costs
one row per task) and two equi joins against a written table, which Spark can
split when one node has very many edges.  The tables lie in the session's
shared folder, so a lost executor costs no more than its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import ship_package, written


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by links to the lowest-ranked node they connect to."""
    for batch in batches:
        src, dst, src_rank, dst_rank = (column.to_pylist() for column in batch.columns)
        rank = dict(zip(src, src_rank)) | dict(zip(dst, dst_rank))
        parent = {node: node for node in rank}

        def root(node):
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for one, other in zip(src, dst):
            one, other = sorted((root(one), root(other)), key=lambda node: (rank[node], node))
            parent[other] = one
        links = [(node, root(node)) for node in parent if root(node) != node]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ends, type=batch.column(0).type) for ends in (zip(*links) if links else ([], []))],
            names=["src", "dst"],
        )


def _contract(edges: DataFrame, round_no: int) -> tuple[DataFrame, DataFrame]:
    """(node, parent) for every node with an edge, and the edges between parents."""
    rank = lambda col: F.xxhash64(F.col(col), F.lit(round_no))
    ranked = edges.select("src", "dst", rank("src").alias("src_rank"), rank("dst").alias("dst_rank"))
    stars = written(ranked.mapInArrow(_local_stars, edges.schema), "stars")
    both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    candidate = lambda col: F.struct(rank(col).alias("rank"), F.col(col).alias("node"))
    parents = written(
        both.groupBy("src")
        .agg(F.min(candidate("dst")).alias("best"))
        .select(F.col("src").alias("node"), F.least(candidate("src"), F.col("best"))["node"].alias("parent")),
        "parents",
    )
    left = parents.select(F.col("node").alias("src"), F.col("parent").alias("a"))
    right = parents.select(F.col("node").alias("dst"), F.col("parent").alias("b"))
    moved = stars.join(left, "src").join(right, "dst").where(F.col("a") != F.col("b"))
    redrawn = moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
    return parents, written(redrawn, "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component, size) for every id at either end of an edge.

    ``edges`` has ``src`` and ``dst``; direction, repeats and self-links do not
    matter, and edges with a NULL end are left out.  ``component`` is the
    smallest id reachable from ``id``.
    """
    ship_package(edges.sparkSession)
    edges = written(edges.select("src", "dst").dropna(), "edges")
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    current = written(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct(),
        "edges",
    )
    rounds = []
    while not current.isEmpty():
        parents, current = _contract(current, len(rounds))
        rounds.append(parents)
    roots = None
    for parents in reversed(rounds):
        if roots is None:
            roots = parents.select("node", F.col("parent").alias("root"))
            continue
        above = roots.select(F.col("node").alias("parent"), "root")
        roots = parents.join(above, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    if roots is None:
        return ends.select("id", F.col("id").alias("component"), F.lit(1).cast("bigint").alias("size"))
    roots = roots.withColumnRenamed("node", "id")
    labelled = written(ends.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("root")), "labels")
    groups = written(
        labelled.groupBy("root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")), "groups"
    )
    return labelled.join(groups, "root").select("id", "component", "size")
