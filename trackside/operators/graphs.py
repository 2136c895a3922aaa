"""Distributed connected components and shortest paths, using the same iterative algorithms at any graph size.

Every iteration is checkpointed, so executor loss never recomputes earlier iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.session import materialize, get_parallelism

_BATCHES_PER_BLOCK = 25
_HOPS_PER_PASS = 6


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of edges, map every node to the minimum-hash node of its component within that block."""
    for block in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
        endpoints = pa.concat_arrays([block["node"], block["other"]])
        hash_order = np.argsort(
            np.concatenate([block["node_hash"], block["other_hash"]]), kind="stable"
        )
        nodes = endpoints.take(hash_order).unique()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(find_component_roots(len(nodes), src, dst)),
            }
        )


def _collect_roots_by_node(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its sorted local ``roots`` from all blocks that contain its edges."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    # Range partitioning colocates a node's edges while still splitting high-degree nodes across many blocks.
    partitioned = symmetric_edges.repartitionByRange(
        get_parallelism(edges.sparkSession), "node", "other"
    )
    hashes = {
        f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("node", "other")
    }
    blocks = (
        partitioned.distinct().sortWithinPartitions("node", "other").withColumns(hashes)
    )
    node_type = edges.schema["node"].dataType.simpleString()
    roots = blocks.mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
    return materialize(
        roots.groupBy("node").agg(F.sort_array(F.collect_set("root")).alias("roots"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component ``label``, given undirected edges ``(node, other)``.

    Each iteration contracts the components within each block of edges, then links those that share a node. A node
    remains only if it has the minimum hash among some node's neighbours, so the number of iterations is logarithmic.
    """
    edges = materialize(
        edges.select("node", "other").filter(F.col("node") != F.col("other"))
    )
    min_root, mappings = F.col("roots")[0], []
    while not edges.isEmpty():
        roots = _collect_roots_by_node(edges, seed=len(mappings))
        mappings.append(roots.select("node", min_root.alias("leader")))
        edges = roots.select(
            min_root.alias("node"),
            F.explode(F.array_remove("roots", min_root)).alias("other"),
        )
    labels = (mappings.pop() if mappings else edges).toDF("node", "label")
    for mapping in reversed(mappings):
        labelled = mapping.join(labels.toDF("leader", "label"), "leader", "left")
        labels = labelled.select("node", F.coalesce("label", "leader").alias("label"))
    return materialize(labels)


def _relax_edges(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the best path's cost and hop count as ``way`` for each node within one edge of the ``frontier``."""
    cost = F.col("way.cost") + F.col("weight")
    hops = F.col("way.hops") + F.col("hop")
    distance = F.struct(cost.alias("cost"), hops.alias("hops"))
    candidates = edges.join(frontier.hint("shuffle_hash"), "node")
    return candidates.groupBy(F.col("other").alias("node")).agg(
        F.min(distance).alias("way")
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources``, with its minimum ``cost`` and the fewest ``hops`` at that cost.

    Edges are directed from ``node`` to ``other`` and have a positive integer ``weight``. They are partitioned once and
    never reshuffled. Each iteration relaxes a few hops, starting only from the nodes improved by the previous one.
    """
    edges = materialize(
        edges.groupBy("node", "other").agg(
            F.min("weight").alias("weight"), F.lit(1).alias("hop")
        )
    )
    # Zero-cost self-loops keep nodes reached by earlier hops in the frontier until the end of the iteration.
    self_loops = (
        edges.select("other").distinct().select("other", "other", F.lit(0), F.lit(0))
    )
    cached_edges = (
        edges.union(self_loops)
        .repartition(get_parallelism(edges.sparkSession), "node")
        .persist()
    )
    zero_distance = F.struct(
        F.lit(0).cast("long").alias("cost"), F.lit(0).alias("hops")
    ).alias("way")
    best = frontier = sources.select("node", zero_distance).distinct()
    try:
        while not frontier.isEmpty():
            for _ in range(_HOPS_PER_PASS):
                frontier = _relax_edges(frontier, cached_edges)
            candidates = best.withColumn("improved", F.lit(False)).union(
                frontier.withColumn("improved", F.lit(True))
            )
            chosen = materialize(
                candidates.groupBy("node").agg(
                    F.min(F.struct("way", "improved")).alias("chosen")
                )
            )
            best, frontier = (
                df.select("node", "chosen.way")
                for df in (chosen, chosen.filter("chosen.improved"))
            )
    finally:
        cached_edges.unpersist()
    return best.select("node", "way.*")
