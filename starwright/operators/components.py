"""Connected components of a graph of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), until every component is a star around its smallest
node. Neither step adds edges or collects a node's neighbours. After each iteration, every task also
contracts the edges in its partition, which avoids most of the iterations long chains would need.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import prepare_for_skew_join
from starwright.runtime.scratch import Scratch

# Approximate limit on the number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, parent_scratch: Scratch | None = None
) -> DataFrame:
    """Map connected nodes to the smallest node of their component, as (`node`, `component`).

    The smallest nodes themselves and nodes with only self-loops are omitted. The result is backed
    by a scratch directory, nested under `parent_scratch` if one is given.
    """
    edges = _canonicalize_edges(df, src_col, dst_col)
    previous_scratch = None
    while True:
        scratch = Scratch(df.sparkSession, "components", parent_scratch)
        edges = scratch.materialize(edges.mapInArrow(_contract_in_chunks, edges.schema))
        if previous_scratch:
            previous_scratch.remove()
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))
        previous_scratch = scratch


def _canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    without_self_loops = df.filter(F.col(src_col) != F.col(dst_col))
    high = F.greatest(src_col, dst_col)
    low = F.least(src_col, dst_col)
    return without_self_loops.select(high.alias("high"), low.alias("low")).distinct()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        prepare_for_skew_join(_find_min_neighbours(edges, "low")), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        prepare_for_skew_join(_find_min_neighbours(edges, "high")), "high"
    )
    member = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonicalize_edges(
        joined.select(member.alias("member"), "lowest"), "member", "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), F.count("*").alias("edges")
    )
    return nodes.filter("is_leaf = 1 AND edges > 1").isEmpty()


def _contract_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_CHUNK:
            yield _contract_to_stars(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(pa.Table.from_batches(chunk))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Contract a chunk of edges into stars, preserving connectivity."""
    nodes = pc.unique(
        pa.chunked_array(edges["high"].chunks + edges["low"].chunks)
    ).sort()
    high, low = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    root = np.arange(len(nodes))
    while (root[high] != root[low]).any():
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
    )
