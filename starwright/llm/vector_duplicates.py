"""Near-duplicate vector detection using an exact range join in a metric space.

On the unit sphere, a cosine threshold is equivalent to a distance threshold. Each vector is
assigned to the cell of its nearest pivot (its home cell) and replicated to the cells that the
triangle inequality cannot rule out. Cells are joined independently, in tiles of bounded size, and
emit counts and a spanning forest instead of pairs. Pruning depends on the data: clustered vectors
are rarely replicated, while for uniform high-dimensional ones no exact method avoids most pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.ragged import Ragged
from starwright.llm.tasks import Workspace, map_batches
from starwright.operators.components import connected_components
from starwright.operators.joins import prepare_for_skew_join

# Widens the bounds so that rounding errors cannot exclude a vector from a cell.
_ROUNDING_TOLERANCE = 1e-6
_CANDIDATES_PER_PIVOT = 4
_ROWS_PER_MATMUL = 256


@dataclass(frozen=True)
class Pivots:
    """Unit vectors of equal dimension that partition the sphere into Voronoi cells."""

    points: np.ndarray

    @classmethod
    def far_apart(cls, candidates: np.ndarray, num_pivots: int) -> "Pivots":
        """Select pivots by farthest-first traversal."""
        selected = [0]
        max_similarity = candidates @ candidates[0]
        while (
            len(selected) < num_pivots
            and max_similarity.min() < 1 - _ROUNDING_TOLERANCE
        ):
            selected.append(int(max_similarity.argmin()))
            max_similarity = np.maximum(
                max_similarity, candidates @ candidates[selected[-1]]
            )
        return cls(candidates[selected])

    def cells(
        self, unit_vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign vectors to cells, returning row indices, cell indices and home-cell flags.

        If x in the cell of pivot p has a neighbour in the cell of q, the triangle inequality gives
        d(x, q) <= d(x, p) + 2 * radius, and x lies within the radius of the bisecting hyperplane.
        Each pair of cells needs replication in one direction only, chosen by parity to spread load.
        """
        distances = _pairwise_distances(unit_vectors, self.points)
        home = distances.argmin(axis=1)[:, None]
        home_dist = np.take_along_axis(distances, home, axis=1)
        pivot_dists = _pairwise_distances(self.points[home[:, 0]], self.points)
        in_range = distances - home_dist <= 2 * radius + _ROUNDING_TOLERANCE
        in_range &= (
            distances**2 - home_dist**2
            <= 2 * radius * pivot_dists + _ROUNDING_TOLERANCE
        )
        cell_ids = np.arange(len(self.points))
        needs_replica = in_range & (((home + cell_ids) % 2 == 0) == (home < cell_ids))
        rows, cells = np.nonzero(needs_replica | (cell_ids == home))
        return rows, cells, cells == home[rows, 0]


def find_vector_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_rows: int = 2048,
    max_pivots: int = 1024,
) -> DataFrame:
    """Return `n_links`, `component_id` (the smallest connected id) and `kept` for each `vec_id`.

    Two `embedding`s are linked if their double-precision cosine similarity is at least
    `min_cosine`. Pivots come from a sample of at most four times `max_pivots` vectors. Neither the
    pivots nor `block_rows` (the target cell size and half a tile's side) affect the result.

    Vectors that are null, empty or zero, or contain a null, infinity or NaN, have no links.
    Vectors of different dimensions are never linked; identical vectors are. Rows with a null id are
    dropped, and duplicate ids keep their greatest vector. Empty input returns an empty result.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    keyed = vectors.select(F.col("vec_id").cast("long"), vector).filter(
        "vec_id IS NOT NULL"
    )
    with Workspace(spark, "vector-duplicates-steps") as scratch:
        records = keyed.groupBy("vec_id").agg(F.max(valid_vector).alias("embedding"))
        records = scratch.materialize(
            records.withColumn("digest", F.md5(vector.cast("string")))
        )
        points = records.filter(vector.isNotNull()).groupBy("digest")
        points = points.agg(F.min("vec_id"), F.count("*"), F.first(vector))
        points = scratch.materialize(
            points.toDF("digest", "point", "copies", "embedding")
        )

        pivots = _choose_pivots(
            points, min(math.ceil(points.count() / block_rows), max_pivots)
        )
        tiles = _build_tiles(
            points, pivots, math.sqrt(max(2 - 2 * min_cosine, 0)), block_rows
        )
        matches = tiles.groupBy(
            "size", "cell", "host_block", "guest_block"
        ).applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "point long, links long, partner long",
        )
        matches = scratch.materialize(matches)
        components = connected_components(matches, "point", "partner", scratch).toDF(
            "point", "component"
        )
        degrees = matches.groupBy("point").agg(F.sum("links").alias("links"))

        enriched = points.join(degrees, "point", "left").join(
            components, "point", "left"
        )
        link_count = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        component = F.coalesce("component", "point", "vec_id")
        result = records.join(enriched, "digest", "left").select(
            "vec_id",
            link_count.alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
        return Workspace(spark, "vector-duplicates").materialize(result)


def _choose_pivots(points: DataFrame, num_pivots: int) -> dict[int, Pivots]:
    """Choose pivots for each vector dimension, in proportion to its share of the sample."""
    sample = (
        points.orderBy("digest")
        .limit(num_pivots * _CANDIDATES_PER_PIVOT)
        .select("embedding")
    )
    return {
        dim: Pivots.far_apart(
            _l2_normalize(matrix), math.ceil(len(matrix) / _CANDIDATES_PER_PIVOT)
        )
        for dim, _, matrix in _group_by_dimension(
            sample.toArrow()["embedding"].combine_chunks()
        )
    }


def _build_tiles(
    points: DataFrame, pivots: dict[int, Pivots], radius: float, block_rows: int
) -> DataFrame:
    """Tile each cell, pairing its home vectors (hosts) with all vectors assigned to it (guests)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_MATMUL):
                chunk = batch.slice(start, _ROWS_PER_MATMUL)
                for dim, indices, matrix in _group_by_dimension(chunk["embedding"]):
                    dim_pivots = pivots.get(dim) or Pivots(np.eye(1, dim))
                    rows, cells, is_home = dim_pivots.cells(
                        _l2_normalize(matrix), radius
                    )
                    cell_lists = Ragged.of_owners(cells, rows, len(indices)).to_lists()
                    assigned = chunk.take(indices).append_column(
                        "home", pa.array(cells[is_home])
                    )
                    yield assigned.append_column("cells", cell_lists)

    points = points.select(
        "point", "copies", "embedding", F.size("embedding").alias("size")
    )
    schema = f"{points.schema.toDDL()}, home long, cells array<long>"
    assignments = map_batches(points, assign_cells, schema).withColumn(
        "cell", F.explode("cells")
    )
    is_home_cell = F.col("cell") == F.col("home")
    block_counts = assignments.groupBy("size", "cell").agg(
        F.ceil(F.count_if(is_home_cell) / (2 * block_rows)).alias("hosts"),
        F.ceil(F.count("*") / (2 * block_rows)).alias("guests"),
    )

    def assign_blocks(side: str, is_own_side: Column) -> Column:
        block = F.array(F.pmod(F.xxhash64("point"), side))
        return F.explode(
            F.when(is_own_side, block).otherwise(F.sequence(F.lit(0), F.col(side) - 1))
        )

    roles = F.when(F.col("at_home"), F.lit([True, False])).otherwise(F.lit([False]))
    return (
        assignments.withColumn("at_home", is_home_cell)
        .drop("home", "cells")
        .join(prepare_for_skew_join(block_counts.filter("hosts > 0")), ["size", "cell"])
        .withColumn("is_host", F.explode(roles))
        .withColumn("host_block", assign_blocks("hosts", F.col("is_host")))
        .withColumn("guest_block", assign_blocks("guests", ~F.col("is_host")))
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the link count and component root (`partner`) of each linked vector in the tile."""
    ids, copies, is_home, is_host = (
        tile[name].to_numpy() for name in ("point", "copies", "at_home", "is_host")
    )
    matrix = next(_group_by_dimension(tile["embedding"].combine_chunks()))[2]
    norms = np.linalg.norm(matrix, axis=1)
    hosts = np.flatnonzero(is_host)
    guests = np.flatnonzero(~is_host)
    normalized_hosts = (matrix[hosts] / norms[hosts, None]).T

    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(guests), _ROWS_PER_MATMUL):
        chunk = guests[start : start + _ROWS_PER_MATMUL]
        matches = (matrix[chunk] @ normalized_hosts) >= min_cosine * norms[chunk, None]
        has_match = matches.any(axis=1)
        chunk = chunk[has_match]
        # Home vectors appear as both host and guest, so count each such pair only once.
        matches = matches[has_match] & (
            ~is_home[chunk, None] | (ids[chunk, None] < ids[hosts])
        )
        degrees[chunk] += matches @ copies[hosts]
        degrees[hosts] += copies[chunk] @ matches
        for guest, host_mask in zip(chunk, matches):
            if len(matched_roots := np.unique(roots[hosts[host_mask]])):
                roots[np.isin(roots, matched_roots[1:])] = roots[guest] = matched_roots[
                    0
                ]
    return pa.table({"point": ids, "links": degrees, "partner": ids[roots]}).filter(
        degrees > 0
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, vectors), scaling by powers of two to avoid overflow."""
    vectors = Ragged.of_lists(embeddings)
    for dim in np.unique(vectors.sizes).tolist():
        rows = np.flatnonzero(vectors.sizes == dim)
        matrix = vectors.take(rows).values.astype(np.float64).reshape(-1, dim)
        yield dim, rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_vectors.T, 0))
