"""Near-duplicate clustering with MinHash LSH and sequential verification as in BayesLSH-Lite.

Texts are first deduplicated by shingle set. Those that then share a signature band are candidate
pairs. A pair's signatures are compared one batch at a time, and the pair is pruned once the
posterior probability of reaching the similarity threshold is negligible (Satuluri and
Parthasarathy, 2012). The remaining pairs are verified on their full shingle sets.

Buckets are never expanded into all pairs. Members are first compared with the bucket's leader,
which resolves nearly all of them. The rest are split into tiles of bounded size, where only texts
that are not yet connected are compared and only the edges needed to connect them are emitted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.hashing import mix64
from starwright.llm.ragged import Ragged
from starwright.llm.shingles import (
    compute_minhashes,
    compute_intersection_sizes,
    build_shingle_sets,
)
from starwright.llm.tasks import Workspace, map_batches, map_slices
from starwright.operators.components import connected_components
from starwright.operators.joins import prepare_for_skew_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts at `percent` Jaccard similarity over `width`-word shingles.

    Banding and pruning are each allowed a false negative rate of half of `miss_probability`, which
    determines the number of bands and the pruning bounds. Exact verification removes all false
    positives.
    """

    percent: int = 80
    width: int = 5
    miss_probability: float = 1e-5
    band_size: int = 6
    batch_size: int = 32

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(f"cannot search with {self}")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_size
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_prob)
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    def checkpoints(self) -> list[tuple[int, int]]:
        """Return (hashes compared so far, minimum matches to avoid pruning) for each batch."""
        ends = [*range(self.batch_size, self.hashes, self.batch_size), self.hashes]
        # For a pair exactly at threshold t, P(posterior < p) is at most p / (1 - t).
        min_posterior = self.miss_probability / 2 / len(ends) * (1 - self.percent / 100)
        return [
            (end, int(np.searchsorted(self.posterior(end), min_posterior)))
            for end in ends
        ]

    def posterior(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each possible match count, under a uniform prior.

        The posterior is a beta distribution, whose upper tail is a sum of binomial terms.
        """
        threshold = self.percent / 100
        trials = num_compared + 1
        matches = np.arange(trials)
        log_binom = np.cumsum(
            np.log(np.append(1, (trials - matches[:-1]) / matches[1:]))
        )
        log_probs = matches * math.log(threshold) + (trials - matches) * math.log1p(
            -threshold
        )
        return np.cumsum(np.exp(log_binom + log_probs))

    def confirms(self, shingles: np.ndarray, candidates: Ragged) -> np.ndarray:
        overlap = compute_intersection_sizes(shingles, candidates)
        return 100 * overlap >= self.percent * (
            len(shingles) + candidates.sizes - overlap
        )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = 2**21,
) -> DataFrame:
    """Cluster near-duplicates, returning `n_shingles`, `component_id` and `kept` per `doc_id`.

    `component_id` is the smallest id in the connected component, and `kept` marks that document.
    A task compares two blocks of about `tile_bytes` at a time; this does not affect the result.

    Null or wordless texts match nothing, and the similarity threshold is inclusive. Rows with a
    null id are dropped. Rows with the same id count as one document, whose text is chosen
    deterministically. Empty input yields an empty result. A task needs memory of about fifty times
    the size of a text.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("tag"), "text"
    )
    texts = texts.filter("doc_id IS NOT NULL")
    with Workspace(spark, "near-duplicates-steps") as workspace:
        sketches = workspace.materialize(_compute_sketches(texts, config))
        distinct = sketches.filter("n_shingles > 0").groupBy("digest")
        first_doc = F.min(F.struct("doc_id", "tag", "signature")).alias("first")
        distinct = distinct.agg(first_doc, F.count("*").alias("copies"))
        distinct = workspace.materialize(distinct.select("digest", "copies", "first.*"))

        members = workspace.materialize(_assign_lsh_buckets(distinct, config))
        candidates = distinct.join(members, "doc_id", "left_semi")
        profiles = workspace.materialize(
            _build_candidate_profiles(candidates, texts, config)
        )
        followers = members.filter("doc_id != leader")
        edges = _find_leader_edges(followers, profiles, config)
        components = connected_components(edges, "a", "b", workspace)
        edges = _find_follower_edges(
            followers, components, profiles, config, tile_bytes, workspace
        )
        components = connected_components(edges.union(components), "a", "b", workspace)

        roots = distinct.join(components.toDF("doc_id", "component"), "doc_id", "left")
        roots = roots.select("digest", F.coalesce("component", "doc_id").alias("root"))
        component_id = F.coalesce("root", "doc_id")
        result = sketches.join(roots, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        return Workspace(spark, "near-duplicates").materialize(result)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each id's shingle count, 128-bit `digest` and `signature` (16 bits per MinHash)."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = build_shingle_sets(batch["text"], config.width)
        hash_pairs = np.stack([shingles.values, mix64(shingles.values)], axis=1)
        digests = Ragged(hash_pairs, shingles.offsets).reduce(np.add)
        signatures = mix64(
            compute_minhashes(shingles, config.hashes).astype(np.uint64)
        ).astype(np.uint16)
        columns = [
            batch["tag"],
            shingles.sizes,
            _rows_as_binary(digests),
            _rows_as_binary(signatures),
        ]
        return pa.record_batch([batch["doc_id"], *columns], ["doc_id", *sketch_columns])

    sketch_columns = ["tag", "n_shingles", "digest", "signature"]
    schema = "doc_id long, tag int, n_shingles long, digest binary, signature binary"
    by_id = map_slices(texts, sketch_batch, schema).groupBy("doc_id")
    return by_id.agg(F.min(F.struct(sketch_columns)).alias("one")).select(
        "doc_id", "one.*"
    )


def _assign_lsh_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return members of non-singleton buckets with their `leader`, the most duplicated text."""
    band_bytes = 2 * config.band_size
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "band", "doc_id", "copies")
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = members.join(
        prepare_for_skew_join(shared_buckets).hint("shuffle_hash"), "bucket"
    )
    leader = F.min(F.struct(-F.col("copies"), "doc_id"))["doc_id"].alias("leader")
    return members.join(
        prepare_for_skew_join(members.groupBy("bucket").agg(leader)), "bucket"
    ).drop("copies")


def _build_candidate_profiles(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `signature` and the full set of `shingles` for each candidate."""

    def with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = build_shingle_sets(batch["text"], config.width).to_binary()
        return batch.drop_columns("text").append_column("shingles", shingles)

    candidate_texts = texts.join(candidates.hint("shuffle_hash"), ["doc_id", "tag"])
    candidate_texts = candidate_texts.dropDuplicates(["doc_id", "tag"]).select(
        "doc_id", "signature", "text"
    )
    return map_slices(
        candidate_texts, with_shingles, "doc_id long, signature binary, shingles binary"
    )


def _find_leader_edges(
    followers: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    checkpoints = config.checkpoints()

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            left, left_shingles = _unpack_profiles(
                pairs["signature"], pairs["shingles"]
            )
            right, right_shingles = _unpack_profiles(
                pairs["leader_signature"], pairs["leader_shingles"]
            )
            is_match = np.zeros(len(pairs), bool)
            for idx in prune_candidate_pairs(left, right, checkpoints)[:, None]:
                is_match[idx] = config.confirms(
                    left_shingles.row(idx[0]), right_shingles.take(idx)
                )
            yield pairs.select(["doc_id", "leader"]).filter(is_match).rename_columns(
                ["a", "b"]
            )

    leaders = profiles.toDF("leader", "leader_signature", "leader_shingles")
    pairs = followers.select("doc_id", "leader").distinct().join(profiles, "doc_id")
    return map_batches(pairs.join(leaders, "leader"), verify_pairs, "a long, b long")


def _find_follower_edges(
    followers: DataFrame,
    components: DataFrame,
    profiles: DataFrame,
    config: SimilarityConfig,
    tile_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Find edges between followers that share a bucket but are still in different components.

    The leader's component is the bucket's core. Core blocks have negative ids and are never
    compared with each other, so a huge component with a few non-core members takes linear time.
    """
    profile_bytes = (F.length("signature") + F.length("shingles")).alias("bytes")
    members = (
        followers.join(components.toDF("leader", "core"), "leader", "left")
        .join(components.toDF("doc_id", "group"), "doc_id", "left")
        .join(profiles.select("doc_id", profile_bytes), "doc_id")
        .withColumn("group", F.coalesce("group", "doc_id"))
        .withColumn("in_core", F.col("group") == F.coalesce("core", "leader"))
    )
    members = workspace.materialize(members.drop("leader", "core"))

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / tile_bytes
        )

    in_core, block = F.col("in_core"), F.col("block")
    bucket_stats = members.groupBy("bucket").agg(
        count_blocks(in_core).alias("cores"),
        count_blocks(~in_core).alias("strays"),
        (F.min("group") < F.max("group")).alias("divided"),
    )
    id_hash = F.xxhash64("doc_id")
    block_id = F.when(in_core, -1 - F.pmod(id_hash, "cores")).otherwise(
        F.pmod(id_hash, "strays")
    )
    paired_blocks = F.sequence(
        F.when(in_core, 0).otherwise(-F.col("cores")), F.col("strays") - 1
    )
    tiles = (
        members.join(prepare_for_skew_join(bucket_stats.filter("divided")), "bucket")
        .join(profiles, "doc_id")
        .withColumns({"block": block_id, "other": F.explode(paired_blocks)})
        .withColumns(
            {"low": F.least(block, "other"), "high": F.greatest(block, "other")}
        )
    )
    tile_key = ["bucket", "band", "low", "high"]
    tiles = tiles.select(
        *tile_key, "block", "doc_id", "group", "signature", "shingles"
    ).groupBy(*tile_key)
    checkpoints = config.checkpoints()
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, config, checkpoints), "a long, b long"
    )


def _find_tile_edges(
    tile: pa.Table, config: SimilarityConfig, checkpoints: list[tuple[int, int]]
) -> pa.Table:
    tile = tile.sort_by([("block", "descending")]).combine_chunks().to_batches()[0]
    signatures, shingles = _unpack_profiles(tile["signature"], tile["shingles"])
    components = tile["group"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    sizes = shingles.sizes
    prior_bands = signatures[:, : tile["band"][0].as_py() * config.band_size]
    first_block_size = np.count_nonzero(blocks == blocks[0])

    edges = []
    for i in range(first_block_size):
        others = np.arange(
            i + 1 if first_block_size == len(tile) else first_block_size, len(tile)
        )
        smaller = sizes[others].clip(max=sizes[i])
        larger = sizes[others].clip(min=sizes[i])
        others = others[
            (components[others] != components[i])
            & (100 * smaller >= config.percent * larger)
        ]
        if not len(others):
            continue
        # A pair that shares several buckets is compared only in the first matching band.
        matches = (prior_bands[others] == prior_bands[i]).reshape(
            len(others), -1, config.band_size
        )
        others = others[~matches.all(axis=2).any(axis=1)]
        repeated_signature = np.broadcast_to(
            signatures[i], (len(others), config.hashes)
        )
        others = others[
            prune_candidate_pairs(repeated_signature, signatures[others], checkpoints)
        ]
        neighbors = np.unique(
            components[others[config.confirms(shingles.row(i), shingles.take(others))]]
        )
        edges += [(components[i], neighbor) for neighbor in neighbors]
        components[np.isin(components, neighbors)] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def prune_candidate_pairs(
    left: np.ndarray, right: np.ndarray, checkpoints: list[tuple[int, int]]
) -> np.ndarray:
    """Return the indices of the signature pairs that have enough matches at every checkpoint."""
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    start = 0
    for end, min_matches in checkpoints:
        matches += np.count_nonzero(
            left[active, start:end] == right[active, start:end], axis=1
        )
        active = active[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = end
    return active


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return Ragged.of_sizes(matrix.ravel(), np.full(*matrix.shape)).to_binary()


def _unpack_profiles(
    signatures: pa.Array, shingles: pa.Array
) -> tuple[np.ndarray, Ragged]:
    matrix = (
        Ragged.of_bytes(signatures).values.view(np.uint16).reshape(len(signatures), -1)
    )
    data, offsets = Ragged.of_bytes(shingles)
    return matrix, Ragged(data.view(np.uint64), offsets // 8)
