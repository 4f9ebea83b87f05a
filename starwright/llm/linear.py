"""Logistic regression on hashed features, trained by FTRL-Proximal (McMahan et al., 2013).

Shards are trained in parallel, one example at a time. Every few passes their optimizer states are
averaged, weighting each coordinate by the shard's sum of squared gradients (Agarwal et al., 2014).
Only these fixed-size states are collected to the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.ragged import Ragged
from starwright.llm.tasks import Workspace, slice_by_bytes


class SparseRows(NamedTuple):
    """One sparse feature vector per text, stored as nonzero `indices` and their `values`."""

    indices: Ragged
    values: np.ndarray

    @classmethod
    def counting(cls, hashes: list[Ragged], bits: int) -> "SparseRows":
        """Count each text's hashes in 2 ** `bits` feature buckets."""
        num_rows = hashes[0].rows
        dtype = np.uint32 if (num_rows + 1) << bits < 2**32 else np.uint64
        keys = [
            part.owners.astype(dtype) << bits | (part.values >> 64 - bits).astype(dtype)
            for part in hashes
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        indices = (unique_keys & (1 << bits) - 1).astype(np.intp)
        return cls(
            Ragged.of_owners(indices, unique_keys >> bits, num_rows),
            counts.astype(np.float32),
        )

    def root_shares(self) -> "SparseRows":
        """Return the square roots of the relative frequencies, giving each row unit L2 norm."""
        totals = Ragged(self.values, self.indices.offsets).reduce(np.add)
        return self._replace(
            values=np.sqrt(self.values / np.repeat(totals, self.indices.sizes))
        )

    def with_dense(self, *columns: np.ndarray) -> "SparseRows":
        """Append a bias term and the dense `columns` as the last features of the model."""
        dense = np.stack([np.ones(self.indices.rows), *columns], axis=1)
        num_rows, num_dense = dense.shape
        ends = np.repeat(self.indices.offsets[1:], num_dense)
        indices = np.insert(
            self.indices.values, ends, np.tile(-1 - np.arange(num_dense), num_rows)
        )
        values = np.insert(self.values, ends, dense.ravel())
        return SparseRows(
            Ragged.of_sizes(indices, self.indices.sizes + num_dense), values
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self.indices.values, axis=0) * self.values[:, None]
        return Ragged(products, self.indices.offsets).reduce(np.add).astype(np.float64)


# Number of slots reserved after the hashed features for those added by `with_dense`.
DENSE_FEATURES = 32

Featurizer = Callable[[pa.Array, int], SparseRows]


@dataclass(frozen=True)
class LinearModel:
    """One or more binary classifiers over shared features, with one column of `weights` each."""

    featurize: Featurizer
    bits: int
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds for each text and classifier."""
        return self.featurize(texts, self.bits).dot(self.weights)


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters: `alpha` and `beta` set the learning rate, `l1` and `l2` regularization."""

    bits: int = 18
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    mixings: int = 2
    passes_per_mixing: int = 3
    examples_per_shard: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss.

        `z` and `n` are the FTRL accumulators (see `learn`). Weights are exactly 0 where |z| <= l1.
        """
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: SparseRows, targets: np.ndarray
    ) -> None:
        """Run one training pass over the examples, updating `state` in place.

        In the paper's notation, `state[0]` is the linear accumulator `z` and `state[1]` is the sum
        of squared gradients `n`.
        """
        values = Ragged(features.values[:, None], features.indices.offsets)
        for row, target in enumerate(targets):
            indices = features.indices.row(row)
            x = values.row(row)
            z, n = state.take(indices, axis=1)
            weights = self.weights(z, n)
            gradient = x * (sigmoid(x.T @ weights) - target)
            new_n = n + gradient**2
            z += gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            state[0, indices], state[1, indices] = z, new_n


def train_linear(
    examples: DataFrame, featurize: Featurizer, ftrl: FtrlConfig, outputs: int = 1
) -> LinearModel:
    """Train on `text` and `targets` (a list of probabilities). Empty input yields zero weights."""
    state = np.zeros((2, 2**ftrl.bits + DENSE_FEATURES, outputs), np.float32)
    with Workspace(examples.sparkSession, "examples") as workspace:
        # Duplicate examples add no information and would all hash to the same shard.
        deduplicated = workspace.materialize(
            examples.select("text", "targets").distinct()
        )
        if num_shards := math.ceil(deduplicated.count() / ftrl.examples_per_shard):
            example_hash = F.xxhash64("text", "targets")
            shard = F.pmod(example_hash, F.lit(num_shards)).cast("int")
            sharded = deduplicated.withColumns({"turn": example_hash, "shard": shard})
            sharded = sharded.repartitionById(num_shards, "shard")
            for _ in range(ftrl.mixings):
                state = _train_and_average(sharded, featurize, ftrl, state)
    return LinearModel(featurize, ftrl.bits, ftrl.weights(*state))


def _train_and_average(
    examples: DataFrame,
    featurize: Featurizer,
    ftrl: FtrlConfig,
    initial_state: np.ndarray,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        texts = shard["text"].combine_chunks()
        state = initial_state.copy()
        targets = Ragged.of_lists(shard["targets"].combine_chunks()).values.astype(
            np.float32
        )
        targets = targets.reshape(len(shard), -1)
        batches = [
            (featurize(texts[rows], ftrl.bits), targets[rows])
            for rows in slice_by_bytes(texts)
        ]
        for features, batch_targets in batches * ftrl.passes_per_mixing:
            ftrl.learn(state, features, batch_targets)
        return pa.table(
            {"shard": shard["shard"][:1], "state": [zstandard.compress(state, 1)]}
        )

    shard_states = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    weighted_sum = np.zeros_like(initial_state)
    total_weight = np.full_like(initial_state[1], 1e-30)
    for _, compressed in sorted(shard_states):
        state = np.frombuffer(zstandard.decompress(compressed), np.float32).reshape(
            initial_state.shape
        )
        weighted_sum += state * state[1]
        total_weight += state[1]
    return weighted_sum / total_weight


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def sample_texts(docs: DataFrame, eligible: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` rows of `eligible` and join each to its `text`.

    The limit bounds the broadcast size, and the broadcast join avoids shuffling the corpus.
    """
    candidates = eligible.dropna().distinct()
    sampled = candidates.orderBy(F.xxhash64("doc_id"), *candidates.columns).limit(limit)
    return docs.select("doc_id", "text").dropna().join(F.broadcast(sampled), "doc_id")
