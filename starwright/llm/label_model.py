"""A generative model that turns the votes of noisy labeling functions into label probabilities.

Each labeling function (LF) either fires or abstains. Its firing rate depends on the latent label
and on one other LF, its parent. The parents form a tree of the strongest dependencies conditional
on the label (Chow and Liu, 1968), which avoids double-counting correlated LFs. The rates and the
tree are estimated by expectation maximisation (EM) from the counts of each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from starwright.llm.linear import sigmoid

_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """`prior` is the probability of label 1, and `joint[label, i, j, vote of i, vote of j]` is the
    joint probability of two LFs' votes given the label. The root of the tree is its own parent.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        iterations: int = 50,
    ) -> "LabelModel":
        """Fit the model to binary vote patterns, their `counts`, and `labels` (NaN if unlabeled).

        Labels are optional. Unlabeled rows are downweighted so they never outweigh the labeled
        ones, which preserves the meaning of the latent label at any corpus size. Fitting the tree
        too early can explain away the label, and fitting it too late can mistake correlated LFs for
        the label, so both schedules are run and the model with the higher likelihood is returned.
        """
        is_labeled = ~np.isnan(labels)
        if is_labeled.any():
            labeled_ratio = counts[is_labeled].sum() / max(counts[~is_labeled].sum(), 1)
            counts = np.where(is_labeled, counts, counts * min(labeled_ratio, 1))
        log_label_mask = np.where(np.stack([labels != 1, labels != 0]), 0, -np.inf)

        def run_em(warmup_steps: int) -> tuple[float, LabelModel]:
            p_negative = 0.5 ** votes.sum(axis=1)
            posteriors = np.where(
                is_labeled, np.exp(log_label_mask), [p_negative, 1 - p_negative]
            )
            for step in range(warmup_steps + iterations):
                model = cls._estimate(votes, counts * posteriors, step >= warmup_steps)
                log_joint = model._log_probabilities(votes) + log_label_mask
                log_evidence = np.logaddexp(*log_joint)
                posteriors = np.exp(log_joint - log_evidence)
            return counts @ log_evidence, model

        return max(run_em(0), run_em(iterations), key=lambda result: result[0])[1]

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, weights: np.ndarray, fit_tree: bool
    ) -> "LabelModel":
        num_lfs = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
        pair_counts = (one_hot.T * weights[:, None, :]) @ one_hot + _SMOOTHING
        joint = pair_counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
        joint[:, range(num_lfs), range(num_lfs)] *= np.eye(2)
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        prior = (weights[1].sum() + _SMOOTHING) / (weights.sum() + 1)
        parents = _build_chow_liu_tree(joint, prior) if fit_tree else np.arange(num_lfs)
        return cls(prior, joint, parents)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_p_negative, log_p_positive = self._log_probabilities(votes)
        return sigmoid(log_p_positive - log_p_negative)

    def _log_probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes with label 0 and with label 1."""
        log_joint = np.log([[1 - self.prior], [self.prior]])
        for lf_index, parent in enumerate(self.parents):
            table = self.joint[:, lf_index, parent]
            if parent != lf_index:
                table = table / table.sum(axis=1, keepdims=True)
            log_joint = log_joint + np.log(
                table[:, votes[:, lf_index], votes[:, parent]]
            )
        return log_joint

    @property
    def firing_rates(self) -> np.ndarray:
        """The firing rate of each LF given label 0 (first row) and label 1 (second row)."""
        return np.diagonal(self.joint[..., 1, 1], axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that it is correct when it fires."""
        false_positives, true_positives = self.firing_rates * [
            [1 - self.prior],
            [self.prior],
        ]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditional on the label."""
        rates = self.firing_rates
        class_covariances = (
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot([1 - self.prior, self.prior], class_covariances, 1)
        stddev = np.sqrt(np.diagonal(covariance))
        return covariance / np.outer(stddev, stddev)


def _build_chow_liu_tree(joint: np.ndarray, prior: float) -> np.ndarray:
    """Return each LF's parent in the spanning tree with maximum conditional mutual information."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mi_per_label = (joint * np.log(np.maximum(joint, 1e-300) / marginal_product)).sum(
        axis=(3, 4)
    )
    mutual_info = np.tensordot([1 - prior, prior], mi_per_label, 1)
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
