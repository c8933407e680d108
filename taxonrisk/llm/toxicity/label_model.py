"""A generative label model of voter behaviour on toxic and non-toxic texts.

Voters are not conditionally independent given the latent label: lexicons overlap, and "twice"
implies "once". Each voter may therefore depend on a parent in the tree that maximises conditional
mutual information (Chow and Liu, 1968). The tree and vote rates are fitted jointly by
expectation-maximisation.

Known labels are used only within this model. They fix the class of their texts during fitting and
reveal extra dependencies that are confounded with the class in unlabelled data (Sahami, 1996).
Fitting needs only the count of each vote pattern, so it scales to a corpus of any size.
"""

from dataclasses import dataclass

import numpy as np

MAX_PARENTS = 3

# Pseudocounts of (abstain, vote) for non-toxic and toxic texts. They identify which latent class
# is the toxic one and smooth the rates of voters that rarely vote.
_PRIOR_COUNTS = np.array([[3.99, 0.01], [0.7, 0.3]])

# Log-likelihood gain required to add a voter's first parent, and each additional parent.
_FIRST_GAIN, _FURTHER_GAIN = 1, 4


@dataclass(frozen=True)
class LabelModel:
    """A Bayesian network over the latent label and the voters.

    ``rates[v, y, p]`` is the probability that voter ``v`` votes, given label ``y`` and parent votes
    ``p``. Bit i of ``p`` is the vote of ``parents[v, i]``. A parent of -1 marks an empty slot,
    which is treated as always abstaining.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior toxicity probability for each row of ``votes``."""
        rates = self.rates[
            np.arange(len(self.parents)), :, _encode_parent_votes(votes, self.parents)
        ]
        nontoxic_loglik, toxic_loglik = (
            np.log(np.where(votes[..., None], rates, 1 - rates)).sum(axis=1).T
        )
        log_odds = (
            toxic_loglik
            - nontoxic_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def accuracies(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Estimate the fraction of each voter's votes that are correct; NaN if it never voted."""
        vote_counts = counts @ votes
        return (
            (counts * self.posterior(votes))
            @ votes
            / np.where(vote_counts > 0, vote_counts, np.nan)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, iterations: int = 100
) -> LabelModel:
    """Fit the model to the patterns in ``votes``, weighted by ``counts``. Missing labels are NaN."""
    is_unlabelled = np.isnan(labels)
    labelled_counts = (counts * np.stack([labels == 0, labels == 1]))[:, ~is_unlabelled]
    posterior = np.where(is_unlabelled, 1 - 0.5 ** votes.sum(axis=1), labels)
    for _ in range(iterations):
        class_counts = counts * np.stack([1 - posterior, posterior])
        parents = _add_extra_parents(
            *_build_dependency_tree(votes, class_counts),
            votes[~is_unlabelled],
            labelled_counts
        )
        toxic_share = (class_counts[1].sum() + 0.1) / (class_counts.sum() + 1)
        model = LabelModel(
            toxic_share, parents, _estimate_vote_rates(votes, parents, class_counts)
        )
        prev_posterior = posterior
        posterior = np.where(is_unlabelled, model.posterior(votes), labels)
        if np.allclose(prev_posterior, posterior, atol=1e-5):
            break
    return model


def _encode_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)) @ (1 << np.arange(MAX_PARENTS))


def _estimate_vote_rates(
    votes: np.ndarray, parents: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    votes_one_hot = np.eye(2)[votes.astype(int)]
    parents_one_hot = np.eye(1 << MAX_PARENTS)[_encode_parent_votes(votes, parents)]
    smoothed_counts = (
        np.einsum("yn,nvp,nvo->vypo", class_counts, parents_one_hot, votes_one_hot)
        + _PRIOR_COUNTS[:, None]
    )
    return smoothed_counts[..., 1] / smoothed_counts.sum(axis=-1)


def _conditional_mutual_information(
    votes: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return each voter pair's mutual information given the class, scaled by the total count."""
    votes_one_hot = np.eye(2)[votes.astype(int)]
    joint = np.stack(
        [
            np.tensordot(votes_one_hot * counts[:, None, None], votes_one_hot, (0, 0))
            for counts in class_counts
        ]
    )
    joint += 1e-9
    marginal_product = joint.sum(2, keepdims=True) * joint.sum(4, keepdims=True)
    return (
        joint * np.log(joint * joint.sum((2, 4), keepdims=True) / marginal_product)
    ).sum((0, 2, 4))


def _build_dependency_tree(
    votes: np.ndarray, class_counts: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Build the Chow-Liu tree with Prim's algorithm; return the visit order and first parents."""
    mutual_info = _conditional_mutual_information(votes, class_counts)
    order = [np.argmax(class_counts[1] @ votes)]
    parents = np.full((votes.shape[1], MAX_PARENTS), -1)
    while len(order) < len(parents):
        in_tree = np.isin(np.arange(len(parents)), order)
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(np.argmax(edge_weights), edge_weights.shape)
        parents[child, 0] = parent if edge_weights[parent, child] > _FIRST_GAIN else -1
        order.append(child)
    return order, parents


def _add_extra_parents(
    order: list[int], parents: np.ndarray, votes: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Greedily add parents to each voter from those that precede it in ``order``.

    Candidates are ranked by mutual information given the label and the voter's existing parents.
    """
    for position, child in enumerate(order):
        for slot in range(1, MAX_PARENTS):
            if parents[child, slot - 1] < 0:
                break
            parent_state_masks = (
                _encode_parent_votes(votes, parents[child])
                == np.arange(1 << slot)[:, None]
            )
            gains = _conditional_mutual_information(
                votes, np.concatenate(class_counts[:, None] * parent_state_masks)
            )[child, order[:position]]
            if gains.max() > _FURTHER_GAIN:
                parents[child, slot] = order[gains.argmax()]
    return parents
