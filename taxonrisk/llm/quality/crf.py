"""A linear-chain conditional random field with two tags: content (0) and boilerplate (1)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class LineCrf:
    """Scores a tag sequence as the weighted features of boilerplate lines minus a cost per switch."""

    weights: Mapping[str, float]
    switch_cost: float

    def matrix(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        """Build the feature matrix, with one column per model weight, in the same order."""
        return np.column_stack([features[name] for name in self.weights]).astype(float)

    def emissions(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return each line's emission score for boilerplate relative to content."""
        return self.matrix(features) @ np.array(list(self.weights.values()))

    def decode(self, emissions: Sequence[float]) -> list[bool]:
        """Return the Viterbi tag sequence for one document. A final tie resolves to content."""
        content = boilerplate = 0.0
        backpointers = []
        for emission in emissions:
            to_content = boilerplate - self.switch_cost
            to_boilerplate = content - self.switch_cost
            backpointers.append((to_content > content, boilerplate >= to_boilerplate))
            content = max(content, to_content)
            boilerplate = max(boilerplate, to_boilerplate) + emission
        tags, tag = [], boilerplate > content
        for backpointer in reversed(backpointers):
            tags.append(tag)
            tag = backpointer[tag]
        return tags[::-1]

    def refit(self, lines: "TaggedLines", reg_param: float = 1.0) -> "LineCrf":
        """Fit the maximum a posteriori model under a Gaussian prior centred on this one.

        Optimizes with BFGS. Weights with no evidence in ``lines`` keep their prior values.
        """
        prior = np.array([*self.weights.values(), self.switch_cost])

        def log_posterior(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            (likelihood, gradient), delta = (
                log_likelihood(parameters, lines),
                parameters - prior,
            )
            return (
                likelihood - reg_param * delta @ delta / 2,
                gradient - reg_param * delta,
            )

        best_params = prior
        hessian = reg_param * np.eye(len(prior))
        value, gradient = log_posterior(best_params)
        step = gradient / max(np.abs(gradient).max(), reg_param)
        for _ in range(300):
            if np.abs(step).max() < 1e-4:
                break
            next_value, next_gradient = log_posterior(best_params + step)
            if next_value <= value:
                step = step / 4
                continue
            gradient_diff = gradient - next_gradient
            hessian_step = hessian @ step
            hessian += np.outer(gradient_diff, gradient_diff) / (gradient_diff @ step)
            hessian -= np.outer(hessian_step, hessian_step) / (hessian_step @ step)
            best_params, value, gradient = best_params + step, next_value, next_gradient
            step = np.linalg.solve(hessian, gradient)
        return LineCrf(
            dict(zip(self.weights, best_params[:-1].tolist())), float(best_params[-1])
        )


class TaggedLines(NamedTuple):
    """Concatenated lines of whole documents: ``features`` as in :meth:`LineCrf.matrix`,
    ``tags``, and ``places``, the zero-based position of each line within its document.
    """

    features: np.ndarray
    tags: np.ndarray
    places: np.ndarray


def log_likelihood(
    parameters: np.ndarray, lines: TaggedLines
) -> tuple[float, np.ndarray]:
    """Compute the conditional log-likelihood and its gradient with the forward-backward algorithm.

    Vectorized across documents: each step processes one line position in all documents that have it.
    """
    (features, tags, positions), switch_cost = lines, parameters[-1]
    emissions = features @ parameters[:-1]
    scores = np.column_stack([np.zeros_like(emissions), emissions])
    forward = scores.copy()
    backward = np.zeros_like(scores)
    indices_by_position = np.split(
        np.argsort(positions), np.cumsum(np.bincount(positions))
    )[1:]
    for forward_idx, backward_idx in zip(
        indices_by_position, reversed(indices_by_position)
    ):
        prev_scores = forward[forward_idx - 1]
        next_scores = backward[backward_idx] + scores[backward_idx]
        forward[forward_idx] += np.logaddexp(
            prev_scores, prev_scores[:, ::-1] - switch_cost
        )
        backward[backward_idx - 1] = np.logaddexp(
            next_scores, next_scores[:, ::-1] - switch_cost
        )
    log_partition = np.logaddexp(*(forward + backward).T)[:, None]

    boilerplate_prob = np.exp(forward + backward - log_partition)[:, 1]
    transition_idx = np.flatnonzero(positions)
    suffix_scores = (backward + scores - log_partition)[transition_idx, ::-1]
    expected_switches = np.exp(
        forward[transition_idx - 1] + suffix_scores - switch_cost
    ).sum()
    switches = np.count_nonzero(tags[transition_idx] != tags[transition_idx - 1])
    value = (
        emissions @ tags - switch_cost * switches - log_partition[positions == 0].sum()
    )
    return value, np.append(
        (tags - boilerplate_prob) @ features, expected_switches - switches
    )
