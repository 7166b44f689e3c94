"""A linear-chain conditional random field (CRF) for sequence tagging, where tag 0 is "outside".

A path's score is the sum of its emissions and ``transitions[previous, next]``. Every sequence is
implicitly preceded and followed by the outside tag.
"""

from __future__ import annotations

import numpy as np

OUTSIDE_TAG = 0


def compute_nll_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of ``tags`` and its gradients using forward-backward.

    ``emissions`` has shape (step, tag, sequence) and ``tags`` has shape (step, sequence).
    """
    n_steps, n_tags, _ = emissions.shape
    max_emission = emissions.max(axis=1, keepdims=True)
    weights = np.exp((emissions - max_emission).astype(np.float64))
    exp_transitions = np.exp(transitions, dtype=float)
    forward = np.empty_like(weights)
    backward = np.empty_like(weights)
    scale = np.empty_like(max_emission, dtype=float)
    incoming = exp_transitions[OUTSIDE_TAG][:, None]
    for step in range(n_steps):
        unnormalized = incoming * weights[step]
        scale[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / scale[step]
        incoming = exp_transitions.T @ forward[step]
    weights /= scale
    backward[-1] = exp_transitions[:, [OUTSIDE_TAG]] / incoming[OUTSIDE_TAG]
    for step in range(n_steps - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (weights[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(n_tags)[:, None]).astype(float)
    marginals = forward * backward
    expected = exp_transitions * _sum_pairwise_products(
        forward[:-1], (weights * backward)[1:]
    )
    observed = _sum_pairwise_products(one_hot[:-1], one_hot[1:])
    for counts, tag_probs in ((expected, marginals), (observed, one_hot)):
        counts[OUTSIDE_TAG] += tag_probs[0].sum(axis=1)
        counts[:, OUTSIDE_TAG] += tag_probs[-1].sum(axis=1)
    log_partition = (
        np.log(scale).sum()
        + np.log(incoming[OUTSIDE_TAG]).sum()
        + max_emission.sum(dtype=float)
    )
    loss = log_partition - (one_hot * emissions).sum() - (observed * transitions).sum()
    return loss, (marginals - one_hot).astype(emissions.dtype), expected - observed


def max_transition_gains(transitions: np.ndarray) -> np.ndarray:
    """Return each tag's maximum gain over the outside tag from transitions into and out of it."""
    incoming_gain = (transitions - transitions[:, [OUTSIDE_TAG]]).max(axis=0)
    return incoming_gain + (transitions - transitions[OUTSIDE_TAG]).max(axis=1)


def compute_hinge_gradients(
    emissions: np.ndarray, tags: np.ndarray, margins: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute a hinge loss and its gradient over the positions labelled as outside.

    At those positions, the outside emission should exceed each other tag's by ``margins``.
    """
    violations = emissions + margins[:, None] - emissions[:, [OUTSIDE_TAG]]
    gradients = ((violations > 0) & (tags == OUTSIDE_TAG)[:, None]).astype(
        emissions.dtype
    )
    gradients[:, OUTSIDE_TAG] = 0
    loss = (gradients * violations).sum()
    gradients[:, OUTSIDE_TAG] = -gradients.sum(axis=1)
    return loss, gradients


def entity_candidate_mask(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False where the best tag must be outside, regardless of its neighbours.

    This holds where the outside emission exceeds each other tag's by more than that tag's
    ``max_transition_gains``. ``emissions`` has shape (step, tag, sequence).
    """
    is_candidate = np.zeros_like(emissions[:, OUTSIDE_TAG], bool)
    for tag, gain in enumerate(max_transition_gains(transitions)[1:], 1):
        is_candidate |= emissions[:, tag] + gain >= emissions[:, OUTSIDE_TAG]
    return is_candidate


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Viterbi-decode the sequences concatenated in ``emissions``, of shape (position, tag)."""
    longest_first = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    lengths = lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    scores = emissions.astype(np.float64)
    tags = np.zeros(len(emissions), np.intp)
    scores[starts] += transitions[OUTSIDE_TAG]
    for step in range(1, len(n_active)):
        pos = starts[: n_active[step]] + step
        scores[pos] += (scores[pos - 1][:, :, None] + transitions).max(axis=1)
    next_tags = np.full(len(starts), OUTSIDE_TAG)
    for step, count in reversed(list(enumerate(n_active))):
        pos = starts[:count] + step
        tags[pos] = next_tags[:count] = (
            scores[pos] + transitions.T[next_tags[:count]]
        ).argmax(axis=1)
    return tags


def _sum_pairwise_products(
    prev_weights: np.ndarray, next_weights: np.ndarray
) -> np.ndarray:
    """Sum the products for each pair of tags over all steps and sequences."""
    return (prev_weights @ next_weights.swapaxes(1, 2)).sum(axis=0)
