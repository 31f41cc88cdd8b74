"""Forward-backward inference in a linear-chain conditional random field with the tags 0 and 1.

With binary tags, a sequence's score reduces to a unary score for each token tagged 1 and a pairwise
score for each adjacent pair both tagged 1. A pairwise score of 0 makes the segments on either side
independent, so multiple texts can be batched into a single chain.
"""

import numpy as np

_MAX_WEIGHT = 40.0


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (p[t] * x[t - 1] + q[t]) / (r[t] * x[t - 1] + 1)`` for all t, from x = 0.

    Two steps compose into one of the same form, so this uses a vectorised prefix scan that
    recursively halves the chain instead of iterating over tokens.
    """
    if len(q) <= 1:
        return q
    p1, q1, r1 = p[:-1:2], q[:-1:2], r[:-1:2]
    p2, q2, r2 = p[1::2], q[1::2], r[1::2]
    scale = 1 / (r2 * q1 + 1)
    x = q.copy()
    x[1::2] = _solve_recurrence(
        (p2 * p1 + q2 * r1) * scale, (p2 * q1 + q2) * scale, (r2 * p1 + r1) * scale
    )
    x_prev = x[1:-1:2]
    x[2::2] = (p[2::2] * x_prev + q[2::2]) / (r[2::2] * x_prev + 1)
    return x


def marginals(
    unary_scores: np.ndarray, pairwise_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact marginals ``P(tag[t] = 1)`` and ``P(tag[t - 1] = 1, tag[t] = 1)``.

    ``pairwise_scores[t]`` applies to tokens ``t - 1`` and ``t``.
    """
    unary_potentials = np.exp(np.clip(unary_scores, -_MAX_WEIGHT, _MAX_WEIGHT))
    pairwise_potentials = np.exp(pairwise_scores)
    ones = np.ones(len(unary_potentials))
    forward = _solve_recurrence(
        unary_potentials * pairwise_potentials, unary_potentials, ones
    )
    backward = _solve_recurrence(
        (unary_potentials * np.roll(pairwise_potentials, -1))[::-1],
        unary_potentials[::-1],
        ones,
    )[::-1]
    odds = forward * backward / unary_potentials
    prev_forward = np.concatenate([[0.0], forward])[:-1]
    joint_weight = prev_forward * pairwise_potentials * backward
    return odds / (1 + odds), joint_weight / (
        1 + prev_forward + backward + joint_weight
    )
