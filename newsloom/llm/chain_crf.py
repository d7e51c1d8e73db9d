"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

A token's score for tag 1 is a bias plus weights for the current word, previous word, next word and current stem.
Tag 0 scores zero, and each tag transition has a weight. Sequences are concatenated and processed as one batch:
``tokens`` has one row of words and one row of stems.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

# L2 regularisation strengths for the current word, previous word, next word and current stem features.
_PENALTIES = (0.05, 1.0, 1.0, 0.05)
_TRANSITION_PENALTY = 1.0
_UNTRAINED_BIAS = -8.0


class ChainCrf(NamedTuple):
    """CRF model. ``weights`` has a row per feature, a column per known word or stem, and a last column for unknowns."""

    words: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    bias: np.ndarray

    def marginals(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token, given its full sequence."""
        return self.pair_marginals(self.features(tokens, offsets), offsets)[:, 1].sum(
            axis=0
        )

    def features(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ``weights`` column for each feature and token. Out-of-sequence neighbours count as unknown."""
        word, stem = (
            self.words.get_indexer(row) % (len(self.words) + 1) for row in tokens
        )
        columns = np.stack([word, np.roll(word, 1), np.roll(word, -1), stem])
        non_empty = offsets[:-1] < offsets[1:]
        columns[1, offsets[:-1][non_empty]] = columns[2, offsets[1:][non_empty] - 1] = (
            len(self.words)
        )
        return columns

    def pair_marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run forward-backward. Entry ``[a, b, t]`` of the result is ``P(tag[t - 1] = a, tag[t] = b)``."""
        factors = np.empty((2, 2, features.shape[1]))
        factors[:] = np.exp(self.transitions)[..., None]
        # Ignore the transition into each sequence's first token so that concatenated sequences stay independent.
        factors[..., offsets[:-1][offsets[:-1] < offsets[1:]]] = 1
        factors[:, 1] *= np.exp(
            self.bias + np.take_along_axis(self.weights, features, axis=1).sum(axis=0)
        )
        forward = _prefix_products(factors)
        backward = _prefix_products(factors.swapaxes(0, 1)[..., ::-1])[:, ::-1]
        factors[..., 1:] *= forward[:, None, :-1]
        factors[..., :-1] *= backward[None, :, 1:]
        return factors / factors.sum(axis=(0, 1))


def fit_crf(
    tokens: np.ndarray, tags: np.ndarray, offsets: np.ndarray, iterations: int = 40
) -> ChainCrf:
    """Maximise the L2-regularised conditional log-likelihood with Rprop, which needs no learning rate."""
    words, counts = np.unique(tokens, return_counts=True)
    vocab = pd.Index(np.union1d(words[counts > 1], tokens[:, tags]))
    num_columns = len(vocab) + 1
    crf = ChainCrf(
        vocab,
        np.zeros((len(_PENALTIES), num_columns)),
        np.zeros((2, 2)),
        np.array([_UNTRAINED_BIAS]),
    )
    features = crf.features(tokens, offsets)
    has_previous = np.isin(np.arange(len(tags)), offsets, invert=True)
    observed_transitions = np.bincount(
        (2 * np.roll(tags, 1) + tags)[has_previous], minlength=4
    ).reshape(2, 2)
    optimizers = [
        _RpropOptimizer(parameters)
        for parameters in (crf.weights, crf.transitions, crf.bias)
    ]
    for _ in range(iterations):
        pair_probs = crf.pair_marginals(features, offsets)
        residuals = tags - pair_probs[:, 1].sum(axis=0)
        weight_gradient = np.stack(
            [np.bincount(columns, residuals, num_columns) for columns in features]
        )
        gradients = (
            weight_gradient - np.array(_PENALTIES)[:, None] * crf.weights,
            observed_transitions
            - pair_probs @ has_previous.astype(float)
            - _TRANSITION_PENALTY * crf.transitions,
            residuals.sum(keepdims=True),
        )
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.step(gradient)
    return crf


class _RpropOptimizer:
    """In-place resilient propagation (Rprop). Each parameter's step size grows until its gradient changes sign."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.parameters = parameters
        self.sizes = np.full_like(parameters, 0.5)
        self.directions = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        agreement = np.sign(gradient) * self.directions
        self.sizes = np.minimum(
            self.sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1.5
        )
        self.directions = np.sign(gradient) * (agreement >= 0)
        self.parameters += self.sizes * self.directions


def _prefix_products(factors: np.ndarray) -> np.ndarray:
    """Return prefix products, with column ``t`` proportional to ``ones @ factors[..., 0] @ ... @ factors[..., t]``.

    Uses a parallel prefix scan: multiplying adjacent pairs halves the problem, so it takes O(log n) array operations.
    """
    if factors.shape[2] <= 1:
        return factors.sum(axis=0)
    even = factors[..., :-1:2]
    odd = factors[..., 1::2]
    pair_products = even[:, :1] * odd[:1] + even[:, 1:] * odd[1:]
    beliefs = np.empty(factors.shape[1:])
    beliefs[:, 0] = factors[..., 0].sum(axis=0)
    beliefs[:, 1::2] = _prefix_products(pair_products / pair_products.sum(axis=(0, 1)))
    beliefs[:, 2::2] = (
        beliefs[0, 1:-1:2] * factors[0, :, 2::2]
        + beliefs[1, 1:-1:2] * factors[1, :, 2::2]
    )
    return beliefs / beliefs.sum(axis=0)
