"""Hyperparameter search that proposes candidates from the scores of previous trials.

Trials are points in the unit hypercube. The first batch uses Latin hypercube sampling. Later batches are
sampled near the best trials, favoring a high density ratio of good to bad trials, as in the
Parzen estimator of Bergstra et al., "Algorithms for Hyper-Parameter Optimization" (2011).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from candor.operators.classifier import Settings

DIMENSIONS = 4
_GOOD_TRIAL_FRACTION = 0.25
_BANDWIDTH = 0.2
_DRAWS_PER_PROPOSAL = 16


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter ranges. Regularization strength uses a log scale, and the elastic net mix spans L2 to L1."""

    vocabulary_sizes: Sequence[int] = (1_000, 2_000, 5_000, 10_000, 20_000)
    reg_params: tuple[float, float] = (1e-3, 1.0)
    max_iters: tuple[int, int] = (10, 40)

    def at(self, point: Sequence[float]) -> tuple[int, Settings]:
        """Map a point in the unit hypercube to a vocabulary size and solver settings."""
        size_coord, reg_coord, l1_coord, iter_coord = map(float, point)
        sizes, (reg_low, reg_high), (iter_low, iter_high) = (
            self.vocabulary_sizes,
            self.reg_params,
            self.max_iters,
        )
        settings = Settings(
            max_iter=round(iter_low + iter_coord * (iter_high - iter_low)),
            reg_param=float(f"{reg_low * (reg_high / reg_low) ** reg_coord:.3g}"),
            # Even a small L1 ratio zeroes most coefficients, so bias the search toward small ratios.
            l1_share=round(l1_coord**3, 3),
        )
        return sizes[min(int(size_coord * len(sizes)), len(sizes) - 1)], settings


def _estimate_density(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute a Gaussian kernel density estimate, smoothed to keep density ratios finite in unexplored regions."""
    squared_distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return (np.exp(-squared_distances / (2 * _BANDWIDTH**2)).sum(axis=1) + 0.01) / (
        len(centres) + 1
    )


def propose_candidates(
    trials: Sequence[np.ndarray],
    scores: Sequence[float],
    count: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the next `count` points to evaluate; higher scores are better."""
    if not trials:
        strata = np.column_stack([rng.permutation(count) for _ in range(DIMENSIONS)])
        return (strata + rng.random(strata.shape)) / count
    ranked = np.array(trials)[np.argsort(-np.array(scores), kind="stable")]
    good, bad = np.split(ranked, [math.ceil(_GOOD_TRIAL_FRACTION * len(ranked))])
    proposals = []
    for _ in range(count):
        draws = rng.normal(rng.choice(good, _DRAWS_PER_PROPOSAL), _BANDWIDTH).clip(0, 1)
        # Treat earlier proposals as bad trials to keep the candidates within a batch diverse.
        penalized = np.vstack([bad, *proposals])
        proposals.append(
            draws[
                np.argmax(
                    _estimate_density(draws, good) / _estimate_density(draws, penalized)
                )
            ]
        )
    return np.array(proposals)
