"""A generative label model: the unknown class behind many noisy votes.

Each voter votes 0, 1 or abstains (-1). Expectation-maximisation estimates, for each voter and
class, how often it casts each vote; no labels are used. The share of class 1 is given.
Each vote is trusted beforehand (TRUST), so a voter that rarely overlaps with others counts
by that trust, and its overlaps raise or lower it. Abstaining says nothing. Voters that agree beyond what the class explains repeat each other, so the model also
estimates their correlation within the classes and lowers their weight by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Share of a voter's votes taken to be right before others are heard, and how much that
# counts against what the other voters say.
TRUST, STRENGTH = 0.98, 4.0


@dataclass
class LabelModel:
    prior: float
    odds: np.ndarray  # voters x votes (abstain, 0, 1): log odds for class 1
    weight: np.ndarray  # of each voter, 1 if it repeats no other

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of votes."""
        each = self.odds[np.arange(votes.shape[1]), votes + 1]
        score = np.log(self.prior / (1 - self.prior)) + each @ self.weight
        return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def fit(votes: np.ndarray, counts: np.ndarray, prior: float, trust: float | np.ndarray = TRUST, rounds: int = 200) -> LabelModel:
    """Fit to distinct rows of ``votes`` that occur ``counts`` times.

    ``prior`` is the share of class 1. The first guess of the classes is the majority of
    votes cast. ``trust`` may differ by voter. Without rows the model knows only the prior.
    """
    n_voters = votes.shape[1]
    cast, ones = (votes >= 0).sum(axis=1), (votes == 1).sum(axis=1)
    p = (ones + prior) / (cast + 1)
    onehot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    model = LabelModel(prior, np.zeros((n_voters, 3)), np.ones(n_voters))
    total = counts.sum() * np.array([1 - prior, prior])
    for _ in range(rounds if len(votes) else 0):
        of = [counts * (1 - p), counts * p]
        told = np.stack([np.einsum("r,rjv->jv", w, onehot[:, :, 1:]) for w in of])
        for v in (0, 1):
            n = told[:, :, v].sum(axis=0)
            told[v, :, v] = (told[v, :, v] + STRENGTH * trust * n) / (1 + STRENGTH)
            told[1 - v, :, v] = n - told[v, :, v]
        share = (told + 0.5) / (total[:, None, None] + 1)
        same = sum(_correlation(onehot[:, :, 2] - onehot[:, :, 1], w) for w in of) / 2
        weight = 1 / (1 + (np.clip(same, 0, 1) ** 2).sum(axis=1))
        odds = np.log(share[1] / share[0])
        model = LabelModel(prior, np.concatenate([np.zeros((n_voters, 1)), odds], axis=1), weight)
        new = model.posterior(votes)
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return model


def _correlation(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Correlation between columns over weighted rows, 0 on the diagonal."""
    total = max(weight.sum(), 1e-9)
    x = x - (weight @ x) / total
    cov = (x * weight[:, None]).T @ x / total
    sd = np.sqrt(np.diag(cov)) + 1e-6
    out = cov / np.outer(sd, sd)
    np.fill_diagonal(out, 0)
    return out
