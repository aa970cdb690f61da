"""Sample paths without replacement using A* search with Gumbel noise (Maddison et al., 2014; Kool et al., 2019).

Adding independent Gumbel noise to each path's log-probability and taking the top k samples k paths without
replacement. The noise is generated top-down: each set of paths is assigned its maximum perturbed score, which follows
a Gumbel distribution located at the log of the set's total probability, and one subset inherits that score. The
lattice's backward pass makes these totals exact, so the search never expands a set unnecessarily.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

from tablework.llm.pieces.lattice import NO_EDGE, Lattice


class _BranchPoints(NamedTuple):
    """Positions where a path has alternative edges, and the log-probability of the path suffix starting at each."""

    forks: np.ndarray
    onward: np.ndarray


class PerturbedSearch:
    """Gumbel top-k search for one text. Results overwrite ``paths``, initially independent samples from ``draws``.

    Following the subsets that inherit a score is equivalent to ordinary sampling. Each result therefore shares a prefix
    with an earlier one, takes a different edge at a branch point, and continues with the precomputed sample.

    A priority queue entry represents the paths that match an accepted path up to one of its branch points, and then
    either take a specific alternative edge or, for ``NO_EDGE``, diverge at that or any later branch point.
    """

    def __init__(
        self,
        lattice: Lattice,
        paths: np.ndarray,
        draws: np.ndarray,
        random: np.random.Generator,
    ):
        self._lattice = lattice
        self._paths = paths
        self._draws = draws
        self._gumbel = random.gumbel
        self._found: list[_BranchPoints] = []
        self._agenda: list[tuple[float, int, int, int]] = []

    def run(self) -> list[tuple[float, float]]:
        """Return each sample's log-probability and log inclusion probability, stopping early if no paths remain."""
        self._accept(self._gumbel(), 0)
        while self._agenda and len(self._found) < len(self._paths):
            cost, path_idx, branch, edge = heapq.heappop(self._agenda)
            if edge == NO_EDGE:
                self._split(-cost, path_idx, branch)
            else:
                position = self._found[path_idx].forks[branch]
                path = self._paths[len(self._found)]
                path[:position] = self._paths[path_idx, :position]
                self._lattice.divert(
                    path, self._draws[len(self._found)], position, edge
                )
                self._accept(-cost, branch + 1)
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            (result.onward[0], _log_inclusion_probability(result.onward[0] - threshold))
            for result in self._found
        ]

    def _accept(self, score: float, start_branch: int) -> None:
        path_idx = len(self._found)
        lattice = self._lattice
        branch_points = np.flatnonzero(lattice.has_alternative[self._paths[path_idx]])
        suffix_logp = np.zeros(len(branch_points) + 1)
        suffix_logp[:-1] = np.cumsum(
            lattice.log_probability[self._paths[path_idx, branch_points[::-1]]]
        )[::-1]
        self._found.append(_BranchPoints(branch_points, suffix_logp))
        if start_branch < len(branch_points):
            logp = self._weight_of_leaving(path_idx, start_branch)
            heapq.heappush(
                self._agenda,
                (-self._below(score, logp), path_idx, start_branch, NO_EDGE),
            )

    def _split(self, score: float, path_idx: int, branch: int) -> None:
        branch_points, suffix_logp = self._found[path_idx]
        edges = self._lattice.alternatives(self._paths[path_idx, branch_points[branch]])
        subsets = {
            (branch, e): suffix_logp[0]
            - suffix_logp[branch]
            + self._lattice.log_probability[e]
            for e in edges
        }
        if branch + 1 < len(branch_points):
            subsets[branch + 1, NO_EDGE] = self._weight_of_leaving(path_idx, branch + 1)
        best = max(subsets, key=lambda subset: subsets[subset] + self._gumbel())
        for subset, logp in subsets.items():
            heapq.heappush(
                self._agenda,
                (
                    -(score if subset == best else self._below(score, logp)),
                    path_idx,
                    *subset,
                ),
            )

    def _weight_of_leaving(self, path_idx: int, branch: int) -> float:
        suffix_logp = self._found[path_idx].onward
        return (
            suffix_logp[0]
            - suffix_logp[branch]
            + math.log(max(-math.expm1(suffix_logp[branch]), math.ulp(0)))
        )

    def _below(self, upper_bound: float, loc: float) -> float:
        """Sample from a Gumbel distribution with location ``loc``, truncated at ``upper_bound``."""
        untruncated = loc + self._gumbel()
        return min(upper_bound, untruncated) - math.log1p(
            math.exp(-abs(upper_bound - untruncated))
        )


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that a score ``margin`` above a threshold exceeds it after adding Gumbel noise."""
    return margin if margin < -35 else math.log(-math.expm1(-math.exp(min(margin, 35))))
