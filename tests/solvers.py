"""Brute-force reference solvers for small inputs."""

from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def exact_strengths(
    wins: Mapping[tuple[str, str], int], prior: int = 5
) -> dict[str, float]:
    """Fit Bradley-Terry strengths using damped Newton steps on the dense win matrix."""
    teams = sorted({team for pair in wins for team in pair})
    win_matrix = np.zeros((len(teams) + 1, len(teams) + 1))
    win_matrix[-1, :-1] = win_matrix[:-1, -1] = prior
    for (winner, loser), count in wins.items():
        win_matrix[teams.index(winner), teams.index(loser)] = count
    game_counts = win_matrix + win_matrix.T
    log_strengths = np.zeros(len(win_matrix))
    for _ in range(200):
        win_prob = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        weights = game_counts * win_prob * win_prob.T
        gradient = (win_matrix - game_counts * win_prob).sum(axis=1)
        neg_hessian = np.diag(weights.sum(axis=1)) - weights
        log_strengths[:-1] += np.linalg.solve(neg_hessian[:-1, :-1], gradient[:-1]) / 2
    return dict(zip(teams, np.exp(log_strengths)))


def reference_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
