"""The Adam optimiser of Kingma and Ba (2015)."""

from collections.abc import Callable, Sequence

import numpy as np

_FIRST_MOMENT_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.99


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place, decaying the learning rate to zero over the second half."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, n_steps + 1):
        step_size = rate * min(1, 2 * (n_steps - step + 1) / n_steps)
        step_size *= (1 - _SECOND_MOMENT_DECAY**step) ** 0.5 / (
            1 - _FIRST_MOMENT_DECAY**step
        )
        for parameter, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _FIRST_MOMENT_DECAY) * (grad - m)
            v += (1 - _SECOND_MOMENT_DECAY) * (grad**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
