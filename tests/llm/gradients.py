from collections.abc import Callable, Sequence

import numpy as np
import pytest


def assert_gradients(
    loss_fn: Callable, parameters: Sequence[np.ndarray], gradients: Sequence[np.ndarray]
) -> None:
    """Check ``gradients`` against central finite differences of ``loss_fn`` for every element of ``parameters``."""
    for parameter, gradient in zip(parameters, gradients, strict=True):
        for index in np.ndindex(parameter.shape):
            original, losses = parameter[index], []
            for delta in (1e-6, -1e-6, 0):
                parameter[index] = original + delta
                losses.append(loss_fn())
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
