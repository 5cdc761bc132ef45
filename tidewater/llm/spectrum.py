"""Leading eigenvectors of a covariance matrix that is only known by its products.

Chebyshev-filtered subspace iteration: a polynomial of the matrix, built up by
one product a degree, damps the part of the spectrum that is not wanted; QR and
a Rayleigh-Ritz step then read the eigenvectors off the filtered block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A filter lets no direction grow by more than this against the others, so
#: that the weaker ones keep their digits.
GROWTH = 1e8

#: An eigenvector is certified once its error, at most its residual over the
#: distance to the next eigenvalue, is this small, or its residual is rounding.
ERROR = 1e-12
ROUNDING = 1e-14


def lower_end(product: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rng: np.random.Generator) -> float:
    """A bound below (nearly) all eigenvalues, by a few Lanczos steps."""
    basis, image = [], rng.standard_normal(size)
    diagonal, beside = [], []
    for _ in range(min(steps, size)):
        norm = np.linalg.norm(image)
        if norm < 1e-12:
            break
        beside.append(norm)
        basis.append(image / norm)
        image = product(basis[-1][:, None])[:, 0]
        diagonal.append(image @ basis[-1])
        held = np.array(basis)
        for _ in range(2):
            image = image - held.T @ (held @ image)
    inner = np.diag(diagonal) + np.diag(beside[1:], 1) + np.diag(beside[1:], -1)
    values, turn = np.linalg.eigh(inner)
    return max(0.0, values[0] - abs(np.linalg.norm(image) * turn[-1, 0]))


def filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float,
             top: float, most: int = 12) -> np.ndarray:
    """A Chebyshev polynomial of the matrix, small on eigenvalues from ``low``
    to ``high``, times ``block``."""
    middle, half = (high + low) / 2, (high - low) / 2
    degree = int(np.clip(np.log(GROWTH) / np.arccosh(max(1.001, (top - middle) / half)), 2, most))
    before, now = block, (product(block) - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 / half * (product(now) - middle * now) - before
    return now


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                         seed: int = 0, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors (columns).

    ``product`` multiplies the symmetric matrix with a block of columns.  Half
    as many directions again are carried along, which speeds the filter up.
    Certified eigenvectors are set aside and kept out of later filters.  Where
    rounding keeps a residual from falling further, it is taken as it is.
    """
    rng = np.random.default_rng(seed)
    wanted = min(wanted, size)
    width = min(size, wanted + max(8, wanted // 2))
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    low = lower_end(product, size, 12, rng) if width < size else 0.0
    smallest = np.full(width, np.inf)
    for _ in range(rounds):
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)
        steps = np.append(np.abs(np.diff(values)), np.inf)
        gap = np.minimum(steps, np.append(np.inf, steps[:-1]))
        stuck = (residual > smallest / 2) & (residual < 1e-11 * values[0])
        certified = (residual <= np.maximum(ERROR * gap, ROUNDING * values[0])) | stuck
        smallest = np.minimum(smallest, residual)
        done = wanted if certified[:wanted].all() else int(np.argmin(certified[:wanted]))
        if done == wanted or width == size:
            return values[:wanted], block[:, :wanted]
        kept = block[:, :done]

        def apart(columns: np.ndarray, kept: np.ndarray = kept) -> np.ndarray:
            return columns - kept @ (kept.T @ columns)

        high = max(values[-1], low + ROUNDING * values[0])
        rest = filtered(lambda b, apart=apart: apart(product(b)), block[:, done:], low, high, values[done])
        block = np.linalg.qr(np.hstack([kept, apart(rest / np.linalg.norm(rest, axis=0))]))[0]
    raise ArithmeticError(f"the eigenvectors were not certified in {rounds} rounds")
