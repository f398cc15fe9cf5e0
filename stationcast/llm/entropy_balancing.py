"""Entropy balancing (Hainmueller, 2012): near-uniform sampling rates under token constraints.

Subject to a ceiling, the rates that minimise the relative entropy of the sampled tokens are

    rate = min(ceiling, exp(level[source] + slopes . covariates)).

The levels (per-source intercepts) and slopes minimise a convex dual. Its gradient consists of each
source's sampled tokens minus its target, and each covariate's sum over the sampled tokens. Each
Newton step computes the gradient and Hessian in one Spark aggregation; only the small linear system
is solved on the driver.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, least, lit, split, when

log = logging.getLogger(__name__)

TOLERANCE = 1e-7
MAX_ITERATIONS = 60
MAX_STEP_SIZE = 2.0
# Softens the covariate constraints, so token targets are met even if exact balance is infeasible.
RIDGE = 0.01
# A level of this magnitude pins a source's rate to the ceiling or zero, regardless of covariates.
PINNED_LEVEL = 200.0


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an array of doubles from a single literal, regardless of the number of values."""
    if not values:
        return array().cast("array<double>")
    return split(lit(" ".join(map(repr, values))), " ").cast("array<double>")


@dataclass(frozen=True)
class Tilt:
    """Exponential tilting parameters: the dual variables and the rate ceiling."""

    levels: list[float]
    slopes: list[float]
    ceiling: float

    def exponent(self, source_idx: Column, covariates: Sequence[Column]) -> Column:
        """Return a row's log sampling rate before the ceiling is applied."""
        level = double_array_literal(self.levels)[source_idx]
        return sum(
            (slope * covariate for slope, covariate in zip(self.slopes, covariates)),
            level,
        )

    def rate(self, source_idx: Column, covariates: Sequence[Column]) -> Column:
        """Return the expected number of times a row is sampled."""
        return least(
            exp(self.exponent(source_idx, covariates)), lit(float(self.ceiling))
        )

    def moved(self, step: Sequence[float], step_size: float) -> "Tilt":
        """Return a copy updated by `step_size * step`, where `step` lists levels, then slopes."""
        params = [x + step_size * dx for x, dx in zip(self.levels + self.slopes, step)]
        return Tilt(
            params[: len(self.levels)], params[len(self.levels) :], self.ceiling
        )


@dataclass(frozen=True)
class _DualDerivatives:
    """Gradient and Hessian of the dual objective. The Hessian block for the levels is diagonal."""

    surplus: list[float]
    drift: list[float]
    diagonal: list[float]
    border: list[list[float]]
    corner: list[list[float]]

    def along(self, step: Sequence[float]) -> float:
        return _dot(self.surplus + self.drift, step)

    def newton_step(self) -> list[float]:
        """Compute the Newton step, eliminating the levels via the Schur complement."""
        scaled = [[b / d for b, d in zip(row, self.diagonal)] for row in self.border]
        schur = [
            [
                entry - _dot(row, border_row)
                for entry, border_row in zip(corner_row, self.border)
            ]
            for corner_row, row in zip(self.corner, scaled)
        ]
        slopes = _solve(
            schur, [_dot(r, self.surplus) - d for r, d in zip(scaled, self.drift)]
        )
        levels = [
            -(surplus + _dot([row[source] for row in self.border], slopes)) / diagonal
            for source, (surplus, diagonal) in enumerate(
                zip(self.surplus, self.diagonal)
            )
        ]
        return levels + slopes


def fit_entropy_balancing(
    df: DataFrame,
    covariates: Sequence[Column],
    sizes: Sequence[int],
    targets: Sequence[float],
    ceiling: float,
) -> Tilt:
    """Fit a tilt that samples `targets` tokens from sources of `sizes`, with zero-mean `covariates`.

    `df` must contain `source_no`, `tokens` and the columns that the covariates reference.
    Covariates should have unit variance.
    """
    free_mask = [
        0 < target < ceiling * size * (1 - TOLERANCE)
        for size, target in zip(sizes, targets)
    ]
    levels = [
        (
            math.log(target / size)
            if is_free
            else PINNED_LEVEL if target else -PINNED_LEVEL
        )
        for size, target, is_free in zip(sizes, targets, free_mask)
    ]
    tilt = Tilt(levels, [0.0] * len(covariates), ceiling)
    if not any(free_mask):
        return tilt

    derivs = _compute_derivatives(df, covariates, tilt, targets, free_mask)
    scales = [*targets, *[sum(targets)] * len(covariates)]
    for _ in range(MAX_ITERATIONS):
        if all(
            abs(g) <= TOLERANCE * s
            for g, s in zip(derivs.surplus + derivs.drift, scales)
        ):
            return tilt
        step = derivs.newton_step()
        step_size = min(1.0, MAX_STEP_SIZE / max(map(abs, step)))
        initial_deriv = derivs.along(step)
        # Backtracking line search: the dual is convex, so a large positive derivative means overshoot.
        while True:
            derivs = _compute_derivatives(
                df, covariates, tilt.moved(step, step_size), targets, free_mask
            )
            if derivs.along(step) <= -initial_deriv / 4 or step_size < TOLERANCE:
                break
            step_size /= 2
        tilt = tilt.moved(step, step_size)
    log.warning(
        "Entropy balancing stopped after %d steps, short of its tolerance",
        MAX_ITERATIONS,
    )
    return tilt


def _compute_derivatives(
    df: DataFrame,
    covariates: Sequence[Column],
    tilt: Tilt,
    targets: Sequence[float],
    free_mask: Sequence[bool],
) -> _DualDerivatives:
    rate = tilt.rate(col("source_no"), covariates)
    sampled_tokens = col("tokens") * rate
    # Rows at the ceiling have zero curvature; a tiny weight keeps the Hessian invertible.
    weight = sampled_tokens * when(rate < tilt.ceiling, 1.0).otherwise(TOLERANCE)
    sums_df = df.groupBy("source_no").agg(
        F.sum(sampled_tokens).alias("taken"),
        F.sum(weight).alias("diagonal"),
        array(*(F.sum(sampled_tokens * x) for x in covariates)).alias("drift"),
        array(*(F.sum(weight * x) for x in covariates)).alias("border"),
        array(*(F.sum(weight * x * y) for x in covariates for y in covariates)).alias(
            "corner"
        ),
    )
    rows = sorted(sums_df.collect())
    ridge = RIDGE * sum(targets)
    dims = range(len(covariates))
    return _DualDerivatives(
        surplus=[
            (row.taken - target) * is_free
            for row, target, is_free in zip(rows, targets, free_mask)
        ],
        drift=[
            sum(row.drift[j] for row in rows) + ridge * tilt.slopes[j] for j in dims
        ],
        diagonal=[
            row.diagonal if is_free else 1.0 for row, is_free in zip(rows, free_mask)
        ],
        border=[
            [row.border[j] * is_free for row, is_free in zip(rows, free_mask)]
            for j in dims
        ],
        corner=[
            [
                sum(row.corner[j * len(dims) + k] for row in rows) + ridge * (j == k)
                for k in dims
            ]
            for j in dims
        ],
    )


def _dot(left: Sequence[float], right: Sequence[float]) -> float:
    return math.fsum(a * b for a, b in zip(left, right))


def _solve(matrix: list[list[float]], rhs: list[float]) -> list[float]:
    """Solve a small positive definite system by Gauss-Jordan elimination."""
    rows = [[*row, value] for row, value in zip(matrix, rhs)]
    for j in range(len(rows)):
        pivot = [entry / rows[j][j] for entry in rows[j]]
        rows = [[a - row[j] * b for a, b in zip(row, pivot)] for row in rows]
        rows[j] = pivot
    return [row[-1] for row in rows]
