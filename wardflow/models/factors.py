"""Multiplicative model of length of stay with department, diagnosis and severity effects."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exp,
    lit,
    sort_array,
)

from wardflow.analytics.length_of_stay import PATHWAY_KEY, aggregate_bed_days_by_casemix
from wardflow.functions.columns import constant_array, lookup_value
from wardflow.session import materialize

FACTOR_COLUMNS = (*PATHWAY_KEY, "severity_level")

# The fit has converged when every label's fitted bed days are within the relative or the absolute tolerance.
RELATIVE_TOLERANCE = 5e-5
TOLERANCE_DAYS = 5e-3
MAX_ITERATIONS = 100

# Line search step sizes, evaluated in a single pass. Large steps help when a factor tends to zero.
_STEP_SIZES = (0.25, 0.5, 1.0, 2.0, 4.0)
_INDEX_COLUMNS = tuple(f"{name}_no" for name in FACTOR_COLUMNS)


def fit_stay_factors(gold_df: DataFrame, max_steps: int = MAX_ITERATIONS) -> DataFrame:
    """Return observed and fitted bed days per case-mix group (department, diagnosis and severity).

    A group's fitted bed days are its stay count times one factor for each of its labels, chosen so that the
    fitted and observed marginal totals match for every label. A large residual marks an outlier that the
    three main effects do not explain.

    Fits a Poisson regression with damped Newton steps. In each iteration Spark sums the fitted days per
    label pair; only those sums, whose number is bounded by the dictionary sizes, are collected to the driver.
    Raises ``ArithmeticError`` if the fit does not converge.
    """
    casemix_df = materialize(aggregate_bed_days_by_casemix(gold_df))
    index_exprs, observed = _index_labels(casemix_df)
    if not len(observed):
        return casemix_df.withColumn("fitted_bed_days", lit(0.0))
    casemix_df = casemix_df.withColumns(index_exprs)
    # Labels with no bed days have no index; their factor is zero.
    indexed_df = casemix_df.dropna(subset=list(_INDEX_COLUMNS))

    candidates = [np.zeros(len(observed))]
    for _ in range(max_steps):
        pairs, pair_sums = _sum_by_label_pair(indexed_df, candidates)
        # Each group is counted in three pairs, and each of its labels appears in two of them.
        best_idx = int(
            np.nanargmin(pair_sums.sum(axis=0) / 3 - np.array(candidates) @ observed)
        )
        effects, pair_sums = candidates[best_idx], pair_sums[:, best_idx]
        fitted = np.bincount(pairs.ravel(), np.repeat(pair_sums, 2), len(observed)) / 2
        if (
            abs(fitted - observed)
            <= np.maximum(observed * RELATIVE_TOLERANCE, TOLERANCE_DAYS)
        ).all():
            return casemix_df.withColumn(
                "fitted_bed_days", coalesce(_fitted_bed_days(effects), lit(0.0))
            ).drop(*_INDEX_COLUMNS)

        step = _newton_step(pairs, pair_sums, fitted, observed)
        # This bounds the increase in log fitted days, which guarantees that the damped step improves the fit.
        max_increase = len(FACTOR_COLUMNS) * abs(step).max()
        candidates = [
            effects + step_size * step
            for step_size in (np.log1p(max_increase) / max_increase, *_STEP_SIZES)
        ]
    raise ArithmeticError(f"the stay factors did not converge in {max_steps} steps")


def _index_labels(casemix_df: DataFrame) -> tuple[dict[str, Column], np.ndarray]:
    """Return index expressions and observed totals for labels with bed days, highest-cardinality factor first."""
    totals = (
        casemix_df.unpivot("observed_bed_days", list(FACTOR_COLUMNS), "factor", "label")
        .groupBy("factor", "label")
        .agg(F.sum("observed_bed_days").alias("days"))
        .filter("days > 0")
        .collect()
    )
    totals_by_factor = {
        name: sorted(row for row in totals if row.factor == name)
        for name in FACTOR_COLUMNS
    }
    index_exprs, observed = {}, []
    for name, rows in sorted(totals_by_factor.items(), key=lambda item: -len(item[1])):
        index_exprs[f"{name}_no"] = lookup_value(
            name, {row.label: len(observed) + i for i, row in enumerate(rows)}, "int"
        )
        observed += [row.days for row in rows]
    return index_exprs, np.array(observed, dtype=float)


def _fitted_bed_days(effects: np.ndarray) -> Column:
    log_factors = constant_array(effects.tolist(), "double")
    return col("stays") * exp(
        sum(log_factors[col(index_col)] for index_col in _INDEX_COLUMNS)
    )


def _sum_by_label_pair(
    casemix_df: DataFrame, candidates: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the co-occurring label pairs, lower index first, and their total fitted days for each candidate."""
    pair_sums = (
        casemix_df.select(
            *_INDEX_COLUMNS, array(*map(_fitted_bed_days, candidates)).alias("fitted")
        )
        .groupingSets(
            [list(pair) for pair in combinations(_INDEX_COLUMNS, 2)], *_INDEX_COLUMNS
        )
        .agg(
            array(*[F.sum(col("fitted")[i]) for i in range(len(candidates))]).alias(
                "sums"
            )
        )
        .select(sort_array(array_compact(array(*_INDEX_COLUMNS))), "sums")
    )
    pairs, pair_sums = zip(*sorted(pair_sums.collect()))
    return np.array(pairs), np.array(pair_sums)


def _newton_step(
    pairs: np.ndarray, pair_sums: np.ndarray, fitted: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Solve for the Newton update to the effects, with the Hessian scaled to a unit diagonal.

    Labels of the same factor never co-occur, so the block of the first and largest factor is diagonal.
    Eliminating it leaves only a small Schur complement system to solve.
    """
    scale, split = fitted**-0.5, pairs[:, 1].min()
    off_diagonal = np.zeros((len(observed), len(observed) - split))
    off_diagonal[pairs[:, 0], pairs[:, 1] - split] = pair_sums * scale[pairs].prod(
        axis=1
    )
    cross_block = off_diagonal[:split]
    rest_block = off_diagonal[split:]
    residual = (observed - fitted) * scale
    schur = (
        np.eye(len(rest_block))
        + rest_block
        + rest_block.T
        - cross_block.T @ cross_block
    )
    # Effects are only identifiable up to a constant shift between factors; a tiny ridge term makes the solution unique.
    rest_step = np.linalg.solve(
        schur + 1e-12 * np.eye(len(rest_block)),
        residual[split:] - cross_block.T @ residual[:split],
    )
    return (
        np.concatenate([residual[:split] - cross_block @ rest_step, rest_step]) * scale
    )
