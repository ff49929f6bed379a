"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest covariance
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the points nearest to the
current estimate, and refit on those. Each step is one aggregation that sums the points' moments in narrow distance
bins (``shell``); the nearest bins then give the next estimate. A group's points are never sorted or collected.

The identity matrix is added to each covariance, as in the regularised estimator of Boudt et al. (2020). Features
should therefore be scaled so that a difference of one unit is negligible. Near-constant features are then harmless.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowtide.frames import aggregate, union_all, with_columns
from rowtide.functions.sql import comma_join
from rowtide.llm import corpus
from rowtide.sinks.scratch import stored

# The size of a model row, measured in narrow rows, for deciding whether to broadcast.
MODEL_WEIGHT = "size(center)"

_MODEL_SCHEMA = "cohort STRING, center ARRAY<DOUBLE>, whitener ARRAY<DOUBLE>, log_determinant DOUBLE, gain DOUBLE"
_SHELLS_PER_UNIT = 64
_MIN_GAIN = 0.002


def squared_distance(num_features: int) -> str:
    """Build SQL for the squared Mahalanobis distance of ``point``, given ``center`` and lower triangular ``whitener``."""
    whitened_exprs = (
        " + ".join(
            f"whitener[{row * num_features + n}] * (point[{n}] - center[{n}])"
            for n in range(row + 1)
        )
        for row in range(num_features)
    )
    return " + ".join(f"power({expr}, 2)" for expr in whitened_exprs)


def fit(
    points_df: DataFrame, num_features: int, support: float, min_points: int
) -> DataFrame:
    """Fit a model per ``cohort`` with at least ``min_points`` rows of ``point``, on its densest ``support`` fraction.

    Iteration starts from the medians. Each cohort stops as soon as its determinant stops decreasing, so its model is
    independent of the other cohorts, and two cohorts oscillating out of phase cannot prevent termination.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    points_df = stored(points_df)
    median_exprs = comma_join(
        f"median(rint(point[{n}] * 8)) / 8" for n in range(num_features)
    )
    models_df = with_columns(
        aggregate(
            points_df, ["cohort"], size="count(*)", center=f"array({median_exprs})"
        ).filter(f"size >= {min_points}"),
        whitener=f"array({comma_join(f'{value}D' for value in np.eye(num_features).ravel())})",
        log_determinant="double('inf')",
    )
    converged_dfs = []
    while True:
        updated_df = stored(
            _run_concentration_step(points_df, models_df, num_features, support)
        )
        converged_dfs.append(updated_df.filter(f"gain <= {_MIN_GAIN}"))
        models_df = updated_df.filter(f"gain > {_MIN_GAIN}")
        if models_df.isEmpty():
            return union_all(*converged_dfs).select("cohort", "center", "whitener")


def _run_concentration_step(
    points_df: DataFrame, models_df: DataFrame, num_features: int, support: float
) -> DataFrame:
    upper_indices = np.triu_indices(num_features + 1)
    # Trimming shrinks the covariance of normally distributed points by a known factor, so correct for it.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, num_features), num_features + 2
    )

    def estimate_model(bins: pa.Table) -> pa.Table:
        moment_sums = np.stack(bins.sort_by("shell")["moments"].to_numpy())
        bin_counts = moment_sums[:, 0]
        bin_weights = np.clip(
            (support * bin_counts.sum() - np.cumsum(bin_counts)) / bin_counts + 1, 0, 1
        )
        moments = np.zeros((num_features + 1, num_features + 1))
        moments[upper_indices] = moments.T[upper_indices] = (
            bin_weights @ moment_sums / (bin_weights @ bin_counts)
        )
        center = moments[0, 1:]
        cholesky_factor = np.linalg.cholesky(
            consistency_factor * (moments[1:, 1:] - np.outer(center, center))
            + np.eye(num_features)
        )
        log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
        model = {
            "cohort": bins["cohort"][0].as_py(),
            "center": center.tolist(),
            "whitener": np.linalg.inv(cholesky_factor).ravel(),
            "log_determinant": log_determinant,
            "gain": bins["log_determinant"][0].as_py() - log_determinant,
        }
        return pa.Table.from_pylist([model])

    joined_df = corpus.join_lookup(
        points_df, models_df, "cohort", col("point"), weight=MODEL_WEIGHT
    )
    joined_df = with_columns(
        joined_df,
        shell=f"floor(log1p({squared_distance(num_features)}) * {_SHELLS_PER_UNIT})",
    )
    terms = ["1D", *(f"point[{n}]" for n in range(num_features))]
    moment_exprs = comma_join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(*upper_indices)
    )
    bins_df = aggregate(
        joined_df,
        ["cohort", "log_determinant", "shell"],
        moments=f"array({moment_exprs})",
    )
    return bins_df.groupBy("cohort").applyInArrow(estimate_model, _MODEL_SCHEMA)


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    powers = (dof / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
