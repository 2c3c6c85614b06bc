"""Least squares and correlations computed from aggregates. Systems solved on the driver have one row per feature or month."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import month_start
from rooftree.sources.scratch import checkpoint_reliably

# Relative thresholds below which variance, or deviation from collinearity, is treated as floating-point noise.
ZERO_VARIANCE_TOLERANCE = 1e-20
COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class RegressionFit:
    """Fitted slopes and the training row count. If ``unique`` is false, other solutions fit equally well."""

    slopes: list[float]
    rows: int
    unique: bool


def correlation(x: str, y: str) -> Column:
    """Return an aggregate expression for Pearson's correlation, which is null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def group_moments(
    df: DataFrame, group_cols: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute each group's row count (``rows``), variable ``means`` and covariance matrix in row-major order."""
    pairs = (sorted((first, second)) for first in variables for second in variables)
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(*(F.covar_pop(*pair) for pair in pairs)).alias("covariances"),
    )


def fit_fixed_effects(moments_df: DataFrame, num_features: int) -> RegressionFit:
    """Regress the last variable of ``group_moments`` on the others, with a fixed effect for each group.

    Pooling within-group covariances gives the same slopes as one dummy column per group and scales to any group count.
    """
    num_vars = num_features + 1
    row_count = F.col("rows")
    pooled = moments_df.agg(
        F.sum(row_count).alias("rows"),
        F.array(
            *(
                F.sum(row_count * F.get("covariances", cell))
                for cell in range(num_vars * num_vars)
            )
        ).alias("scatter"),
        F.array(
            *(
                F.sum(row_count * F.get("means", index) ** 2)
                for index in range(num_features)
            )
        ).alias("magnitudes"),
    ).first()
    slopes = np.zeros(num_features)
    if not pooled.rows:
        return RegressionFit(slopes.tolist(), 0, False)
    scatter = np.reshape(pooled.scatter, (num_vars, num_vars))
    varying = np.flatnonzero(
        np.diag(scatter)[:num_features]
        > ZERO_VARIANCE_TOLERANCE * np.array(pooled.magnitudes)
    )
    scale = np.sqrt(np.diag(scatter)[varying])
    correlations = scatter[np.ix_(varying, varying)] / np.outer(scale, scale)
    solution, _, rank, _ = np.linalg.lstsq(
        correlations,
        scatter[varying, num_features] / scale,
        rcond=COLLINEARITY_TOLERANCE,
    )
    slopes[varying] = solution / scale
    return RegressionFit(slopes.tolist(), pooled.rows, bool(rank == num_features))


def fit_period_levels(
    pair_totals: Sequence[tuple[date, date, int, float]],
) -> list[tuple[date, float | None, int]]:
    """Return each period with its least-squares level and observation count. The first period's level is fixed at 0.

    Each input tuple holds a start period, an end period, and the count and sum of the differences observed between
    them. The level is None for a period that no chain of pairs connects to the first one.
    """
    periods = sorted({period for pair in pair_totals for period in pair[:2]})
    if not periods:
        return []
    period_index = {period: index for index, period in enumerate(periods)}
    normal_matrix = np.zeros((len(periods), len(periods)))
    rhs = np.zeros(len(periods))
    for start, end, count, total in pair_totals:
        indices = [period_index[start], period_index[end]]
        normal_matrix[np.ix_(indices, indices)] += [[count, -count], [-count, count]]
        rhs[indices] += [-total, total]
    connected = np.arange(len(periods)) == 0
    for _ in periods:
        connected = normal_matrix[connected].any(axis=0)
    free = np.flatnonzero(connected)[1:]
    levels = {
        0: 0.0,
        **dict(
            zip(
                free.tolist(),
                np.linalg.solve(normal_matrix[np.ix_(free, free)], rhs[free]).tolist(),
            )
        ),
    }
    return [
        (period, levels.get(index), int(normal_matrix[index, index]))
        for period, index in period_index.items()
    ]


def forecast_monthly_trend(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    min_months: int,
    horizon: int,
) -> DataFrame:
    """Fit a linear trend to each key's monthly means and forecast ``horizon`` months past the latest month of any key.

    Keys with fewer than ``min_months`` months of data are excluded.
    """
    epoch = F.lit("1970-01-01").cast("date")
    month = (
        F.months_between(month_start(F.col(time_col)), epoch).cast("int").alias("month")
    )
    monthly_means_df = df.groupBy(key_col, month).agg(F.avg(value_col).alias("mean"))
    trends_df = checkpoint_reliably(
        monthly_means_df.groupBy(key_col).agg(
            F.count("*").cast("int").alias("months_fitted"),
            F.max("month").alias("last_month"),
            F.regr_slope("mean", "month").alias("slope"),
            F.regr_intercept("mean", "month").alias("intercept"),
        )
    )
    latest_month = trends_df.agg(F.max("last_month")).first()[0] or 0
    future_df = trends_df.filter(F.col("months_fitted") >= min_months).withColumn(
        "month",
        F.explode(
            F.sequence(F.lit(latest_month + 1), F.lit(latest_month + horizon), F.lit(1))
        ),
    )
    return future_df.select(
        key_col,
        F.add_months(epoch, "month").alias("month_start"),
        (F.col("intercept") + F.col("slope") * F.col("month")).alias("forecast"),
        "months_fitted",
    )
