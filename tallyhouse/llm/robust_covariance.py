"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

The estimate is the mean and covariance of the fixed fraction of a group's points whose covariance has the smallest
determinant, which makes it robust to outliers. It is fitted by concentration steps (C-steps): select the points closest
under the current estimate and refit on them (Rousseeuw and Van Driessen, 1999). A minimum variance per feature keeps
the matrix invertible when a feature is constant across most points (Boudt et al., 2020).

Each step is one aggregation over all points. It sums their moments in narrow distance bins and takes the closest bins
as the support, so a group's points are never sorted or collected.
"""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work import stored
from tallyhouse.operators.joins import salted_lookup_join
from tallyhouse.session import materialize

# A model is a few hundred bytes.
MAX_BROADCAST_MODELS = 50_000
_BINS_PER_LOG_UNIT = 16
_CENTRE_SQL_TEMPLATES = ("approx_percentile(x[{}], 0.5, 1000)", "avg(x[{}])")


@dataclass(frozen=True)
class McdSettings:
    """``support`` is the fraction of points to fit on; ``noise`` holds each feature's minimum standard deviation."""

    noise: Sequence[float]
    support: float = 0.6
    tolerance: float = 0.01
    max_steps: int = 50


@stored
def fit_mcd(points: DataFrame, settings: McdSettings) -> DataFrame:
    """Fit (``group``, array ``x``) rows; return each group's ``size``, ``centre``, Cholesky ``factor`` and ``log_det``.

    Runs C-steps from two initialisations, the median and the mean, until no log-determinant decreases by more than the
    tolerance, then keeps the model with the lower one. Warns if the fit has not converged after ``max_steps``.
    """
    models = materialize(_initialise_models(points, settings))
    for _ in range(settings.max_steps):
        models = materialize(
            _run_concentration_step(join_group_models(points, models), settings)
        )
        if models.filter(
            F.col("log_det") < F.col("previous_log_det") - settings.tolerance
        ).isEmpty():
            break
    else:
        warnings.warn(
            f"The covariance estimates were still improving after {settings.max_steps} steps.",
            stacklevel=3,
        )
    best_model = F.min(F.struct("log_det", "size", "centre", "factor")).alias("best")
    return models.groupBy("group").agg(best_model).select("group", "best.*")


def join_group_models(
    points: DataFrame, models: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join points to their group's models, broadcasting the models if there are few and salting large groups otherwise."""
    if models.count() <= MAX_BROADCAST_MODELS:
        return points.join(F.broadcast(models), "group", how)
    return salted_lookup_join(points, models, ["group"], how, "x")


def squared_mahalanobis_distance(n_features: int) -> Column:
    """Compute the squared Mahalanobis distance of ``x`` given ``centre`` and ``factor``, by forward substitution."""
    whitened: list[str] = []
    for row in range(n_features):
        solved_terms = "".join(
            f" - factor[{_lower_triangle_index(row, column)}] * {value}"
            for column, value in enumerate(whitened)
        )
        whitened.append(
            f"((x[{row}] - centre[{row}]{solved_terms}) / factor[{_lower_triangle_index(row, row)}])"
        )
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile for ``dof`` degrees of freedom, using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _initialise_models(points: DataFrame, settings: McdSettings) -> DataFrame:
    feature_indices = range(len(settings.noise))
    centres = [
        F.array(*[F.expr(template.format(i)) for i in feature_indices])
        for template in _CENTRE_SQL_TEMPLATES
    ]
    diagonal = [
        settings.noise[row] if row == column else 0.0
        for row, column in _cells(len(settings.noise))
    ]
    groups = points.groupBy("group").agg(
        F.count("*").alias("size"), F.array(*centres).alias("centres")
    )
    return groups.select(
        "group",
        "size",
        F.posexplode("centres").alias("start", "centre"),
        F.lit(diagonal).alias("factor"),
        F.lit(math.inf).alias("log_det"),
    )


def _run_concentration_step(
    points_with_models: DataFrame, settings: McdSettings
) -> DataFrame:
    n_features = len(settings.noise)
    model_keys = ["group", "start", "size", "previous_log_det"]
    moments = {f"m{i}": f"x[{i}]" for i in range(n_features)}
    moments |= {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _cells(n_features)}
    distance_bin = F.floor(
        F.log(squared_mahalanobis_distance(n_features) + 1e-3) * _BINS_PER_LOG_UNIT
    )
    bins = (
        points_with_models.withColumns(
            {"ring": distance_bin, "previous_log_det": F.col("log_det")}
        )
        .groupBy(*model_keys, "ring")
        .agg(
            F.count("*").alias("points"),
            *[F.expr(f"sum({term}) AS {name}") for name, term in moments.items()],
        )
    )
    # The bin that straddles the support cutoff gets a fractional weight.
    preceding_count = (
        "sum(points) OVER (PARTITION BY `group`, start ORDER BY ring) - points"
    )
    weight = F.expr(
        f"least(1, greatest(0, ({settings.support}D * size - ({preceding_count})) / points))"
    )
    means = [
        F.expr(f"sum(weight * {name}) / sum(weight * points) AS {name}")
        for name in moments
    ]
    return _factorise_covariance(
        bins.withColumn("weight", weight).groupBy(*model_keys).agg(*means),
        settings,
        model_keys,
    )


def _factorise_covariance(
    moments: DataFrame, settings: McdSettings, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Compute the centre and, row by row, the Cholesky factor of the corrected covariance from the mean moments."""
    n_features = len(settings.noise)
    # Consistency correction: truncating a normal distribution to the support fraction scales its variance by this ratio.
    cutoff = chi_squared_quantile(settings.support, n_features)
    variance_ratio = (
        _wilson_hilferty_distribution(n_features + 2).cdf(
            (cutoff / (n_features + 2)) ** (1 / 3)
        )
        / settings.support
    )
    for i, j in _cells(n_features):
        residual = f"(m{i}_{j} - m{i} * m{j}) / {variance_ratio}D" + "".join(
            f" - f{i}_{k} * f{j}_{k}" for k in range(j)
        )
        entry = (
            f"sqrt({residual} + {settings.noise[i] ** 2}D)"
            if i == j
            else f"({residual}) / f{j}_{j}"
        )
        moments = moments.withColumn(f"f{i}_{j}", F.expr(entry))
    return moments.select(
        *passthrough_columns,
        F.array(*[f"m{i}" for i in range(n_features)]).alias("centre"),
        F.array(*[f"f{i}_{j}" for i, j in _cells(n_features)]).alias("factor"),
        F.expr(" + ".join(f"2 * ln(f{i}_{i})" for i in range(n_features))).alias(
            "log_det"
        ),
    )


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation to the cube root of ``X / dof``, where X is chi-squared distributed."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _cells(n_features: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(n_features) for column in range(row + 1)]


def _lower_triangle_index(row: int, column: int) -> int:
    return row * (row + 1) // 2 + column
