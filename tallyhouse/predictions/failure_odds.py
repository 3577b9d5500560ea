"""The separate effects of plan, country, channel and month on payment failure.

The log odds of failure are a baseline plus one coefficient per factor. A penalty of half the summed squared
coefficients makes the solution unique without dropping any level. Invoices are first reduced to one cell per
combination of levels, so the iterations never touch them again.

Uncleaned text can have any number of levels, so they and their coefficients stay in a table. Each step is Newton's
within a subspace of fixed size. The most frequent levels are one direction each. All other levels of a factor move
together: along their scaled gradient, along their last step (which makes this a conjugate-gradient method) and by a
common shift. Only that subspace's matrix is collected.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities.cleaning import is_invoice_failed
from tallyhouse.operators.joins import find_hot_keys, is_small, salted_lookup_join
from tallyhouse.session import materialize

MISSING_LEVEL = "(none)"
FACTORS = {
    "baseline": "'all'",
    "plan": "upper(plan_id)",
    "country": "upper(country)",
    "channel": "lower(channel)",
    "month": "date_format(invoice_date, 'yyyy-MM')",
}
MAX_DEDICATED_DIRECTIONS = 256
MAX_STEPS = 300
# Convergence threshold for each level's absolute gradient: this tolerance plus a rounding allowance per invoice.
TOLERANCE = 1e-7
_ROUNDING_ERROR_PER_INVOICE = 1e-13
_SHARED_DIRECTIONS = ("gradient / curvature", "last_step", "1D")


def fit_failure_odds(invoices: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Return the invoice count, failure count and fitted odds multiplier (``odds_factor``) per factor and level.

    Raises ``RuntimeError`` if any gradient still exceeds the tolerance after ``max_steps``.
    """
    level_cols = [
        F.coalesce(F.expr(expr), F.lit(MISSING_LEVEL)).alias(name)
        for name, expr in FACTORS.items()
    ]
    cells = materialize(
        invoices.select(
            "invoice_id",
            "plan_id",
            "country",
            "channel",
            "invoice_date",
            "final_status",
        )
        .distinct()
        .groupBy(*level_cols)
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(is_invoice_failed()).alias("failed_invoices"),
        )
        .withColumn("cell", F.monotonically_increasing_id())
        .unpivot(
            ["cell", "invoices", "failed_invoices"],
            list(FACTORS),
            "factor",
            "factor_level",
        )
    )
    levels = _initialize_coefficients(cells)
    design = _DesignMatrix(cells, levels)
    for _ in range(max_steps + 1):
        levels = materialize(design.with_derivatives(levels))
        if levels.filter(
            F.abs("gradient")
            > TOLERANCE + _ROUNDING_ERROR_PER_INVOICE * F.col("invoices")
        ).isEmpty():
            odds_factor = F.exp("coefficient").alias("odds_factor")
            return levels.select(
                "factor", "factor_level", "invoices", "failed_invoices", odds_factor
            )
        levels = design.after_step(levels)
    raise RuntimeError(f"The odds did not settle within {max_steps} steps.")


def _initialize_coefficients(cells: DataFrame) -> DataFrame:
    """Return one row per level, with the intercept set to the overall log odds and other coefficients to 0.

    The most frequent levels get the index of a dedicated search direction in ``own_direction``.
    """
    counts = [F.sum(name).alias(name) for name in ("invoices", "failed_invoices")]
    levels = materialize(cells.groupBy("factor", "factor_level").agg(*counts))
    level_hash = F.xxhash64("factor", "factor_level")
    top_levels = (
        levels.orderBy(F.desc("invoices"), level_hash)
        .select(level_hash)
        .take(MAX_DEDICATED_DIRECTIONS)
    )
    rank = F.array_position(
        F.lit([row[0] for row in top_levels]).cast("array<long>"), level_hash
    )
    initial_coef = F.expr(
        "if(factor = 'baseline', ln((failed_invoices + 1) / (invoices - failed_invoices + 1)), 0)"
    )
    return levels.withColumns(
        {
            "own_direction": F.when(rank > 0, rank - 1),
            "coefficient": initial_coef,
            "last_step": F.lit(0.0),
        }
    )


class _DesignMatrix:
    """A long-format design matrix (one row per cell and level), scanned twice per iteration."""

    _KEY = ["factor", "factor_level"]

    def __init__(self, cells: DataFrame, levels: DataFrame) -> None:
        self._cells = cells
        self._hot = None if is_small(levels) else find_hot_keys(cells, self._KEY)

    def with_derivatives(self, levels: DataFrame) -> DataFrame:
        """Add each level's ``gradient`` and ``curvature`` of the penalised negative log-likelihood."""
        terms = self._fitted_cells(levels, F.struct(*self._KEY)).select(
            "residual", "weight", F.inline("carried")
        )
        sums = terms.groupBy(*self._KEY).agg(
            F.sum("residual").alias("gradient"), F.sum("weight").alias("curvature")
        )
        penalised = {
            "gradient": F.col("gradient") + F.col("coefficient"),
            "curvature": F.col("curvature") + 1,
        }
        return levels.join(sums, self._KEY).withColumns(penalised)

    def after_step(self, levels: DataFrame) -> DataFrame:
        """Update the coefficients with one Newton step in the subspace."""
        levels = levels.withColumn("moves", _search_directions())
        fitted = self._fitted_cells(levels, F.col("moves"))
        direction_pairs = (
            fitted.selectExpr("flatten(carried) AS moves", "residual", "weight")
            # Represent the L2 penalty as one pseudo-observation per level.
            .union(levels.select("moves", "coefficient", F.lit(1.0)))
            .withColumn("row", F.explode("moves"))
            .withColumn("column", F.explode("moves"))
            .groupBy("row.direction", "column.direction")
        )
        agg_exprs = [
            "sum(weight * row.pace * column.pace)",
            "sum(residual * row.pace)",
            "max(abs(row.pace))",
        ]
        step = _compute_newton_step(
            direction_pairs.agg(*map(F.expr, agg_exprs)).collect()
        )
        step_sizes = F.from_json(F.lit(str(step.tolist())), "array<double>")
        delta = F.aggregate(
            "moves",
            F.lit(0.0),
            lambda acc, x: acc + x["pace"] * step_sizes[x["direction"]],
        )
        updates = {"coefficient": F.col("coefficient") + delta, "last_step": delta}
        return levels.withColumns(updates).drop("moves", "gradient", "curvature")

    def _fitted_cells(self, levels: DataFrame, collect_col: Column) -> DataFrame:
        """Return each cell's ``residual`` and ``weight``, with its levels' ``collect_col`` values in ``carried``."""
        lookup = levels.drop("invoices", "failed_invoices")
        if self._hot is None:
            joined = self._cells.join(F.broadcast(lookup), self._KEY)
        else:
            joined = salted_lookup_join(
                self._cells, lookup, self._KEY, "inner", "cell", self._hot
            )
        probability = (1 / (1 + F.exp(-F.sum("coefficient")))).alias("chance")
        cells = joined.groupBy("cell", "invoices", "failed_invoices")
        return cells.agg(
            probability, F.collect_list(collect_col).alias("carried")
        ).selectExpr(
            "carried",
            "invoices * chance - failed_invoices AS residual",
            "invoices * chance * (1 - chance) AS weight",
        )


def _search_directions() -> Column:
    """Return an array of a level's search directions and its component (``pace``) in each."""
    factor_index = F.array_position(F.lit(list(FACTORS)), F.col("factor")) - 1
    offset = MAX_DEDICATED_DIRECTIONS + len(_SHARED_DIRECTIONS) * factor_index

    def build_component(direction: Column, expr: str) -> Column:
        return F.struct(direction.alias("direction"), F.expr(expr).alias("pace"))

    shared = F.array(
        *[
            build_component(offset + index, expr)
            for index, expr in enumerate(_SHARED_DIRECTIONS)
        ]
    )
    return F.when(F.isnull("own_direction"), shared).otherwise(
        F.array(build_component(F.col("own_direction"), "1D"))
    )


def _compute_newton_step(entries: list) -> np.ndarray:
    """Solve for the step size along each direction, limiting coefficient changes to 1 to avoid overshooting."""
    size = MAX_DEDICATED_DIRECTIONS + len(_SHARED_DIRECTIONS) * len(FACTORS)
    hessian = np.zeros((size, size))
    gradient = np.zeros(size)
    max_components = np.zeros(size)
    for row, column, hessian_entry, gradient_entry, max_component in entries:
        hessian[row, column] = hessian_entry
        if row == column:
            gradient[row], max_components[row] = gradient_entry, max_component
    active = np.flatnonzero(hessian.diagonal())
    scale = hessian.diagonal()[active] ** -0.5
    step = np.zeros(size)
    scaled_hessian = hessian[np.ix_(active, active)] * np.outer(scale, scale)
    step[active] = (
        -scale
        * np.linalg.lstsq(
            scaled_hessian, scale * gradient[active], rcond=math.ulp(16.0)
        )[0]
    )
    max_deltas = np.abs(step) * max_components
    return step / max(
        1.0,
        max_deltas.max(),
        max_deltas[MAX_DEDICATED_DIRECTIONS:]
        .reshape(len(FACTORS), -1)
        .sum(axis=1)
        .max(),
    )
