"""Odds ratios measuring each feature's effect on an outcome, holding the other features fixed.

Fits an unregularised logistic regression with Newton's method. Each iteration is one
aggregation, and it converges to machine precision in about six. Spark ML's solvers return
coefficients even when no optimum exists; the Hessian computed here detects that case.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.operators.frames import explode_rows
from parcelscope.sources.scratch import materialize

INTERCEPT = "intercept"
MAX_STEPS = 100
STEP_TOLERANCE = 1e-6
MIN_CURVATURE = 1e-12

LATENESS_FEATURES = (
    "distancia_km",
    "prazo_prometido_dias",
    "frete_total",
    "valor_produtos",
    "peso_total_g",
    "qtd_itens",
)


def odds_ratios(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Compute the odds ratio of the 0/1 ``label`` per standard deviation of each feature.

    Fits on the ``n`` rows without missing values, using balanced class weights. A constant
    feature has a ratio of 1. All ratios are null if there is no unique finite optimum, which
    happens with a single class, collinear features or linearly separable classes.
    """
    numeric_cols = (F.col(name).cast("double") for name in (label, *features))
    complete_df = materialize(df.select(*numeric_cols).dropna())
    stat_exprs = (
        F.struct(F.min(c) < F.max(c), F.avg(c), F.stddev_pop(c)) for c in features
    )
    row_count, positives, *stats = complete_df.agg(
        F.count("*"), F.sum(label), *stat_exprs
    ).first()

    ratios = dict.fromkeys([INTERCEPT, *features])
    if 0 < (positives or 0) < row_count:
        terms = {INTERCEPT: F.lit(1.0)} | {
            name: (F.col(name) - mean) / stddev
            for name, (has_variance, mean, stddev) in zip(features, stats)
            if has_variance
        }
        class_size = F.when(F.col(label) == 1, positives).otherwise(
            row_count - positives
        )
        design_df = complete_df.select(
            F.col(label).alias("y"),
            (0.5 / class_size).alias("w"),
            *(term.alias(f"x{index}") for index, term in enumerate(terms.values())),
        )
        coefficients = _maximise_likelihood(design_df, len(terms))
        if coefficients is not None:
            ratios = dict.fromkeys(ratios, 1.0) | dict(
                zip(terms, np.exp(coefficients).tolist())
            )

    return complete_df.agg(F.count("*").alias("n")).select(
        explode_rows(
            {
                "term": F.lit(term),
                "n": F.col("n"),
                "odds_ratio": F.lit(ratio).cast("double"),
            }
            for term, ratio in ratios.items()
        )
    )


def _maximise_likelihood(design_df: DataFrame, num_terms: int) -> np.ndarray | None:
    """Run Newton's method with step halving; return ``None`` if the Hessian is near-singular."""
    coefs = np.zeros(num_terms)
    best_loss = math.inf
    step = np.zeros(num_terms)
    for _ in range(MAX_STEPS):
        loss, neg_gradient, hessian = _compute_loss_derivatives(design_df, coefs + step)
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        if np.linalg.eigvalsh(hessian)[0] < MIN_CURVATURE:
            return None
        coefs = coefs + step
        best_loss = loss
        step = np.linalg.solve(hessian, neg_gradient)
        if np.abs(step).max() < STEP_TOLERANCE:
            return coefs + step
    raise ArithmeticError(f"The odds ratios did not converge in {MAX_STEPS} steps")


def _compute_loss_derivatives(
    design_df: DataFrame, coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted log loss, its negative gradient and its Hessian in one pass."""
    num_terms = len(coefs)
    upper_indices = np.triu_indices(num_terms)
    margin_sql = " + ".join(
        f"{value:.17e} * x{index}" for index, value in enumerate(coefs)
    )
    scored_df = design_df.selectExpr(
        "*", f"{margin_sql} AS margin", "1 / (1 + exp(-margin)) AS p"
    )
    loss, *derivatives = scored_df.selectExpr(
        "sum(w * (greatest(margin, 0) - y * margin + log1p(exp(-abs(margin)))))",
        *(f"sum(w * (y - p) * x{i})" for i in range(num_terms)),
        *(f"sum(w * p * (1 - p) * x{i} * x{j})" for i, j in zip(*upper_indices)),
    ).first()
    hessian = np.zeros((num_terms, num_terms))
    hessian[upper_indices] = hessian.T[upper_indices] = derivatives[num_terms:]
    return loss, np.array(derivatives[:num_terms]), hessian
