"""Risk scoring for new orders, using models trained on historical orders.

The train/test split is by purchase date rather than random, to match production and avoid
leaking labels from the scoring period into training.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.functions.labels import flag
from parcelscope.functions.numbers import weighted_count
from parcelscope.functions.times import midnight
from parcelscope.operators.imputation import CHECKOUT_COLUMNS
from parcelscope.operators.ranks import centred_rank, value_counts, with_ranks
from parcelscope.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

SCORING_START = "2018-06-01"
THRESHOLD = 0.5

# Input columns treated as categorical rather than numeric features.
CATEGORICAL = {
    "uf_cliente",
    "uf_seller",
    "categoria_principal",
    "mes_compra",
    "dia_semana_compra",
    "tipo_pagamento",
    "flag_atraso",
}

MAX_STEPS = 2_000
ORDERS_PER_TASK = 500_000

# L2 penalty, divided by the row count so that regularisation weakens as the training set grows.
SHRINKAGE = 100.0


@dataclass(frozen=True)
class RiskModel:
    """A 0/1 label and the fact table columns that may be used to predict it."""

    label: str
    inputs: Sequence[str]

    @property
    def fact_columns(self) -> list[str]:
        """All columns that the model reads from the fact table."""
        return ["order_id", "purchase_ts", self.label, *self.inputs]


LATE_DELIVERY = RiskModel("flag_atraso", CHECKOUT_COLUMNS)
BAD_REVIEW = RiskModel(
    "flag_review_ruim",
    (
        *CHECKOUT_COLUMNS,
        *("valor_pago", "max_parcelas", "tipo_pagamento"),
        *("lead_time_dias", "atraso_dias", "flag_atraso"),
    ),
)


def score_orders(
    fact: DataFrame, model: RiskModel, start: str = SCORING_START
) -> DataFrame:
    """Train on the labelled orders purchased before ``start`` and score those on or after it.

    The model is a ridge logistic regression with balanced class weights. Every category seen in
    training gets a coefficient, and unseen categories fall back to the baseline. If the training
    set contains only one class, no model is fitted and every risk score is 0.5.
    """
    label = F.col(model.label)
    orders = _encode_features(
        materialize(fact.select(*model.fact_columns).filter(label.isNotNull())), model
    )
    is_training = F.col("purchase_ts") < midnight(start)
    pipeline = _fit(orders.filter(is_training), label)
    test_df = orders.filter(~is_training)
    scored_df = pipeline.transform(test_df) if pipeline else test_df

    # Round to six decimals to remove floating-point summation noise and keep scores reproducible.
    risk = (
        F.round(vector_to_array("probability")[1], 6) if pipeline else F.lit(THRESHOLD)
    )
    return scored_df.select(
        "order_id",
        label,
        risk.alias("risk"),
        flag(risk >= THRESHOLD).alias("predicted"),
    )


def model_quality(scores: DataFrame, label: str) -> DataFrame:
    """Return one row with the precision, recall, F1 and exact ROC AUC of the scores."""
    weight = F.col("n")
    actual = F.col(label) == 1
    predicted = F.col("value") >= THRESHOLD
    positives = weighted_count(weight, actual)
    negatives = weighted_count(weight, ~actual)
    predicted_positives = weighted_count(weight, predicted)
    true_positives = weighted_count(weight, actual & predicted)
    rank_sum = F.sum(F.when(actual, weight * centred_rank()))
    return with_ranks(value_counts(scores, ["risk"], [label])).agg(
        (positives + negatives).alias("orders"),
        positives.alias("positives"),
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, positives).alias("recall"),
        F.try_divide(2 * true_positives, predicted_positives + positives).alias("f1"),
        (0.5 + F.try_divide(rank_sum, positives.cast("double") * negatives)).alias(
            "roc_auc"
        ),
    )


def score_and_report(
    fact: DataFrame, model: RiskModel, start: str = SCORING_START
) -> DataFrame:
    """Run :func:`score_orders`, log the evaluation metrics and return the scores."""
    output_folder = create_scratch_folder(fact.sparkSession)
    with scratch_scope():
        scores = materialize(score_orders(fact, model, start), output_folder)
        metrics = model_quality(scores, model.label).first()
    log.info("Model of %s: %s", model.label, metrics.asDict())
    return scores


def _fit(orders: DataFrame, label: Column) -> PipelineModel | None:
    """Fit the pipeline on encoded orders, or return ``None`` unless both classes are present."""
    row_count, positives = orders.agg(F.count("*"), F.count_if(label == 1)).first()
    if not 0 < positives < row_count:
        return None
    levels = orders.select(F.explode("levels")).distinct().collect()
    vocabulary = sorted(level for (level,) in levels) or [""]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "levels", "kinds")
    stages = [
        vectorizer,
        VectorAssembler(inputCols=["amounts", "kinds"], outputCol="features"),
    ]

    # Partition and sort by order id so that the solver's summation order is deterministic.
    num_partitions = 1 + row_count // ORDERS_PER_TASK
    partitioned_df = orders.repartition(
        num_partitions, "order_id"
    ).sortWithinPartitions("order_id")
    class_weight = (
        row_count / 2 / F.when(label == 1, positives).otherwise(row_count - positives)
    )
    train_df = PipelineModel(stages).transform(partitioned_df)
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=SHRINKAGE / row_count,
        standardization=False,
        maxIter=MAX_STEPS,
        tol=1e-6,
    ).fit(
        train_df.select("features", label.alias("label"), class_weight.alias("weight"))
    )
    if lr_model.summary.totalIterations >= MAX_STEPS:
        raise ArithmeticError(f"The risk model did not converge in {MAX_STEPS} steps")
    return PipelineModel([*stages, lr_model])


def _encode_features(orders: DataFrame, model: RiskModel) -> DataFrame:
    """Add the categorical features as ``levels`` and the numeric features as ``amounts``.

    Each numeric input contributes its asinh transform, which compresses long tails, the square of
    that value and a missing-value indicator. The encoding uses no statistics from other rows.
    """
    categorical_cols, numeric_cols = [], []
    for name in model.inputs:
        if name in CATEGORICAL:
            categorical_cols.append(
                F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            )
        else:
            scaled = F.coalesce(F.asinh(F.col(name).cast("double")), F.lit(0.0))
            numeric_cols += [
                scaled,
                scaled * scaled,
                F.col(name).isNull().cast("double"),
            ]
    encoded_df = orders.select(
        "*",
        F.array(*categorical_cols).cast("array<string>").alias("levels"),
        array_to_vector(F.array(*numeric_cols).cast("array<double>")).alias("amounts"),
    )
    size_hint = VectorSizeHint(
        inputCol="amounts", size=len(numeric_cols), handleInvalid="optimistic"
    )
    return size_hint.transform(encoded_df)
