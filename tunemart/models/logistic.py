"""Logistic regression models: fitted with Spark ML, saved as coefficients, and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.session import materialize_measuring
from tunemart.storage.records import RecordLog

REG_PARAM = 0.01
SCORE_BINS = 10_000
# Floating-point sums across partitions vary slightly between runs; rounding makes the model reproducible.
DECIMALS = 8


@dataclass(frozen=True)
class LogisticModel:
    """A binary classifier whose log odds are `intercept` plus the weighted sum of its feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit to a boolean label. If either class is missing, fit only an intercept from the smoothed base rate."""
        train_df, class_counts = materialize_measuring(
            examples.select(
                *feature_cols, F.col(label_col).cast("double").alias("label")
            ),
            yes=F.expr("count_if(label = 1)"),
            no=F.expr("count_if(label = 0)"),
        )
        if not (class_counts["yes"] and class_counts["no"]):
            return cls(
                math.log((class_counts["yes"] + 1) / (class_counts["no"] + 1)), {}
            )
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        model = GeneralizedLinearRegression(
            family="binomial", regParam=REG_PARAM, tol=1e-4
        ).fit(vectors)
        intercept, *weights = (
            round(float(value), DECIMALS)
            for value in (model.intercept, *model.coefficients)
        )
        return cls(intercept, dict(zip(feature_cols, weights, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LogisticModel:
        """Load the latest model saved in `model_dir`."""
        saved = RecordLog(spark, f"{model_dir}/coefficients").latest()
        if saved is None:
            raise FileNotFoundError(f"no model has been saved in {model_dir}")
        return cls(**saved)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in `model_dir`."""
        RecordLog(spark, f"{model_dir}/coefficients").add(asdict(self))

    def probability(self) -> Column:
        """Return an expression for the positive-class probability. Requires the model's feature columns."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for a binary classifier. `auc` is None unless both classes are present."""

    rows: int
    positives: int
    mean_score: float | None
    auc: float | None


def evaluate_scores(
    predictions: DataFrame, score_col: str, label_col: str
) -> ClassificationMetrics:
    """Evaluate scores in [0, 1] using a fixed-size histogram. Scores in the same bin count as ties for AUC."""
    score_bin = F.floor(F.col(score_col) * SCORE_BINS)
    histogram = predictions.groupBy(score_bin).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum(score_col)
    )
    positives = negatives = u_statistic = score_sum = 0
    for _, bin_positives, bin_negatives, bin_sum in sorted(histogram.collect()):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        score_sum = score_sum + bin_sum
    row_count = positives + negatives
    auc = u_statistic / (positives * negatives) if positives and negatives else None
    return ClassificationMetrics(
        row_count, positives, score_sum / row_count if row_count else None, auc
    )
