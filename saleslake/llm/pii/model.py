"""Learn which candidates are personal data, and how sure to be before redacting them."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    exp,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from saleslake.functions.columns import computed_once
from saleslake.llm.documents import KEY, key_columns, text_or_empty
from saleslake.llm.pii.boosting import (
    Tree,
    fit_trees,
    logistic,
    margin_sql,
    predict_margins,
    platt_scaling,
)
from saleslake.llm.pii.candidates import KINDS, find_candidate_spans
from saleslake.llm.pii.features import features
from saleslake.sources.scratch import ScratchFolder

# One in three labelled texts is held out from training and used for calibration.
_CALIBRATION_EVERY = 3


@dataclass(frozen=True)
class BoostingConfig:
    """Training parameters. `sample_rows` caps the labelled candidates collected to the driver.

    Each kind's threshold is the lowest probability, no less than `min_probability`, that achieves
    the target `precision` on the held-out candidates.
    """

    sample_rows: int = 20_000
    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    precision: float = 0.97
    min_probability: float = 0.5


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a decision threshold for each kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Score each candidate, adding its calibrated `probability` and a `selected` flag."""
        feature_columns = features()
        margin = expr(
            margin_sql(self.trees, [f"features.{name}" for name in feature_columns])
        )
        probability = 1 / (1 + exp(-(margin * self.slope + self.intercept)))
        threshold = coalesce(
            *(
                when(col("kind") == kind, cutoff)
                for kind, cutoff in self.thresholds.items()
            )
        )
        feature_struct = struct(
            *(column.alias(name) for name, column in feature_columns.items())
        )
        return (
            candidates.withColumn("features", computed_once(feature_struct))
            .withColumn("probability", computed_once(probability))
            .withColumn("selected", col("certain") | (col("probability") >= threshold))
            .drop("features")
        )


def train_pii_model(
    examples: DataFrame, config: BoostingConfig = BoostingConfig()
) -> PiiModel:
    """Fit a model to rows of `doc_id`, `text` and labelled `spans` of (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches a labelled span. Texts without PII, whose spans
    are empty or null, supply hard negatives. If a kind is absent from the held-out texts, only its
    `certain` candidates are ever selected.
    """
    feature_matrix, labels, held_out = _labelled_candidates(
        examples, config.sample_rows
    )
    if not labels[~held_out].any() or labels[~held_out].all():
        raise ValueError("The examples must hold both personal data and look-alikes")
    trees = fit_trees(
        feature_matrix[~held_out],
        labels[~held_out],
        config.trees,
        config.depth,
        config.learning_rate,
    )
    feature_matrix, labels = feature_matrix[held_out], labels[held_out]
    margin = predict_margins(trees, feature_matrix)
    slope, intercept = platt_scaling(margin, labels)
    probabilities = logistic(margin * slope + intercept)
    kind_masks = {
        kind: feature_matrix[:, list(features()).index(f"is_{kind}")] == 1
        for kind in KINDS
    }
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], config)
        for kind, mask in kind_masks.items()
    }
    return PiiModel(trees, slope, intercept, thresholds)


def _labelled_candidates(examples: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Collect the feature matrix, labels and held-out mask for a sample of candidates."""
    keys = (column.alias(name) for name, column in key_columns().items())
    span_fields = ["kind", "start", "end"]
    is_positive = exists(
        "spans",
        lambda span: struct(*(span[name].alias(name) for name in span_fields))
        == struct(*span_fields),
    )
    with ScratchFolder(examples.sparkSession) as scratch:
        texts = scratch.materialize(
            examples.select(*keys, text_or_empty().alias("text"), "spans")
        )
        sample = (
            find_candidate_spans(texts)
            .join(texts.drop("text").distinct(), KEY)
            .orderBy(xxhash64(*KEY), *span_fields)
            .limit(limit)
            .select(
                is_positive.eqNullSafe(True),
                pmod(F.hash(*KEY), lit(_CALIBRATION_EVERY)) == 0,
                *features().values(),
            )
        )
        matrix = np.array(sample.collect(), float).reshape(-1, len(sample.columns))
    return matrix[:, 2:], matrix[:, 0] == 1, matrix[:, 1] == 1


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> float:
    unique_scores = np.unique(probabilities[probabilities >= config.min_probability])
    for threshold in [
        config.min_probability,
        *(unique_scores[1:] + unique_scores[:-1]) / 2,
    ]:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= config.precision:
            return float(threshold)
    return float("inf")
