"""Predict whether a sale is paid by card rather than cash."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    exp,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    rint,
    zeroifnull,
)

from saleslake.functions.times import is_weekend
from saleslake.schema import CARD, CASH
from saleslake.sources.scratch import ScratchFolder, materialize

# Pseudo-count added to both labels for each feature combination. It keeps the coefficients
# finite when only one payment method occurs.
_REGULARIZATION = 0.001

# Strength of the prior that shrinks each truck's offset towards 0, equivalent to about 16 sales.
_TRUCK_PRIOR = 4.0

# Clipping the log-odds keeps every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 9.0


@dataclass(frozen=True)
class CardModel:
    """A fleet-wide logistic regression with a log-odds offset for each known truck."""

    intercept: float
    weights: dict[str, float]
    truck_leans: DataFrame

    def score(self, sales: DataFrame) -> DataFrame:
        """Add a `card_probability` column. Unknown trucks fall back to the fleet-wide model."""
        log_odds = _fleet_log_odds(self.intercept, self.weights) + zeroifnull("_lean")
        joined = sales.join(self.truck_leans, "truck_id", "left")
        return joined.select(
            *sales.columns, _probability(log_odds).alias("card_probability")
        )


def fit_card_model(sales: DataFrame) -> CardModel:
    """Fit the model in two scans of the sales whose payment method is exactly `card` or `cash`.

    Features are discretised, so the first scan aggregates any number of sales into a few thousand
    weighted rows for the regression. The second fits each truck's offset with one Newton step on
    the residuals.
    """
    train_df = sales.where(F.col("payment_method").isin(CARD, CASH))
    train_df = train_df.withColumn(
        "_by_card", (F.col("payment_method") == CARD).cast("int")
    )
    intercept, weights = _fit_fleet(train_df)
    expected = F.col("_expected")
    offset = F.sum(F.col("_by_card") - expected) / (
        F.sum(expected * (1 - expected)) + _TRUCK_PRIOR
    )
    scored = train_df.withColumn(
        "_expected", _probability(_fleet_log_odds(intercept, weights))
    )
    truck_offsets = materialize(scored.groupBy("truck_id").agg(offset.alias("_lean")))
    return CardModel(intercept, weights, truck_offsets)


def _features() -> dict[str, Column]:
    """Build the features, multiplied by the card reader flag as none matters without a reader."""
    has_reader = zeroifnull(F.col("has_card_reader").cast("double"))
    base_features = {
        "log_amount": rint(log1p(F.abs("total")) * 5) / 5,
        "no_amount": zeroifnull("total") == 0,
        # Sales continue past midnight, so the trading day starts at 05:00.
        "lateness": pmod(hour("sold_at") - 5, lit(24)),
        "weekend": is_weekend("sold_at"),
        "rating": F.col("fsa_rating"),
        "no_rating": isnull("fsa_rating"),
    }
    interactions = {
        name: has_reader * zeroifnull(col.cast("double"))
        for name, col in base_features.items()
    }
    return {"reader": has_reader, **interactions}


def _fit_fleet(train_df: DataFrame) -> tuple[float, dict[str, float]]:
    features = _features()
    label_counts = train_df.groupBy(
        *(col.alias(name) for name, col in features.items())
    ).agg(
        array(F.sum(1 - F.col("_by_card")), F.sum("_by_card")).alias("sales_by_label")
    )
    examples = label_counts.select(
        array(*features).alias("values"),
        posexplode("sales_by_label").alias("label", "sales"),
    )
    with ScratchFolder(train_df.sparkSession) as scratch:
        examples, metrics = scratch.materialize_measured(examples, rows=count("*"))
        if not metrics["rows"]:
            return 0.0, {}
        weighted = examples.withColumns(
            {
                "features": array_to_vector("values"),
                "weight": F.col("sales") + _REGULARIZATION,
            }
        )
        model = LogisticRegression(weightCol="weight", maxIter=50, tol=1e-5).fit(
            weighted
        )
    return model.intercept, dict(
        zip(features, map(float, model.coefficients.toArray()))
    )


def _fleet_log_odds(intercept: float, weights: dict[str, float]) -> Column:
    features = _features()
    return sum(
        (features[name] * weight for name, weight in weights.items()), lit(intercept)
    )


def _probability(log_odds: Column) -> Column:
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return 1 / (1 + exp(-clipped))
