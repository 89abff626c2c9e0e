"""Fraud scoring model trained on analyst verdicts, as a successor to the fixed rule."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    expr,
    get,
    hour,
    lit,
    transform,
    when,
)

from weirline.folders import materialize
from weirline.functions.numbers import is_finite
from weirline.plans.fraud.rule import (
    ANY_TIME_RULE,
    with_previous_payment,
    get_latest_verdicts,
)

# Imputed for missing features. It is outside the normal range so that a tree can isolate it with a split.
_MISSING_VALUE_SENTINEL = -1e9
DEFAULT_SCORE = 0.5


def features() -> Column:
    """Build the feature vector from data available on arrival: the payment, the previous one and the time gap."""
    amount_cols = ["amount", "previous.amount"]
    feature_cols = [
        *map(col, amount_cols),
        *map(ANY_TIME_RULE.is_small, amount_cols),
        *map(ANY_TIME_RULE.is_large, amount_cols),
        expr("bigint(ts - previous.ts)"),
        hour("ts"),
    ]
    feature_array = array(*(column.cast("double") for column in feature_cols))
    return array_to_vector(
        transform(
            feature_array,
            lambda x: when(is_finite(x), x).otherwise(_MISSING_VALUE_SENTINEL),
        )
    )


def train_model(labeled_pairs: DataFrame, model_path: str, seed: int = 1) -> None:
    """Fit a random forest to payment pairs labeled by ``verdict`` and save it to ``model_path``, which must not exist."""
    training_data = labeled_pairs.select(
        features().alias("features"), col("verdict").cast("double").alias("label")
    )
    classifier = RandomForestClassifier(
        numTrees=20, maxDepth=6, featureSubsetStrategy="0.6", seed=seed
    )
    classifier.fit(training_data).save(model_path)


def with_score(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column with the saved model's fraud probability (0 to 1) for each payment pair."""
    predictions = RandomForestClassificationModel.load(model_path).transform(
        pairs.withColumn("features", features())
    )
    # A model trained without fraud examples has no probability for the positive class.
    score = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return predictions.select(*pairs.columns, score.alias("score"))


def score_latest_payments(
    payments: DataFrame, labels: DataFrame, model_path: str, test_days: int = 2
) -> DataFrame:
    """Score every payment in the last ``test_days`` calendar days with a model trained on earlier labeled payments."""
    latest_day = payments.agg(F.max("ts").cast("date")).scalar()
    pairs = materialize(
        with_previous_payment(payments)
        .withColumn(
            "held_out", datediff(latest_day, col("ts").cast("date")) < test_days
        )
        .join(get_latest_verdicts(labels), "seq", "left")
        .filter("held_out OR verdict IS NOT NULL")
    )
    train_pairs = pairs.filter("NOT held_out")
    test_pairs = pairs.filter("held_out")
    if train_pairs.isEmpty():
        scored = test_pairs.withColumn("score", lit(DEFAULT_SCORE))
    else:
        train_model(train_pairs, model_path)
        scored = with_score(test_pairs, model_path)
    return scored.select("seq", "account_id", "verdict", "score")
