"""A customer risk-rating classifier trained on the cleaned customer master.

Spark ML, distributed end to end: features are assembled from cleaned
columns, the forest is trained with Spark's tree learner, and predictions are
a batch transform. Customer IDs and names are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("LOW", "MEDIUM", "HIGH")
HASHED_WIDTH = 256
CATEGORICAL = ("kyc_status_clean", "city", "state")
NUMERIC = (
    "credit_limit_d",
    "outstanding_d",
    "utilisation",
    "onboarding_age_days",
    "is_valid_pan",
    "is_valid_gst",
    "is_valid_phone",
    "is_valid_pin",
)


def customer_features(customers: DataFrame) -> DataFrame:
    """Numeric and categorical features from cleaned customer columns (nulls made explicit)."""
    limit = F.col("credit_limit").cast("double")
    outstanding = F.col("outstanding").cast("double")
    return customers.withColumns(
        {
            "credit_limit_d": F.coalesce(limit, F.lit(-1.0)),
            "outstanding_d": F.coalesce(outstanding, F.lit(-1.0)),
            "utilisation": F.coalesce(F.when(limit > 0, outstanding / limit), F.lit(-1.0)),
            "onboarding_age_days": F.coalesce(
                F.datediff(F.lit("2025-07-31").cast("date"), "onboarding_date_clean").cast("double"), F.lit(-1.0)
            ),
            **{c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in CATEGORICAL},
            **{c: F.col(c).cast("double") for c in ("is_valid_pan", "is_valid_gst", "is_valid_phone", "is_valid_pin")},
        }
    )


def build_pipeline(num_trees: int = 60, max_depth: int = 6, seed: int = 7) -> Pipeline:
    # Hashed, so that any number of city and state spellings fits without a list of them.
    hasher = FeatureHasher(inputCols=list(CATEGORICAL), outputCol="hashed", numFeatures=HASHED_WIDTH)
    label = StringIndexer(inputCol="risk_rating", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=[*NUMERIC, "hashed"], outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    return Pipeline(stages=[hasher, label, assembler, forest])


def decode(model, predictions: DataFrame) -> DataFrame:
    label_stage = model.stages[1]
    return IndexToString(inputCol="prediction", outputCol="predicted_risk", labels=label_stage.labels).transform(predictions)


def held_out(customers: DataFrame) -> object:
    """The evaluation fifth: customers whose key ends in 0 or 1."""
    return F.upper("customer_id").rlike("[01]$")


def train_and_evaluate(labelled: DataFrame, **params):
    """Fit on all but the held-out fifth; return (model, one-row report of accuracy vs majority share)."""
    feats = customer_features(labelled)
    test_mask = held_out(labelled)
    train, test = feats.where(~test_mask), feats.where(test_mask)
    model = build_pipeline(**params).fit(train)
    scored = decode(model, model.transform(test))
    majority = test.groupBy("risk_rating").count().agg(F.max("count")).scalar()
    report = scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg((F.col("predicted_risk") == F.col("risk_rating")).cast("double")).alias("held_out_accuracy"),
    ).withColumn("majority_share", majority / F.col("held_out_rows"))
    return model, report


def train_on_all(labelled: DataFrame, **params):
    """Fit on every labelled customer, for predicting once the held-out report is known."""
    return build_pipeline(**params).fit(customer_features(labelled))


def predict(model, customers: DataFrame) -> DataFrame:
    return decode(model, model.transform(customer_features(customers))).select("customer_id", "predicted_risk")
