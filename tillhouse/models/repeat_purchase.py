"""Predict the probability that a customer makes a repeat purchase."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.buyers import filter_purchases
from tillhouse.sources.scratch import materialize

# Days added to a customer's tenure as smoothing, so that a single purchase yesterday doesn't imply daily purchases.
TENURE_PRIOR_DAYS = 30
# Coefficients are rounded because further digits only reflect the nondeterministic summation order across tasks.
WEIGHT_DECIMALS = 6


def predict_repeat_purchases(
    lines: DataFrame, as_of: date, horizon_days: int = 92
) -> DataFrame:
    """Predict each customer's ``probability`` of purchasing within the horizon, using only lines before ``as_of``.

    Trains a logistic regression on customer snapshots from two earlier dates with known outcomes:
    one horizon ago (the most recent available) and one year ago (the same season).
    """
    purchases = filter_purchases(lines).filter(F.col("invoice_date") < as_of)
    invoices = purchases.select("customer_id", "invoice_date", "invoice_no").distinct()
    training_dates = {
        as_of - timedelta(horizon_days),
        as_of - timedelta(max(horizon_days, 365)),
    }
    profiles = materialize(
        _build_customer_profiles(
            invoices, [as_of, *sorted(training_dates)], horizon_days
        )
    )
    log_odds = _fit_log_odds(profiles.filter(F.col("seen_on") < as_of))
    return profiles.filter(F.col("seen_on") == as_of).select(
        "customer_id",
        "recency_days",
        "invoices",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _build_customer_profiles(
    invoices: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build customer features as of each snapshot date, labeled by whether a purchase followed within the horizon."""
    age = F.datediff("seen_on", "invoice_date")
    invoice_snapshots = (
        invoices.withColumn("seen_on", F.explode(F.lit(snapshot_dates)))
        .groupBy("customer_id", "seen_on", "invoice_no")
        .agg(
            F.min(F.when(age > 0, age)).alias("age"),
            F.max(age).alias("first_age"),
            F.bool_or(age.between(1 - horizon_days, 0)).alias("in_horizon"),
        )
    )
    profiles = invoice_snapshots.groupBy("customer_id", "seen_on").agg(
        F.min("age").alias("recency_days"),
        F.max("first_age").alias("tenure_days"),
        F.count("age").alias("invoices"),
        F.count_if(F.col("age") <= horizon_days).alias("last_horizon"),
        F.count_if(F.col("age") <= 365).alias("last_year"),
        F.bool_or("in_horizon").cast("double").alias("label"),
    )
    return profiles.filter(F.col("invoices") > 0)


def _feature_columns() -> list[Column]:
    purchase_rate = F.col("invoices") / (F.col("tenure_days") + TENURE_PRIOR_DAYS)
    missed_purchases = F.col("recency_days") * purchase_rate
    return [
        F.log(purchase_rate),
        *map(F.log1p, ["recency_days", missed_purchases, "last_horizon", "last_year"]),
    ]


def _fit_log_odds(examples: DataFrame) -> Column:
    """Return the fitted log-odds expression, falling back to the smoothed base rate if either class is missing."""
    positives, negatives = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (positives and negatives):
        return F.log(F.lit((positives + 1) / (negatives + 1)))
    training_df = examples.select(
        "label", array_to_vector(F.array(*_feature_columns())).alias("features")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df)
    intercept, *weights = (
        round(float(value), WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * feature for weight, feature in zip(weights, _feature_columns())),
        F.lit(intercept),
    )
