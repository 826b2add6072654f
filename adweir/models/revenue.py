"""Revenue prediction for impressions.

Prices are modelled as a product of factors such as buyer and creative size. A ridge regression on
log revenue learns those factors, and exponentiating its prediction approximates the median, which
minimises absolute error. The prediction is blended with the median for the creative size, using a
weight tuned on a validation set. No categorical value is dropped: medians are stored in a lookup
table, and the regression uses feature hashing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    percentile_approx,
    stddev,
    try_divide,
    when,
    zeroifnull,
)

from adweir.models import features
from adweir.operators.sketches import is_finite
from adweir.schema import KEY, REVENUE
from adweir.sources.scratch import materialize

logger = logging.getLogger(__name__)

PRICE_FEATURES = [
    "buyer",
    "adxaccountid",
    "devicecategory",
    "osid",
    "creativesize",
    "requestedadunitsizes",
    "adunitid",
    "countryid",
    "dealtype",
    "product",
]

# The ridge penalty is equivalent to this many pseudo-observations with zero effect.
_PRIOR_PSEUDOCOUNT = 2.0
_BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
_MAX_EXPONENT = 700.0

# Hash buckets (coefficients) per distinct feature value, capped to limit the data exchanged by
# training tasks. Colliding values share a coefficient.
_COEFFICIENTS_PER_VALUE = 32
_MOST_COEFFICIENTS = 1 << 20
_MAX_ITERATIONS = 1000

# Prior weight, in rows, for shrinking a buyer's actual-to-predicted ratio towards the global one.
_CALIBRATION_ROWS = 30


@dataclass(frozen=True)
class RevenueModel:
    """A blend of per-size medians and a regression, where ``weight`` is the regression's share."""

    overall_median: float | None
    size_medians: DataFrame
    regression: PipelineModel | None = None
    weight: float = 0.0

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_revenue``, which is null only if the training set was empty."""
        prediction = _blend_predictions(self.weight).alias("predicted_revenue")
        return self._with_estimates(df).select(*df.columns, prediction)

    def tuned(self, validation_df: DataFrame) -> RevenueModel:
        """Return a copy with the blend weight that minimises absolute error on ``validation_df``."""
        error_exprs = [
            F.sum(F.abs(_blend_predictions(weight) - col(REVENUE)))
            for weight in _BLEND_WEIGHTS
        ]
        errors = self._with_estimates(validation_df).agg(*error_exprs).first()
        _, weight = min(
            zip([error or 0.0 for error in errors], _BLEND_WEIGHTS, strict=True)
        )
        return replace(self, weight=weight)

    def _with_estimates(self, df: DataFrame) -> DataFrame:
        overall_median = lit(self.overall_median).cast("double")
        df = df.join(self.size_medians, "creativesize", "left")
        df = df.withColumn("by_size", coalesce("median", overall_median))
        if self.regression is None:
            return df.withColumn("by_factors", col("by_size"))
        return _with_regression_price(df, self.regression)


def fit_revenue_model(train_df: DataFrame) -> RevenueModel:
    """Fit and tune a revenue model. All training rows must have finite revenue."""
    # percentile_approx is exact for small groups but returns the lower middle value, so negate
    # the input to get the upper one and average the two.
    low, high = (sign * percentile_approx(sign * col(REVENUE), 0.5) for sign in (1, -1))
    median = (low / 2 + high / 2).alias("median")
    model = RevenueModel(
        overall_median=train_df.agg(median).first()[0],
        size_medians=materialize(
            train_df.groupBy("creativesize").agg(median), "size-medians"
        ),
        regression=_fit_price_regression(
            train_df.filter(~features.is_validation_row())
        ),
    )
    return model.tuned(train_df.filter(features.is_validation_row()))


def predict_revenue(impressions: DataFrame) -> DataFrame:
    """Train on priced rows before the last week and predict revenue for all remaining rows."""
    is_training = features.is_before_last_week(impressions) & is_finite(REVENUE)
    model = fit_revenue_model(impressions.filter(is_training))
    scoring_df = impressions.filter(~is_training).select(*KEY, REVENUE, *PRICE_FEATURES)
    return model.predict(scoring_df).select(
        *KEY, col(REVENUE).alias("actual_revenue"), "predicted_revenue"
    )


def estimate_buyer_revenue(impressions: DataFrame) -> DataFrame:
    """Return each buyer's logged revenue and the estimated revenue of its unpriced impressions.

    Totals require means rather than medians, so predictions are calibrated by the ratio of actual
    to predicted revenue on the buyer's priced rows, including those with zero or negative revenue.
    """
    is_priced = is_finite(REVENUE)
    predicted_price = col("by_factors")
    if regression := _fit_price_regression(impressions.filter(is_priced)):
        scored = _with_regression_price(impressions, regression)
    else:
        scored = impressions.withColumn("by_factors", lit(1.0))
    buyer_totals = materialize(
        scored.groupBy("buyer").agg(
            count("*").alias("record_count"),
            F.sum(when(is_priced, col(REVENUE))).alias("logged_revenue"),
            count_if(~is_priced).alias("unpriced_count"),
            F.sum(when(is_priced, predicted_price)).alias("typical_priced"),
            F.sum(when(~is_priced, predicted_price)).alias("typical_unpriced"),
        ),
        "buyer-revenue",
    )
    total_columns = ["logged_revenue", "typical_priced"]
    priced_count = F.sum(col("record_count") - col("unpriced_count"))
    means = buyer_totals.agg(
        *[try_divide(F.sum(name), priced_count) for name in total_columns]
    ).first()
    actual, expected = (
        zeroifnull(name) + _CALIBRATION_ROWS * lit(mean)
        for name, mean in zip(total_columns, means)
    )
    estimate = col("typical_unpriced") * try_divide(actual, expected)
    return buyer_totals.select(
        *buyer_totals.columns[:-2], estimate.alias("estimated_revenue")
    )


def _with_regression_price(df: DataFrame, regression: PipelineModel) -> DataFrame:
    scored = regression.transform(
        df.select("*", features.feature_tokens(PRICE_FEATURES))
    )
    return scored.withColumn("by_factors", exp(least("prediction", lit(_MAX_EXPONENT))))


def _fit_price_regression(df: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on distinct feature combinations, weighted by row count."""
    combinations = materialize(
        df.filter(col(REVENUE) > 0)
        .groupBy(*PRICE_FEATURES)
        .agg(count("*").alias("weight"), avg(log(REVENUE)).alias("label"))
        .select(features.feature_tokens(PRICE_FEATURES), "weight", "label"),
        "price-combinations",
    )
    row_count, label_stddev = combinations.agg(F.sum("weight"), stddev("label")).first()
    if not label_stddev:
        return None
    cardinality = (
        combinations.select(explode("tokens"))
        .agg(approx_count_distinct("col"))
        .first()[0]
    )
    num_features = min(_COEFFICIENTS_PER_VALUE * cardinality, _MOST_COEFFICIENTS)
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    ridge = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_PSEUDOCOUNT * label_stddev / row_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
    ).fit(encoder.transform(combinations))
    if ridge.summary.totalIterations >= _MAX_ITERATIONS:
        logger.warning(
            "The price regression has not converged in %d steps", _MAX_ITERATIONS
        )
    return PipelineModel([encoder, ridge])


def _blend_predictions(weight: float) -> Column:
    return weight * col("by_factors") + (1 - weight) * col("by_size")
