"""Device category prediction for impressions.

The baseline, the most frequent category per operating system, handles most cases. Naive Bayes over
the OS, mobile flag, bandwidth group and creative size handles more, and is used if it clearly
outperforms the baseline on the validation set. Both models are count-based lookup tables joined to
the input, so they cover every OS, feature value and category regardless of cardinality.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    when,
)

from adweir.models import features
from adweir.schema import KEY
from adweir.sources.scratch import materialize

CATEGORY_COLUMN = "devicecategory"

# Columns highly correlated with these are excluded because naive Bayes would double-count them.
DEVICE_FEATURES = ["osid", "mobiledevice", "bandwidthgroupid", "creativesize"]

# Smoothing pseudocount per category, spread according to the overall feature value distribution.
_PRIOR_PSEUDOCOUNT = 4.0


@dataclass(frozen=True)
class DeviceModel:
    """The most frequent category overall and per OS, plus log lifts per feature value (``evidence``)."""

    usual: str | None
    usual_by_system: DataFrame
    evidence: DataFrame | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category``, which is null only if the training data was empty."""
        prediction = col("by_clues").alias("predicted_category")
        return self._with_guesses(df).select(*df.columns, prediction)

    def tuned(self, counts: DataFrame) -> DeviceModel:
        """Fall back to the baseline unless naive Bayes beats it beyond chance on the weighted rows."""
        is_bayes_correct, is_baseline_correct = (
            col(name) == col(CATEGORY_COLUMN) for name in ("by_clues", "by_system")
        )
        disagreements = self._with_guesses(counts).filter(
            is_bayes_correct != is_baseline_correct
        )
        win_weight = when(is_bayes_correct, col("weight"))
        wins, total = disagreements.agg(F.sum(win_weight), F.sum("weight")).first()
        return (
            self
            if wins and 2 * wins - total > total**0.5
            else replace(self, evidence=None)
        )

    def _with_guesses(self, df: DataFrame) -> DataFrame:
        baseline = coalesce("usual", lit(self.usual).cast("string"))
        predictions = df.join(self.usual_by_system, "osid", "left").withColumn(
            "by_system", baseline
        )
        if self.evidence is None:
            return predictions.withColumn("by_clues", col("by_system"))
        bayes_predictions = materialize(
            _predict_categories(df, self.evidence), "likeliest-categories"
        )
        predictions = predictions.select("*", _feature_tokens()).join(
            bayes_predictions, "tokens", "left"
        )
        return predictions.withColumn("by_clues", coalesce("likeliest", "by_system"))


def is_labelled() -> Column:
    """Return true if the device category is neither null nor empty."""
    return coalesce(col(CATEGORY_COLUMN) != "", lit(False))


def fit_device_model(train_df: DataFrame) -> DeviceModel:
    """Fit the device model on labelled rows.

    A single pass counts rows per distinct feature combination, and all fitting uses those counts.
    """
    counts = materialize(
        train_df.groupBy(
            *DEVICE_FEATURES,
            CATEGORY_COLUMN,
            features.is_validation_row().alias("is_tuning"),
        ).agg(count("*").alias("weight")),
        "device-combinations",
    )
    weight = F.sum("weight").alias("weight")
    top_category = _argmax_category(col("weight")).alias("usual")
    top_category_by_os = (
        counts.groupBy("osid", CATEGORY_COLUMN)
        .agg(weight)
        .groupBy("osid")
        .agg(top_category)
    )
    model = DeviceModel(
        counts.groupBy(CATEGORY_COLUMN).agg(weight).agg(top_category).first()[0],
        materialize(top_category_by_os, "usual-categories"),
        materialize(
            _compute_log_lifts(counts.filter("NOT is_tuning")), "device-evidence"
        ),
    )
    return model.tuned(counts.filter("is_tuning"))


def predict_device(impressions: DataFrame) -> DataFrame:
    """Train on labelled rows before the last week and predict the category of all remaining rows."""
    is_training = features.is_before_last_week(impressions) & is_labelled()
    model = fit_device_model(impressions.filter(is_training))
    inference_df = impressions.filter(~is_training).select(
        *KEY, CATEGORY_COLUMN, *DEVICE_FEATURES
    )
    return model.predict(inference_df).select(
        *KEY, col(CATEGORY_COLUMN).alias("actual_category"), "predicted_category"
    )


def _compute_log_lifts(counts: DataFrame) -> DataFrame:
    """Compute the log ``lift`` of each observed (value, category) pair relative to a zero count."""
    feature_values = counts.select(
        posexplode(_feature_tokens()).alias("clue", "token"), CATEGORY_COLUMN, "weight"
    )
    pair_counts = feature_values.groupBy("clue", "token", CATEGORY_COLUMN).agg(
        F.sum("weight").alias("together")
    )
    total_rows = counts.agg(F.sum("weight")).first()[0] or 1
    token_frequencies = pair_counts.groupBy("token").agg(
        (F.sum("together") / total_rows).alias("share")
    )
    category_counts = counts.groupBy(CATEGORY_COLUMN).agg(F.sum("weight").alias("size"))
    lift = log1p(col("together") / (_PRIOR_PSEUDOCOUNT * col("share")))
    return (
        pair_counts.join(token_frequencies, "token")
        .join(category_counts, CATEGORY_COLUMN)
        .withColumn("lift", lift)
    )


def _predict_categories(df: DataFrame, log_lifts: DataFrame) -> DataFrame:
    """Return the most likely category for each feature combination, ignoring unseen values."""
    candidates = (
        df.select(_feature_tokens())
        .distinct()
        .withColumn("token", explode("tokens"))
        .join(log_lifts, "token")
        .groupBy("tokens", CATEGORY_COLUMN, "size")
        .agg(F.sum("lift").alias("lift"), expr("bit_or(shiftleft(1, clue)) AS clues"))
    )
    num_known_features = bit_count(bit_or("clues").over(Window.partitionBy("tokens")))
    score = (
        log("size")
        + col("lift")
        - num_known_features * log(col("size") + _PRIOR_PSEUDOCOUNT)
    )
    scored = candidates.withColumn("score", score)
    return scored.groupBy("tokens").agg(
        _argmax_category(col("score")).alias("likeliest")
    )


def _argmax_category(score: Column) -> Column:
    return F.min(struct((-score).alias("rank"), CATEGORY_COLUMN))[CATEGORY_COLUMN]


def _feature_tokens() -> Column:
    return features.feature_tokens(DEVICE_FEATURES)
