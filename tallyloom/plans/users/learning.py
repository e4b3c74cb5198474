"""Machine learning models trained on date lists: return prediction and user segmentation."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import total, sum_if
from tallyloom.functions.bits import (
    TOP_BIT,
    ACTIVITY_WINDOW_DAYS,
    bit_string,
    build_activity_mask,
    filter_mask_by_age,
)
from tallyloom.functions.periods import shift_period
from tallyloom.operators.clustering import fit_kmeans
from tallyloom.plans.users.model import DATE_LIST_COLUMN
from tallyloom.sources.scratch import materialize

HORIZON_DAYS = 7

# Initial clusters bucket users by active days. Inclusive upper bounds of all but the last bucket.
_ACTIVITY_BANDS = (2, 6, 14)
_FEATURE_COLUMNS = ("active_days", "recent_days", "idle_days", "known_days")


def predict_return_probabilities(user_date_lists: DataFrame, day: date) -> DataFrame:
    """Predict each existing user's probability of being active in the week after ``day``.

    A logistic regression is trained on the latest week whose labels are known on ``day``. Later
    dates only populate ``returned``, the ground truth for evaluation.
    """
    date_lists = materialize(user_date_lists)
    probability = _fit_return_model(
        _build_activity_features(date_lists, shift_period(day, -HORIZON_DAYS))
    )
    return _build_activity_features(date_lists, day).select(
        "user_id", "active_days", "returned", probability.alias("probability")
    )


def _build_activity_features(date_lists: DataFrame, day: date) -> DataFrame:
    """Build day-count features and the ``returned`` label for users seen on or before ``day``."""
    mask, as_of_date = F.col("mask"), F.lit(day)

    def capped_days_since(start_date: Column) -> Column:
        return F.least(F.datediff(as_of_date, start_date), F.lit(ACTIVITY_WINDOW_DAYS))

    def is_within_horizon(active_date: Column) -> Column:
        return F.datediff(active_date, as_of_date).between(1, HORIZON_DAYS)

    existing_users = date_lists.filter(
        F.array_min(DATE_LIST_COLUMN) <= as_of_date
    ).withColumn("mask", build_activity_mask(DATE_LIST_COLUMN, as_of_date))
    return existing_users.select(
        "user_id",
        F.bit_count(mask).alias("active_days"),
        F.bit_count(filter_mask_by_age(mask, 0, HORIZON_DAYS - 1)).alias("recent_days"),
        capped_days_since(
            F.array_max(F.filter(DATE_LIST_COLUMN, lambda d: d <= as_of_date))
        ).alias("idle_days"),
        capped_days_since(F.array_min(DATE_LIST_COLUMN)).alias("known_days"),
        F.exists(DATE_LIST_COLUMN, is_within_horizon).alias("returned"),
    )


def _fit_return_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the smoothed base rate if the labels do not vary. Users with identical features
    and labels are aggregated into one weighted example. Feature values are at most 30, so the
    optimiser iterates over a few thousand rows regardless of the number of users.
    """
    features = {f"log_{name}": F.log1p(name) for name in _FEATURE_COLUMNS}
    weighted_df = materialize(examples.groupBy(*_FEATURE_COLUMNS, "returned").count())
    n_users, n_returned = weighted_df.agg(
        total("count"), sum_if(F.col("returned"), "count")
    ).first()
    if n_returned in (0, n_users):
        return F.lit((n_returned + 1) / (n_users + 2))
    labelled_df = weighted_df.withColumns(
        {**features, "label": F.col("returned").cast("double")}
    )
    training_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = LogisticRegression(weightCol="count", regParam=1 / n_users, tol=1e-4).fit(
        training_df
    )
    terms = (
        f * float(w) for f, w in zip(features.values(), model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def cluster_users_by_activity(user_date_lists: DataFrame, day: date) -> DataFrame:
    """Cluster the users active in the 30 days ending on ``day`` into four segments with k-means.

    The model is fitted on distinct activity patterns weighted by user count, then applied to each
    user as a column expression. Even a pattern shared by most users is only one training row.
    """
    mask = F.col("mask")
    day_offsets = F.sequence(F.lit(0), F.lit(ACTIVITY_WINDOW_DAYS - 1))
    active_offsets = F.filter(
        day_offsets, lambda offset: F.getbit(mask, TOP_BIT - offset) == 1
    )
    masks = user_date_lists.select(
        "user_id", build_activity_mask(DATE_LIST_COLUMN, F.lit(day)).alias("mask")
    )
    active_users = materialize(masks.filter(mask != 0))
    patterns = active_users.groupBy(mask).agg(
        F.count("*").alias("weight"), active_offsets.alias("ones")
    )
    initial_cluster = sum(
        (F.bit_count(mask) > bound).cast("int") for bound in _ACTIVITY_BANDS
    )
    model = fit_kmeans(
        materialize(patterns),
        initial_cluster,
        len(_ACTIVITY_BANDS) + 1,
        ACTIVITY_WINDOW_DAYS,
    )
    pattern = F.substring(bit_string(mask), 1, ACTIVITY_WINDOW_DAYS).alias("pattern")
    return model.assign(active_users.withColumn("ones", active_offsets)).select(
        "user_id", pattern, "segment", "distance"
    )
