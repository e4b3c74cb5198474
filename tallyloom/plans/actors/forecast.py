"""Forecast each actor's mean rating for the next year.

The model is linear in the latest yearly mean and the career mean. The career mean is weighted by
its number of ratings, so the regression learns how much to shrink short careers towards the
global mean.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.statistics import fit_least_squares
from tallyloom.plans.actors.model import ACTOR_KEYS, mean_rating
from tallyloom.sources.scratch import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

# Number of ratings at which the career mean gets half of its maximum weight.
_SHRINKAGE_PRIOR_COUNT = 3
_FEATURES = ("last_rating", "trust", "trusted_career_rating")


def forecast_ratings(actor_years: DataFrame, year: int) -> DataFrame:
    """Predict ratings in ``year`` for all previously rated actors, training only on earlier years.

    Each rated year is a training example whose target is the mean rating of the actor's next rated
    year. Falls back to the career mean if there are too few examples to fit the model.
    ``actual_rating`` is included for evaluation.
    """
    actor_window = Window.partitionBy(*ACTOR_KEYS).orderBy("year")
    n_ratings, rating_sum = (
        F.sum(name).over(actor_window) for name in ("n_ratings", "rating_sum")
    )
    rated_years = actor_years.filter((F.col("n_ratings") > 0) & (F.col("year") <= year))
    features = materialize(
        rated_years.select(
            *ACTOR_KEYS,
            "year",
            mean_rating().alias("last_rating"),
            (n_ratings / (n_ratings + _SHRINKAGE_PRIOR_COUNT)).alias("trust"),
            (rating_sum / (n_ratings + _SHRINKAGE_PRIOR_COUNT)).alias(
                "trusted_career_rating"
            ),
            F.lead("year", default=year).over(actor_window).alias("next_year"),
            F.lead(mean_rating()).over(actor_window).alias("next_rating"),
        ).filter(F.col("year") < year)
    )
    fit = fit_least_squares(
        features.filter(F.col("next_year") < year), _FEATURES, "next_rating"
    )
    predicted = F.coalesce(
        fit.predict(), F.col("trusted_career_rating") / F.col("trust")
    )
    clamped = F.least(
        F.greatest(predicted, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return features.filter(F.col("next_year") == year).select(
        *ACTOR_KEYS,
        "last_rating",
        F.col("next_rating").alias("actual_rating"),
        clamped.alias("predicted_rating"),
    )
