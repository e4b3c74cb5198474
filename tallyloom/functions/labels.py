"""Bucket numeric scores into class labels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


@dataclass(frozen=True)
class ScoreBuckets:
    """A mapping from score ranges to labels.

    ``above`` maps each label to the threshold a score must exceed, in descending order. Scores that
    exceed no threshold are labeled ``lowest``.
    """

    above: Mapping[str, float]
    lowest: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels, from highest to lowest."""
        return (*self.above, self.lowest)

    def label(self, score: Column) -> Column:
        """Return the label for a score as rounded by :func:`round_score`, or null if it is null."""
        # Offsetting each threshold by half a rounding step is equivalent to rounding, and faster.
        half_step = 0.5 * 10**-SCORE_DECIMALS
        label = F.when(score.isNull(), F.lit(None).cast("string"))
        for name, threshold in self.above.items():
            label = label.when(score >= threshold + half_step, name)
        return label.otherwise(self.lowest)


def round_score(score: Column) -> Column:
    """Round a mean to remove floating-point noise that depends on summation order."""
    return F.round(score, SCORE_DECIMALS)
