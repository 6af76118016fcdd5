"""Similarity thresholds, similarity bands and evaluation metrics."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CANDIDATE_THRESHOLD = 0.80
TUNED_THRESHOLD = 0.90

# Scores are fixed-point cosine similarities (scaled by 10**9), so summation order cannot break ties.
PERFECT_SCORE = 10**9


@dataclass(frozen=True)
class SimilarityBand:
    """A half-open similarity interval, ``[low, high)``."""

    low: float
    high: float

    @property
    def caption(self) -> str:
        """The interval label used in reports."""
        return f"[{self.low}, {self.high})"

    def holds(self, similarity: Column) -> Column:
        """Check whether ``similarity`` is within the band."""
        return (similarity >= self.low) & (similarity < self.high)


# Bands shared by all quality reports. The last upper bound exceeds 1 to include perfect scores.
BANDS = (
    SimilarityBand(0.75, 0.85),
    SimilarityBand(0.85, 0.90),
    SimilarityBand(0.90, 1.01),
)


def score_to_similarity(score: Column | str) -> Column:
    """Convert a score to the reported cosine similarity, rounded half-even to three decimals."""
    return F.bround(score, -6) / PERFECT_SCORE


def cosine_lower_bound(threshold: float) -> float:
    """Return a lower bound on the cosine similarities that round up to ``threshold``."""
    return max(threshold - 0.000501, 0.0)


def f1_score(
    num_true_positives: Column, num_predicted: Column, num_actual: Column
) -> Column:
    """Compute the F1 score, or null if there are no predicted or actual positives."""
    return F.try_divide(2 * num_true_positives, num_predicted + num_actual)


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Compute the Wilson score interval for a proportion. Both bounds are null for zero trials."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + z * z / 4
    )
    low = (centre - margin) / (trials + z * z)
    high = (centre + margin) / (trials + z * z)
    return F.when((trials > 0) & (successes == 0), 0.0).otherwise(low), high
