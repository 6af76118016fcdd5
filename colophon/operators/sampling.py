"""Sampling for manual review. Samples depend on the seed and the data, never on row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.scores import BANDS, TUNED_THRESHOLD, SimilarityBand
from colophon.operators.profiling import filter_reviewable_name_groups
from colophon.operators.skew import skew_join
from colophon.schemas import PAIR_COLUMNS

VALIDATION_SIZE = 16
TEST_SIZE = 33
NAME_GROUP_SIZE = 100
VALIDATION_BANDS = {f"val_{band.low}": band for band in BANDS}


def random_sort_key(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a pseudo-random sort key; different salts give independent keys."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.to_json(F.struct(*columns)))


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int, seed: int, salt: str
) -> DataFrame:
    """Sample up to ``size`` rows, ordered by ``draw_no``. ``df`` must be unique on ``key``."""
    sort_keys = [random_sort_key(key, seed, salt), *key]
    sample = df.orderBy(*sort_keys).limit(size)
    return sample.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("draw_no"), "*"
    )


def exclude_used_pairs(pairs: DataFrame, used_pairs: DataFrame) -> DataFrame:
    """Anti-join ``pairs`` against ``used_pairs`` on all five pair columns."""
    return skew_join(
        pairs, used_pairs.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "anti"
    )


def draw_validation_sample(
    pairs: DataFrame, band: SimilarityBand, seed: int, size: int = VALIDATION_SIZE
) -> DataFrame:
    """Sample distinct pairs from one band. Both bounds are inclusive, so adjacent bands overlap."""
    candidates = pairs.filter(
        F.col("similarity").between(band.low, min(band.high, 1.0))
    )
    return sample_rows(
        candidates.select(*PAIR_COLUMNS).distinct(),
        PAIR_COLUMNS,
        size,
        seed,
        band.caption,
    )


def draw_test_sample(
    pairs: DataFrame,
    used_pairs: DataFrame,
    seed: int,
    threshold: float = TUNED_THRESHOLD,
    size: int = TEST_SIZE,
) -> DataFrame:
    """Sample distinct pairs at or above ``threshold``, excluding perfect matches and used pairs."""
    candidates = pairs.filter(
        SimilarityBand(threshold, 1.0).holds(F.col("similarity"))
    ).select(*PAIR_COLUMNS)
    return sample_rows(
        exclude_used_pairs(candidates, used_pairs).distinct(),
        PAIR_COLUMNS,
        size,
        seed,
        "test",
    )


def draw_name_groups(
    groups: DataFrame, seed: int, size: int = NAME_GROUP_SIZE
) -> DataFrame:
    """Sample groups of identical names uniformly, regardless of group size."""
    return sample_rows(
        filter_reviewable_name_groups(groups), ["literal"], size, seed, "name groups"
    )
