"""Star rating validation and sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.schema import STAR_RATINGS

POSITIVE = "positive"
NEGATIVE = "negative"

# Thresholds for the two sentiment classes, both inclusive.
MIN_POSITIVE_STARS = 4
MAX_NEGATIVE_STARS = 2


def sentiment(
    rating: Column,
    min_positive: int = MIN_POSITIVE_STARS,
    max_negative: int = MAX_NEGATIVE_STARS,
) -> Column:
    """Map a rating to its sentiment class; null if it is null or between the thresholds."""
    return F.when(rating >= min_positive, POSITIVE).when(
        rating <= max_negative, NEGATIVE
    )


def is_valid_rating(rating: Column) -> Column:
    """Return whether the rating is one to five stars; false for null."""
    return rating.isNotNull() & rating.between(min(STAR_RATINGS), max(STAR_RATINGS))
