"""Keyword sentiment of lower-cased white-space tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-token keyword lists; a negative word outweighs any positive one.
POSITIVE_WORDS = ("happy", "joyful", "love", "good", "great", "excellent")
NEGATIVE_WORDS = ("sad", "angry", "hate", "bad", "terrible", "awful")

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
ERROR = "Error"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL, ERROR)


def keyword_label(
    tokens: Column,
    positive: tuple[str, ...] = POSITIVE_WORDS,
    negative: tuple[str, ...] = NEGATIVE_WORDS,
) -> Column:
    """Negative if a token is a negative word, else Positive if one is a
    positive word, else Neutral; null tokens give null."""
    neg = F.array(*[F.lit(w) for w in negative])
    pos = F.array(*[F.lit(w) for w in positive])
    return (
        F.when(tokens.isNull(), F.lit(None).cast("string"))
        .when(F.arrays_overlap(tokens, neg), NEGATIVE)
        .when(F.arrays_overlap(tokens, pos), POSITIVE)
        .otherwise(NEUTRAL)
    )
