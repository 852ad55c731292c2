"""Direction labels and probability-to-signal mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerflow.functions.text import strip_unicode

# Label words read as "up" (1.0) and as "down" (0.0), after trimming and lower-casing.
UP_WORDS = ("buy", "long", "up", "positive", "bull", "increase", "1", "true")
DOWN_WORDS = ("sell", "short", "down", "negative", "bear", "decrease", "0", "false")

BUY_THRESHOLD = 0.60
SELL_THRESHOLD = 0.40


def binary_label(col: Column | str) -> Column:
    """1.0 for an up word, 0.0 for a down word, NULL for anything else (hold, -1, 1.0, '', NULL)."""
    t = F.lower(strip_unicode(col))
    return F.when(t.isin(*UP_WORDS), F.lit(1.0)).when(t.isin(*DOWN_WORDS), F.lit(0.0))


def signal_from_probability(p: Column | str, buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> Column:
    """BUY if p >= buy, else SELL if p <= sell, else HOLD; NULL probability gives NULL."""
    c = F.col(p) if isinstance(p, str) else p
    return F.when(c >= buy, "BUY").when(c <= sell, "SELL").when(c.isNotNull(), "HOLD")


def confidence(p: Column | str) -> Column:
    """Distance of the probability from a coin flip, scaled to [0, 1]."""
    c = F.col(p) if isinstance(p, str) else p
    return F.abs(c - F.lit(0.5)) * F.lit(2.0)


def sign_label(ret: Column) -> Column:
    """BUY for a positive return, SELL for zero or negative, NULL when unknown."""
    return F.when(ret > 0, "BUY").when(ret <= 0, "SELL")


def threshold_label(ret: Column, thresh: float) -> Column:
    """SELL below -thresh, else BUY above thresh; the dead band is NULL."""
    return F.when(ret < -thresh, "SELL").when(ret > thresh, "BUY")
