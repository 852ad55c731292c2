"""How far features have moved away from the values that a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.sources import storage

BINS = 10
LEAST_SHARE = 0.0001
#: Approximate quantiles are off by at most one in so many rows.
ACCURACY = 10_000


def _long(rows: DataFrame, features, *keys) -> DataFrame:
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    return rows.select(*keys, F.inline(values))


def _below(bounds: str, n: int) -> Column:
    """How many of the ``n`` bounds lie below the value."""
    return sum((F.get(bounds, F.lit(i)) < F.col("value")).cast("int") for i in range(n))


def quantile_cuts(long: DataFrame, bins: int = BINS) -> DataFrame:
    """(feature, cuts): for k = 1 .. bins - 1 the smallest value with at least k / bins of all rows at or below it.

    ``long`` has (feature, value). The result is exact. Approximate quantiles mark a narrow range around each cut
    first; only values inside these ranges are told apart, all others are just counted.
    """
    margin = 2 / ACCURACY  # twice the error of an approximate quantile
    steps = [min(1.0, max(0.0, k / bins + side)) for k in range(1, bins) for side in (-margin, margin)]
    marks = long.groupBy("feature").agg(F.percentile_approx("value", steps, ACCURACY).alias("marks"))
    stretch = long.join(F.broadcast(marks), "feature").withColumn("stretch", _below("marks", len(steps)))
    # Odd stretches lie within a range. A mark itself ends its stretch, so it follows the values that are only counted.
    near = (F.col("stretch") % 2 == 1) | F.array_contains("marks", F.col("value"))
    counted = stretch.groupBy("feature", "stretch", F.when(near, F.col("value")).alias("value")).agg(F.count("*").alias("n"))
    of_feature = Window.partitionBy("feature")
    ranked = counted.select(
        "feature", "value", "n", F.sum("n").over(of_feature).alias("total"),
        F.sum("n").over(of_feature.orderBy("stretch", F.col("value").asc_nulls_first())).alias("reached"))
    here = F.filter(F.sequence(F.lit(1), F.lit(bins - 1)), lambda k: (F.col("reached") * bins >= k * F.col("total"))
                    & ((F.col("reached") - F.col("n")) * bins < k * F.col("total")))
    cuts = ranked.select("feature", "value", F.explode(here).alias("k"))
    return cuts.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("cuts"))


def _shares(prefix: str, bins: int) -> Column:
    counts = [F.col(f"{prefix}{i}") for i in range(bins)]
    total = sum(counts[1:], counts[0])
    return F.array(*[F.greatest(F.lit(LEAST_SHARE), count / total) for count in counts])


def monthly_drift(baseline: DataFrame, rows: DataFrame, features, bins: int = BINS) -> DataFrame:
    """Population stability index of each feature and month of ``rows`` against the ``baseline`` rows.

    The baseline's quantiles bound the bins; a month's shares of the bins are compared with the baseline's.
    """
    learned = _long(baseline, features)
    cuts = storage.stored(quantile_cuts(learned, bins))

    def binned(long: DataFrame, prefix: str, *keys: str) -> DataFrame:
        placed = long.join(F.broadcast(cuts), "feature").withColumn("bin", _below("cuts", bins - 1))  # one row of cuts a feature
        per_bin = [F.count_if(F.col("bin") == i).alias(f"{prefix}{i}") for i in range(bins)]
        return placed.groupBy("feature", *keys).agg(F.count("*").alias(f"{prefix}rows"), *per_bin)

    expected = binned(learned, "b").select("feature", _shares("b", bins).alias("b"))
    month = F.trunc("date", "month").alias("month")
    months = binned(_long(rows.where("date IS NOT NULL"), features, month), "m", "month")
    terms = F.zip_with("m", "b", lambda m, b: (m - b) * F.ln(m / b))
    return months.select("feature", "month", F.col("mrows").alias("rows"), _shares("m", bins).alias("m")).join(
        F.broadcast(expected), "feature").select(
        "feature", "month", "rows", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("psi"))
