"""Measures of how well features and signals foretell returns: lagged scores, lead-lag correlations,
signal thresholds and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.merge import clean_tension

TENSION_SCORES = ("strait_tension", "port_tension", "airspace_tension", "cable_tension")
BUY_STEPS = tuple(k / 20 for k in range(10, 20))
SELL_STEPS = tuple(k / 20 for k in range(1, 11))


def daily_tension(tension: DataFrame) -> DataFrame:
    """Per date: the mean of each tension score over the day's rows, NULL and NaN left out."""
    dated = clean_tension(tension).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(*[F.avg(c).alias(c) for c in TENSION_SCORES])


def join_tension_lags(prices: DataFrame, tension: DataFrame | None, lags=(1, 5, 20)) -> DataFrame:
    """Every price row once, with each tension score of exactly ``lags`` calendar days earlier.

    All lags of a date are brought into one row first, so the price table is joined once.
    """
    if tension is None:
        return prices.select("*", *[F.lit(None).cast("double").alias(f"lag{n}_{c}") for n in lags for c in TENSION_SCORES])
    later = daily_tension(tension).select("*", F.explode(F.array(*map(F.lit, lags))).alias("lag"))
    by_date = later.groupBy(F.date_add("date", F.col("lag")).alias("date")).agg(
        *[F.max(F.when(F.col("lag") == n, F.col(c))).alias(f"lag{n}_{c}") for n in lags for c in TENSION_SCORES]
    )
    return prices.join(by_date, "date", "left")


def lead_lag(returns: DataFrame, daily: DataFrame, features, max_lag: int = 20) -> DataFrame:
    """Correlation of each daily series with the returns 0 to ``max_lag`` calendar days later.

    ``returns`` has (date, ret_1d) for all symbols, ``daily`` one row per date with the ``features``.
    A series has one value a day, so each day's returns enter as their count, mean and variance: the
    price table is aggregated once, and the lags multiply only the days.
    """
    days = returns.where(F.col("date").isNotNull() & F.col("ret_1d").isNotNull()).groupBy("date").agg(
        F.count("*").alias("n"), F.avg("ret_1d").alias("ret"), F.var_pop("ret_1d").alias("within"),
        F.min("ret_1d").alias("low"), F.max("ret_1d").alias("high"),
    )
    names = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])
    lags = F.sequence(F.lit(0), F.lit(max_lag))
    series = daily.where(F.col("date").isNotNull()).select("date", F.inline(names)).where(F.col("value").isNotNull())
    pairs = series.select("feature", "value", "date", F.explode(lags).alias("lag")).withColumn("date", F.date_add("date", F.col("lag"))).join(days, "date")
    same = Window.partitionBy("feature", "lag")

    def centred(name: str):
        return F.col(name) - F.sum(F.col("n") * F.col(name)).over(same) / F.sum("n").over(same)

    moments = pairs.withColumns({"x": centred("value"), "y": centred("ret")}).groupBy("feature", "lag").agg(
        F.sum("n").alias("n"),
        F.sum(F.expr("n * x * y")).alias("xy"), F.sum(F.expr("n * x * x")).alias("xx"),
        F.sum(F.expr("n * (within + y * y)")).alias("yy"),
        ((F.min("value") < F.max("value")) & (F.min("low") < F.max("high"))).alias("varied"),
    )
    every = daily.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature")).select(
        "feature", F.explode(lags).alias("lag"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))))
    return every.join(moments, ["feature", "lag"], "left").select(
        "feature", "lag", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(F.col("varied"), r).alias("correlation"))


def threshold_sweep(pairs: DataFrame, buy=BUY_STEPS, sell=SELL_STEPS) -> DataFrame:
    """Signals, hits and mean return at every threshold, for predictions (model_version, p_up, label, fwd_ret)."""
    p, rose, gain = F.col("p_up"), F.col("label") == 1, F.col("fwd_ret")

    def step(side: str, t: float, given, hit, earned):
        return F.struct(F.lit(side).alias("side"), F.lit(t).cast("decimal(3,2)").alias("threshold"), given.alias("given"),
                        hit.alias("hit"), earned.alias("earned"))

    steps = [step("BUY", t, p >= t, rose, gain) for t in buy] + [step("SELL", t, p <= t, ~rose, -gain) for t in sell]
    totals = pairs.select("model_version", F.inline(F.array(*steps))).groupBy("model_version", "side", "threshold").agg(
        F.count_if("given").alias("signals"), F.count_if(F.col("given") & F.col("hit")).alias("hits"),
        F.avg(F.when(F.col("given"), F.col("earned"))).alias("mean_return"),
    )
    return totals.select("model_version", "side", "threshold", "signals", "hits",
                         F.try_divide("hits", "signals").alias("hit_rate"), "mean_return")


def calibration(predictions: DataFrame) -> DataFrame:
    """Per symbol and tenth of p_up: rows, rows that rose, their share, and the mean p_up."""
    bounds = F.array(*[F.lit(k / 10) for k in range(1, 10)])
    decile = F.size(F.filter(bounds, lambda bound: bound <= F.col("p_up")))
    return predictions.groupBy("symbol", decile.alias("decile")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("rose"),
        F.avg((F.col("label") == 1).cast("double")).alias("rose_share"), F.avg("p_up").alias("mean_p_up"),
    )
