"""Scoring-day selection, per-symbol feature vectors, alignment to a model layout, and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.labels import BUY_THRESHOLD, SELL_THRESHOLD, confidence, signal_from_probability
from tickerflow.functions.text import nan_to_null, normalize_symbol


def probability_signals(log: DataFrame, buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> DataFrame:
    """One row per logged (run_id, symbol) with BUY / SELL / HOLD and confidence; NaN reads as NULL."""
    distinct = log.dropDuplicates(["run_id", "symbol"])
    p = nan_to_null("p_up")
    return distinct.select(
        "run_id", "scored_on", "symbol", p.alias("p_up"),
        signal_from_probability(p, buy, sell).alias("signal"), confidence(p).alias("confidence"),
    )


def backtest_pairs(log: DataFrame, labeled: DataFrame, log_columns=(), day_columns=()) -> DataFrame:
    """Distinct logged predictions with a probability, matched to the realised next-day label.

    ``log_columns`` and ``day_columns`` name further columns to keep of either table.
    """
    # Logged copies are identical rows, so one row per logged (run_id, symbol) is the distinct log;
    # symbols are normalised only afterwards, so 'aaaa' and 'AAAA' stay two predictions.
    preds = (
        log.dropDuplicates(["run_id", "symbol"])
        .select("run_id", "scored_on", normalize_symbol("symbol").alias("symbol"), nan_to_null("p_up").alias("p_up"), *log_columns)
        .where(F.col("p_up").isNotNull())
    )
    realised = labeled.where(F.col("target_label").isNotNull()).select(
        F.col("date").alias("scored_on"), "symbol", "target_label", *day_columns
    )
    return preds.join(realised, ["scored_on", "symbol"], "inner").select(
        "run_id", "scored_on", "symbol", "p_up", *log_columns, *day_columns,
        F.when(F.col("target_label") == "BUY", 1.0).otherwise(0.0).alias("label"),
        F.when(F.col("p_up") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def latest_scoring_date(filled: DataFrame) -> DataFrame:
    """The single global latest date, with its row and symbol counts; no row if no date exists."""
    latest = filled.agg(F.max("date")).scalar()
    return (
        filled.where(F.col("date") == latest)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols"))
    )


def scoring_day_rows(filled: DataFrame, per_symbol: bool = False) -> DataFrame:
    """Rows on the global latest date, or on each symbol's own latest date."""
    if not per_symbol:
        return filled.where(F.col("date") == filled.agg(F.max("date")).scalar())
    # A window, so that the rows are worked out only once.
    last = F.max("date").over(Window.partitionBy("symbol"))
    return filled.where(F.col("symbol").isNotNull()).withColumn("_last", last).where(F.col("date") == F.col("_last")).drop("_last")


def scoring_features(day_rows: DataFrame, features, keys=("symbol",)) -> DataFrame:
    """Mean of each (already zero-filled) feature per key."""
    return day_rows.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in features])


def align_long(scored: DataFrame, features, indicators: DataFrame) -> DataFrame:
    """One row per scored symbol and name in the model's layout, features first, then one indicator per symbol.

    Features that the rows lack are 0.0, and so are other symbols' indicators. ``indicators`` is the
    layout table (symbol, position, indicator); every scored symbol meets all of it, as the result has it.
    """
    values = [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) if name in scored.columns else F.lit(0.0) for name in features]
    entries = [F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"), value.alias("value"))
               for i, (name, value) in enumerate(zip(features, values))]
    layout = indicators.select(F.col("symbol").alias("of"), (F.col("position") + len(features)).alias("position"), "indicator")
    own = F.when(F.col("symbol") == F.col("of"), 1.0).otherwise(0.0)
    marks = scored.select("symbol").crossJoin(layout).select("symbol", "position", F.col("indicator").alias("feature"), own.alias("value"))
    return scored.select("symbol", F.inline(F.array(*entries))).union(marks)


def add_signal_columns(df: DataFrame, p: str = "p_up", buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> DataFrame:
    return df.withColumn("signal", signal_from_probability(p, buy, sell)).withColumn("confidence", confidence(p))
