"""Joins of market-wide daily series (sentiment, tension scores) onto the per-symbol price table.

The daily series are keyed by calendar date, so their size is bounded by the number of days
covered (about 365 rows a year) whatever the data volume; broadcasting them keeps the large price
table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.text import nan_to_null
from tickerflow.operators.sentiment import modal_class
from tickerflow.sources.quotes import PRICE_FIELDS

PRICE_TABLE_COLUMNS = ("date", "symbol", "adj_close", "close", "open", "high", "low", "volume")


def daily_text_features(scored: DataFrame, with_class: bool = True) -> DataFrame:
    """Per headline date: mean compound score and (optionally) the modal sentiment class."""
    aggs = [F.avg("vader_compound").alias("vader_compound")]
    if with_class:
        aggs.append(modal_class("finbert_sentiment").alias("finbert_sentiment"))
    return scored.groupBy("date").agg(*aggs)


def join_daily(prices: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join on date: every price row once; days without headlines get NULL."""
    return prices.join(F.broadcast(daily), "date", "left")


def clean_tension(tension: DataFrame) -> DataFrame:
    """NaN scores read as NULL."""
    return tension.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in tension.schema.fields
        ]
    )


def join_tension(df: DataFrame, tension: DataFrame | None) -> DataFrame:
    """Left join every tension column on date; k tension rows on a date give k copies.

    An absent or empty tension table adds no columns. NULL tension dates match nothing.
    """
    if tension is None or tension.isEmpty():
        return df
    return df.join(clean_tension(tension), "date", "left")


def validate_tension_dates(tension: DataFrame) -> DataFrame:
    """Dates with two or more rows ('repeated') and the count of rows without a date ('null_date')."""
    counts = tension.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("date").isNull() | (F.col("rows") >= 2)).select(
        F.when(F.col("date").isNull(), "null_date").otherwise("repeated").alias("problem"), "date", "rows"
    )


def usable_tension(tension: DataFrame) -> DataFrame:
    """Tension rows that join cleanly: dated, and the only row of their date."""
    bad = validate_tension_dates(tension).where(F.col("date").isNotNull()).select("date")
    return tension.where(F.col("date").isNotNull()).join(bad, "date", "left_anti")


def unmatched_news_days(archive: DataFrame, prices: DataFrame) -> DataFrame:
    """Headline dates on which no symbol has a price row, with the headline count."""
    per_day = archive.groupBy("date").agg(F.count(F.lit(1)).alias("headlines"))
    price_days = prices.select("date").distinct()
    return per_day.join(price_days, "date", "left_anti")


def merge_market_data(prices: DataFrame, scored: DataFrame, tension: DataFrame | None) -> DataFrame:
    """Prices with the day's mean sentiment and modal class, then every tension column."""
    merged = join_daily(prices, daily_text_features(scored))
    cols = [*PRICE_TABLE_COLUMNS, "vader_compound", "finbert_sentiment"]
    merged = merged.select(*cols, *[c for c in merged.columns if c not in cols])
    return join_tension(merged, tension)


def feature_coverage_by_month(merged: DataFrame) -> DataFrame:
    """Per calendar month: rows, rows with sentiment, rows with any tension score, closed-market rows."""
    tension_cols = [c for c in merged.columns if c.endswith("_tension")]
    any_tension = F.lit(False)
    for c in tension_cols:
        any_tension = any_tension | F.col(c).isNotNull()
    all_null = F.lit(True)
    for c in PRICE_FIELDS:
        all_null = all_null & F.col(c).isNull()
    return merged.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("vader_compound").isNotNull()).alias("with_sentiment"),
        F.count_if(any_tension).alias("with_tension"),
        F.count_if(all_null).alias("null_bars"),
    )
