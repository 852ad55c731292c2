"""Headline sentiment by trading session instead of by fetch date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.sources.quotes import PRICE_FIELDS

# Scores are summed as decimals: exact sums can be subtracted from each other without a trace of earlier days.
_EXACT = "decimal(20, 18)"


def join_session_sentiment(prices: DataFrame, scored: DataFrame, days: DataFrame) -> DataFrame:
    """Every price row with the number and mean score of the headlines since the symbol's previous session.

    A session is a row with any price field. A headline counts for the first session on or after the UTC
    day of its arrival, so weekend news moves Monday and nothing counts before it arrived. Rows that are
    no sessions have 0 headlines and a NULL mean.

    ``scored`` has (ingested_at, vader_compound); ``days`` (date) covers the dates of ``prices``. Symbols do
    not meet headlines: each day holds the totals of all headlines so far, one row a day, and a session takes the
    difference between its own totals and those of the session before.
    """
    arrived = scored.select(F.to_date("ingested_at").alias("date"), F.col("vader_compound").cast(_EXACT).alias("score"))
    daily = arrived.where("date IS NOT NULL").groupBy("date").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    calendar = daily.unionByName(days.select("date", F.lit(0).cast("long").alias("n"), F.lit(0).cast(_EXACT).alias("score")).distinct())
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    per_date = calendar.groupBy("date").agg(F.sum("n").alias("n"), F.sum("score").cast("decimal(38, 18)").alias("score"))
    totals = per_date.select("date", F.struct(F.sum("n").over(so_far).alias("n"), F.sum("score").over(so_far).alias("score")).alias("now"))

    session = F.coalesce(*[F.col(c).cast("double") for c in PRICE_FIELDS]).isNotNull()
    earlier = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = prices.join(F.broadcast(totals), "date", "left").withColumn("now", F.when(session, F.col("now")))
    rows = rows.withColumn("before", F.last("now", ignorenulls=True).over(earlier))
    n = F.coalesce(F.col("now.n") - F.coalesce("before.n", F.lit(0)), F.lit(0))
    score = F.col("now.score") - F.coalesce("before.score", F.lit(0).cast(_EXACT))
    return rows.select(*prices.columns, n.alias("headlines"), F.when(n > 0, score.cast("double") / n).alias("vader_compound"))
