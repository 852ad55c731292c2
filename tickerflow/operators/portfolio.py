"""What following logged signals as one equally weighted portfolio would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.labels import signal_from_probability
from tickerflow.functions.text import nan_to_null, normalize_symbol


def latest_calls(log: DataFrame) -> DataFrame:
    """(symbol, date, signal): the signal logged last for each symbol and scoring day."""
    usable = log.select(normalize_symbol("symbol").alias("symbol"), F.col("scored_on").alias("date"),
                        "logged_at", "run_id", nan_to_null("p_up").alias("p_up")).where("p_up IS NOT NULL AND symbol IS NOT NULL")
    last = usable.groupBy("symbol", "date").agg(F.max(F.struct("logged_at", "run_id", "p_up")).alias("last"))
    return last.select("symbol", "date", signal_from_probability(F.col("last.p_up")).alias("signal"))


def portfolio_performance(calls: DataFrame, returns: DataFrame, cost: float = 0.001) -> DataFrame:
    """Per day: mean return of the positions taken, trading costs, equity to date and its drawdown.

    BUY holds a symbol, SELL is short of it and HOLD stays out, each until the symbol's next priced day.
    ``cost`` is paid on the change from the symbol's previous position. Signals without a return are left
    out. ``returns`` has (symbol, date, r). Equity is worked out over the days, one row each.
    """
    side = F.when(F.col("signal") == "BUY", 1.0).when(F.col("signal") == "SELL", -1.0).otherwise(0.0)
    held = calls.join(returns.where("r IS NOT NULL"), ["symbol", "date"]).withColumn("position", side)
    before = F.lag("position", 1, 0.0).over(Window.partitionBy("symbol").orderBy("date"))
    days = held.withColumn("traded", F.abs(F.col("position") - before)).groupBy("date").agg(
        F.count("*").alias("signals"), F.avg(F.col("position") * F.col("r")).alias("gross_return"),
        F.avg("traded").alias("turnover"), F.avg("r").alias("market_return"),
    ).withColumn("net_return", F.col("gross_return") - F.lit(cost) * F.col("turnover"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.greatest(F.lit(0.0), 1 + F.col("net_return"))
    # Nothing is left after a day that lost everything.
    equity = F.when(F.min(growth).over(so_far) > 0, F.exp(F.sum(F.when(growth > 0, F.ln(growth))).over(so_far))).otherwise(0.0)
    days = days.withColumn("equity", equity)
    drawdown = F.col("equity") / F.greatest(F.lit(1.0), F.max("equity").over(so_far)) - 1
    return days.withColumn("drawdown", drawdown).select(
        "date", "signals", "gross_return", "turnover", "net_return", "equity", "drawdown", "market_return")
