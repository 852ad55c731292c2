"""The stored price history: one row per (symbol, date), kept current by merging downloads into it.

The table is divided by calendar month. A merge reads only the months that its downloads touch and
stores them anew beside the former ones; readers take each month's newest version. A merge that
stopped part way loses nothing: run again under its own name, it replaces what it left behind.
Beside the newest bar a row keeps the earliest one and the downloads that supplied it, so merging
the same downloads again, or late ones, gives the same table as merging them once and in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.prices import history_rows, mapped_bars, price_state
from tickerflow.sources.quotes import PRICE_COLUMNS
from tickerflow.sources.storage import BATCH_COL
from tickerflow.sources.tables import exists

_BAR = "struct<k_at: bigint, k_id: bigint, k_ticker: string, " + ", ".join(
    f"{c}: {'bigint' if c == 'volume' else 'double'}" for c in PRICE_COLUMNS) + ">"
STATE_SCHEMA = f"symbol string, date date, last {_BAR}, first {_BAR}, ids array<bigint>"
MONTH_COL = "month"


def _month() -> Column:
    return F.coalesce(F.year("date") * 100 + F.month("date"), F.lit(0)).alias(MONTH_COL)


def _versions(spark: SparkSession, path: str, before: str | None = None) -> DataFrame:
    rows = spark.read.schema(f"{STATE_SCHEMA}, {MONTH_COL} int, {BATCH_COL} string").parquet(path)
    return rows if before is None else rows.where(F.col(BATCH_COL) < before)


def _current(versions: DataFrame) -> DataFrame:
    """Each month's newest version; the filter on folders reaches the scan."""
    newest: dict[str, list[int]] = {}
    for row in versions.groupBy(MONTH_COL).agg(F.max(BATCH_COL).alias("newest")).collect():  # one row a month
        newest.setdefault(row.newest, []).append(row.month)
    chosen = [(F.col(BATCH_COL) == batch) & F.col(MONTH_COL).isin(months) for batch, months in newest.items()]
    return versions.where(reduce(Column.__or__, chosen, F.lit(False))).drop(BATCH_COL, MONTH_COL)


def merge_downloads(quotes: DataFrame, ticker_map: DataFrame, path: str, batch: str) -> None:
    """Merge download rows into the history at ``path``; batches are named in ascending order."""
    spark = quotes.sparkSession
    stored = None
    if exists(spark, path):
        months = [row.month for row in quotes.select(_month()).distinct().collect()]
        stored = _current(_versions(spark, path, before=batch).where(F.col(MONTH_COL).isin(months)))
    state = price_state(mapped_bars(quotes, ticker_map), stored)
    state = state.withColumn(MONTH_COL, _month()).hint("rebalance", MONTH_COL)
    state.write.mode("overwrite").partitionBy(MONTH_COL).parquet(f"{path}/{BATCH_COL}={batch}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Newest bar per (symbol, date), the number of downloads that supplied it, and whether it was revised."""
    return history_rows(_current(_versions(spark, path)))
