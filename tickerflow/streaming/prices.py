"""Keeping the daily price table current from quote downloads read as a stream.

Each micro-batch maps and normalises its bars as the batch ingestion does and merges them into the
stored history. A bar is replaced only by one of a newer download, so a late-arriving older download
never does, and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerflow.operators.price_history import merge_downloads, read_history
from tickerflow.sources.quotes import PRICE_COLUMNS
from tickerflow.sources.storage import batch_name
from tickerflow.streaming.common import run


def start(spark: SparkSession, quotes: DataFrame, ticker_map: DataFrame, state_path: str, checkpoint: str,
          trigger_once: bool = True) -> StreamingQuery:
    """Start the upsert stream over a streaming DataFrame of quote download rows."""

    def each(batch_df: DataFrame, batch_id: int) -> None:
        merge_downloads(batch_df, ticker_map, state_path, batch_name(batch_id))

    writer = quotes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def read_prices(spark: SparkSession, state_path: str) -> DataFrame:
    """The current price table: per (symbol, date) the bar of the newest download."""
    return read_history(spark, state_path).select("date", "symbol", *PRICE_COLUMNS)
