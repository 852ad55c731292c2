"""Keeping every symbol's trading signal current as quotes and headlines arrive.

Both tables feed one stream, so a micro-batch sees everything that came before it, whichever table
is ahead. It merges its bars into the price history, stores its headlines' daily score sums, and
scores anew the symbols that it affects: those with new bars, and those whose latest day has new
headlines. Readers take each symbol's newest signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions.labels import BUY_THRESHOLD, SELL_THRESHOLD
from tickerflow.operators import dataset, merge, signals
from tickerflow.operators.features import label_market_features
from tickerflow.operators.model import load_model
from tickerflow.operators.price_history import merge_downloads
from tickerflow.operators.prices import mapped_bars
from tickerflow.operators.sentiment import lexicon_sentiment
from tickerflow.plans.scoring import SIGNAL_COLUMNS, score_rows
from tickerflow.sources import storage
from tickerflow.streaming.common import run
from tickerflow.streaming.prices import read_prices


def daily_scores(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    scored = lexicon_sentiment(headlines, lexicon, key="seq", carry=("date",))
    return scored.groupBy("date").agg(F.count("vader_compound").alias("headlines"), F.sum("vader_compound").alias("score_sum"))


def affected_rows(prices: DataFrame, bars: DataFrame, news_days: DataFrame) -> DataFrame:
    """The price rows of symbols with new bars, and of those whose latest day has new headlines."""
    latest = prices.groupBy("symbol").agg(F.max("date").alias("date"))
    symbols = latest.join(news_days.select("date"), "date", "left_semi").select("symbol").union(bars.select("symbol"))
    # Stored, as the few symbols are then known before the price rows are moved.
    return prices.join(storage.stored(symbols.distinct()), "symbol", "left_semi")


def start(spark: SparkSession, quotes: DataFrame, headlines: DataFrame, ticker_map: DataFrame, lexicon: DataFrame,
          tension: DataFrame | None, model_path: str, state_path: str, checkpoint: str, trigger_once: bool = True,
          buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> StreamingQuery:
    """Start the signal stream over streaming DataFrames of download and archive rows.

    The model is loaded once, and it is an error if there is none.
    """
    model = load_model(spark, model_path)
    prices_path, news_path, signals_path = (f"{state_path}/{name}" for name in ("prices", "news", "signals"))

    def each(rows: DataFrame, batch_id: int) -> None:
        batch = storage.batch_name(batch_id)
        new_quotes = rows.where("quote is not null").select("quote.*")
        days = daily_scores(rows.where("headline is not null").select("headline.*"), lexicon)
        merge_downloads(new_quotes, ticker_map, prices_path, batch)
        storage.write_batch(days, news_path, batch)
        stored = storage.read_batches(spark, news_path)
        daily = stored.groupBy("date").agg((F.sum("score_sum") / F.sum("headlines")).alias("vader_compound"))
        prices = affected_rows(read_prices(spark, prices_path), mapped_bars(new_quotes, ticker_map), stored.where(F.col("batch") == batch))
        latest = signals.scoring_day_rows(label_market_features(prices), per_symbol=True)
        merged = merge.join_tension(merge.join_daily(latest, daily), tension)
        names = dataset.feature_columns(merged.columns)
        storage.write_batch(score_rows(model, dataset.fill_null_features(merged, names), names, buy=buy, sell=sell), signals_path, batch)

    both = quotes.select(F.struct(*quotes.columns).alias("quote")).unionByName(
        headlines.select(F.struct(*headlines.columns).alias("headline")), allowMissingColumns=True)
    return run(both.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger_once)


def read_signals(spark: SparkSession, state_path: str) -> DataFrame:
    """The current signal of every symbol."""
    stored = storage.read_batches(spark, f"{state_path}/signals")
    newest = stored.groupBy("symbol").agg(F.max_by(F.struct(*SIGNAL_COLUMNS), "batch").alias("now"))
    return newest.select("now.*")
