"""Daily price table per display symbol, built from quote downloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.dates import micros
from tickerflow.sources.quotes import PRICE_COLUMNS, PRICE_FIELDS, listed_tickers, unpivot_quote_downloads

DEFAULT_LOOKBACK_DAYS = 1095


def default_date_range(start: dt.date | None = None, end: dt.date | None = None, lookback_days: int = DEFAULT_LOOKBACK_DAYS):
    """Inclusive (start, end): end defaults to today in UTC, start to end minus the look-back."""
    if end is None:
        end = dt.datetime.now(dt.timezone.utc).date()
    if start is None:
        start = end - dt.timedelta(days=lookback_days)
    return start, end


def mapped_bars(quotes: DataFrame, ticker_map: DataFrame, date_range=None) -> DataFrame:
    """Listed bars with their display symbol and the key that orders competing downloads.

    The date filter is applied to the download rows before they are unpivoted, so it reaches the
    Parquet scan. The ticker map is joined by exact ticker; AQE broadcasts it while it is small
    and falls back to a shuffle join when it is not.
    """
    if date_range is not None:
        start, end = date_range
        quotes = quotes.where(F.col("date").between(F.lit(start), F.lit(end)))
    bars = unpivot_quote_downloads(quotes)
    return bars.join(listed_tickers(ticker_map), "ticker", "inner")


# A later download wins, then the larger download id, then the smaller ticker: as an ascending
# struct key this is (-downloaded_at, -download_id, ticker).
def _newest_first_key():
    return [
        (-micros("downloaded_at")).alias("k_at"),
        (-F.col("download_id")).alias("k_id"),
        F.col("ticker").alias("k_ticker"),
    ]


def _price_struct():
    return [F.col(c) for c in PRICE_COLUMNS]


def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, date): the bar of the newest download.

    The bars are hash-partitioned by symbol alone. That placement satisfies this aggregate on
    (symbol, date) and every later per-symbol window, so the whole feature chain runs on a single
    shuffle; the aggregate's sort by (symbol, date) is also the order the windows need. A symbol's
    partition is bounded by its trading calendar times the downloads covering it.
    """
    best = F.min(F.struct(*_newest_first_key(), *_price_struct())).alias("b")
    return bars.repartition("symbol").groupBy("symbol", "date").agg(best).select(
        "date", "symbol", *[F.col(f"b.{c}").alias(c) for c in PRICE_COLUMNS]
    )


def ingest_prices(quotes: DataFrame, ticker_map: DataFrame, date_range=None) -> DataFrame:
    """Long daily price table: date, symbol, adj_close, close, open, high, low, volume.

    ``date_range`` is an inclusive (start, end) pair, or None for all dates. Closed-market bars
    (every field NULL) are kept.
    """
    return latest_bars(mapped_bars(quotes, ticker_map, date_range))


def price_date_range(prices: DataFrame, start: dt.date | None, end: dt.date) -> DataFrame:
    """Rows with start <= date <= end; start defaults to 1,095 days before end."""
    start, end = default_date_range(start, end)
    return prices.where(F.col("date").between(F.lit(start), F.lit(end)))


def price_state(bars: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per (symbol, date): the newest and the earliest download's bar, and the downloads that supplied it.

    ``stored`` is a former state to merge the bars into; both are dealt out and sorted once, together.
    """
    newest = _newest_first_key()
    oldest = [micros("downloaded_at").alias("k_at"), F.col("download_id").alias("k_id"), F.col("ticker").alias("k_ticker")]
    state = bars.select(
        "symbol", "date", F.struct(*newest, *_price_struct()).alias("last"), F.struct(*oldest, *_price_struct()).alias("first"),
        F.array_compact(F.array("download_id")).alias("ids"))
    if stored is not None:
        state = state.unionByName(stored)
    return state.groupBy("symbol", "date").agg(
        F.min("last").alias("last"), F.min("first").alias("first"),
        F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))


def history_rows(state: DataFrame) -> DataFrame:
    """Final bar per (symbol, date), with the number of downloads that supplied it and whether
    the final bar differs from the earliest download's bar (NULL equal to NULL)."""
    same = F.lit(True)
    for c in PRICE_FIELDS:
        same = same & F.col(f"last.{c}").eqNullSafe(F.col(f"first.{c}"))
    return state.select(
        "date",
        "symbol",
        *[F.col(f"last.{c}").alias(c) for c in PRICE_COLUMNS],
        F.size("ids").cast("long").alias("downloads"),
        (~same).alias("revised"),
    )


def null_bar_audit(prices: DataFrame) -> DataFrame:
    """Per symbol: rows, closed-market rows, NULL adjusted closes, zero prices and date span."""
    all_null = F.lit(True)
    for c in PRICE_FIELDS:
        all_null = all_null & F.col(c).isNull()
    return prices.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(all_null).alias("null_bars"),
        F.count_if(F.col("adj_close").isNull()).alias("null_adj"),
        F.count_if((F.col("close") == 0) | (F.col("adj_close") == 0)).alias("zero_prices"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def quote_download_audit(quotes: DataFrame) -> DataFrame:
    """Per download: rows, distinct dates, repeated rows, distinct tickers, missing adjusted closes."""
    row_stats = quotes.groupBy("download_id").agg(
        F.max("downloaded_at").alias("downloaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    bar_stats = (
        unpivot_quote_downloads(quotes)
        .groupBy("download_id")
        .agg(
            F.count_distinct("ticker").alias("tickers"),
            F.count_if(F.col("adj_close").isNull() & F.col("close").isNotNull()).alias("null_adj_bars"),
        )
    )
    return row_stats.join(bar_stats, "download_id", "left").select(
        "download_id",
        "downloaded_at",
        "rows",
        "dates",
        (F.col("rows") - F.col("dates")).alias("repeated_rows"),
        F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"),
        F.coalesce("null_adj_bars", F.lit(0)).cast("long").alias("null_adj_bars"),
        "first_date",
        "last_date",
    )
