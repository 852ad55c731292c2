"""Price jobs: quote downloads to the daily price table, audits, window features and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerflow.functions.text import WHITESPACE_CLASS
from tickerflow.operators import features, price_history, price_rebase, prices
from tickerflow.plans.context import Chain
from tickerflow.sources import quotes as quote_source
from tickerflow.sources import storage

# ---- reference SQL (DuckDB, views named after the input tables) -----------------------------

# Trimmed, upper-cased symbol; '@' stands for the column.
NORMALIZED_SYMBOL_SQL = f"NULLIF(upper(regexp_replace(@, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')), '')"

QUOTE_BARS_SQL = """
SELECT download_id, date, downloaded_at, b.ticker AS ticker,
       CASE WHEN isnan(b."Open") THEN NULL ELSE b."Open" END AS open,
       CASE WHEN isnan(b."High") THEN NULL ELSE b."High" END AS high,
       CASE WHEN isnan(b."Low") THEN NULL ELSE b."Low" END AS low,
       CASE WHEN isnan(b."Close") THEN NULL ELSE b."Close" END AS close,
       CASE WHEN isnan(b."Adj Close") THEN NULL ELSE b."Adj Close" END AS adj_close,
       b."Volume" AS volume
FROM (SELECT download_id, date, downloaded_at, unnest(bars) AS b FROM quote_downloads)
"""

DAILY_PRICES_SQL = f"""
WITH bars AS ({QUOTE_BARS_SQL}),
mapped AS (
  SELECT bars.*, {NORMALIZED_SYMBOL_SQL.replace('@', 'm.symbol')} AS symbol
  FROM bars JOIN ticker_map m ON bars.ticker = m.ticker),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY downloaded_at DESC, download_id DESC, ticker ASC) AS rn
  FROM mapped WHERE symbol IS NOT NULL)
SELECT date, symbol, adj_close, close, open, high, low, volume FROM ranked WHERE rn = 1
"""

LABELED_FEATURES_SQL = f"""
WITH p AS ({DAILY_PRICES_SQL}),
w AS (
  SELECT *,
    CASE WHEN lag(adj_close, 1) OVER s = 0 THEN NULL ELSE adj_close / lag(adj_close, 1) OVER s - 1 END AS ret_1d,
    CASE WHEN lag(adj_close, 5) OVER s = 0 THEN NULL ELSE adj_close / lag(adj_close, 5) OVER s - 1 END AS ret_5d,
    avg(adj_close) OVER (s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5d,
    avg(adj_close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20d,
    CASE WHEN adj_close = 0 THEN NULL ELSE lead(adj_close, 1) OVER s / adj_close - 1 END AS next_ret
  FROM p WINDOW s AS (PARTITION BY symbol ORDER BY date))
SELECT date, symbol, adj_close, close, open, high, low, volume, ret_1d, ret_5d, ma_5d, ma_20d,
  stddev_samp(ret_1d) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS vol_10d,
  CASE WHEN next_ret > 0 THEN 'BUY' WHEN next_ret <= 0 THEN 'SELL' END AS target_label
FROM w
"""

UNPIVOT_QUOTE_DOWNLOADS_SQL = f"""
SELECT download_id, date, downloaded_at, ticker, open, high, low, close, adj_close, volume FROM ({QUOTE_BARS_SQL})
"""

MAP_TICKERS_TO_SYMBOLS_SQL = f"""
WITH c AS (SELECT ticker, count(*) AS bars FROM ({QUOTE_BARS_SQL}) GROUP BY ticker)
SELECT c.ticker, m.ticker IS NOT NULL AS listed, {NORMALIZED_SYMBOL_SQL.replace('@', 'm.symbol')} AS symbol, c.bars
FROM c LEFT JOIN ticker_map m ON c.ticker = m.ticker
"""

PRICE_DATE_RANGE_SQL = f"""
SELECT * FROM ({DAILY_PRICES_SQL}) WHERE date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
"""

NULL_BAR_AUDIT_SQL = f"""
SELECT symbol, count(*) AS bars,
  count(*) FILTER (WHERE open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL
                   AND adj_close IS NULL AND volume IS NULL) AS null_bars,
  count(*) FILTER (WHERE adj_close IS NULL) AS null_adj,
  count(*) FILTER (WHERE close = 0 OR adj_close = 0) AS zero_prices,
  min(date) AS first_date, max(date) AS last_date
FROM ({DAILY_PRICES_SQL}) GROUP BY symbol
"""

QUOTE_DOWNLOAD_AUDIT_SQL = f"""
WITH r AS (
  SELECT download_id, max(downloaded_at) AS downloaded_at, count(*) AS rows, count(DISTINCT date) AS dates,
         min(date) AS first_date, max(date) AS last_date
  FROM quote_downloads GROUP BY download_id),
b AS (
  SELECT download_id, count(DISTINCT ticker) AS tickers,
         count(*) FILTER (WHERE adj_close IS NULL AND close IS NOT NULL) AS null_adj_bars
  FROM ({QUOTE_BARS_SQL}) GROUP BY download_id)
SELECT r.download_id, r.downloaded_at, r.rows, r.dates, r.rows - r.dates AS repeated_rows,
       coalesce(b.tickers, 0) AS tickers, coalesce(b.null_adj_bars, 0) AS null_adj_bars, r.first_date, r.last_date
FROM r LEFT JOIN b USING (download_id)
"""

UPSERT_PRICE_HISTORY_SQL = f"""
WITH bars AS ({QUOTE_BARS_SQL}),
mapped AS (
  SELECT bars.*, {NORMALIZED_SYMBOL_SQL.replace('@', 'm.symbol')} AS symbol
  FROM bars JOIN ticker_map m ON bars.ticker = m.ticker),
k AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, date ORDER BY downloaded_at DESC, download_id DESC, ticker) AS last_rn,
    row_number() OVER (PARTITION BY symbol, date ORDER BY downloaded_at, download_id, ticker) AS first_rn,
    count(DISTINCT download_id) OVER (PARTITION BY symbol, date) AS downloads
  FROM mapped WHERE symbol IS NOT NULL)
SELECT l.date, l.symbol, l.adj_close, l.close, l.open, l.high, l.low, l.volume, l.downloads,
  NOT (l.open IS NOT DISTINCT FROM f.open AND l.high IS NOT DISTINCT FROM f.high AND l.low IS NOT DISTINCT FROM f.low
       AND l.close IS NOT DISTINCT FROM f.close AND l.adj_close IS NOT DISTINCT FROM f.adj_close
       AND l.volume IS NOT DISTINCT FROM f.volume) AS revised
FROM k l JOIN k f ON l.symbol = f.symbol AND l.date = f.date AND f.first_rn = 1
WHERE l.last_rn = 1
"""

PERIOD_RETURNS_SQL = f"SELECT symbol, date, ret_1d, ret_5d FROM ({LABELED_FEATURES_SQL})"
MOVING_AVERAGES_SQL = f"SELECT symbol, date, ma_5d, ma_20d FROM ({LABELED_FEATURES_SQL})"
ROLLING_VOLATILITY_SQL = f"SELECT symbol, date, vol_10d FROM ({LABELED_FEATURES_SQL})"
SIGN_LABELS_SQL = f"SELECT symbol, date, target_label FROM ({LABELED_FEATURES_SQL})"

THRESHOLD_LABELS_SQL = f"""
WITH f AS (
  SELECT symbol, date,
    CASE WHEN adj_close = 0 THEN NULL ELSE lead(adj_close, 1) OVER (PARTITION BY symbol ORDER BY date) / adj_close - 1 END AS fwd_ret
  FROM ({DAILY_PRICES_SQL}))
SELECT symbol, date, fwd_ret,
  CASE WHEN fwd_ret < -0.003 THEN 'SELL' WHEN fwd_ret > 0.003 THEN 'BUY' END AS threshold_label
FROM f
"""

MULTI_HORIZON_LABELS_SQL = f"""
WITH p AS ({DAILY_PRICES_SQL}),
h AS (SELECT * FROM (VALUES (1), (5), (10)) AS t(horizon)),
f AS (
  SELECT symbol, date, h.horizon,
    CASE h.horizon
      WHEN 1 THEN CASE WHEN adj_close = 0 THEN NULL ELSE lead(adj_close, 1) OVER s / adj_close - 1 END
      WHEN 5 THEN CASE WHEN adj_close = 0 THEN NULL ELSE lead(adj_close, 5) OVER s / adj_close - 1 END
      ELSE CASE WHEN adj_close = 0 THEN NULL ELSE lead(adj_close, 10) OVER s / adj_close - 1 END
    END AS fwd_ret
  FROM p, h WINDOW s AS (PARTITION BY h.horizon, symbol ORDER BY date))
SELECT symbol, date, CAST(horizon AS INTEGER) AS horizon, fwd_ret,
  CASE WHEN fwd_ret < -0.003 THEN 'SELL' WHEN fwd_ret > 0.003 THEN 'BUY' END AS label
FROM f
"""

LABEL_BALANCE_PER_SYMBOL_SQL = f"""
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE target_label = 'BUY') AS buy,
  count(*) FILTER (WHERE target_label = 'SELL') AS sell, count(*) FILTER (WHERE target_label IS NULL) AS unlabelled
FROM ({LABELED_FEATURES_SQL}) GROUP BY symbol
"""

LATEST_DAY_SLICE_SQL = f"""
WITH l AS ({LABELED_FEATURES_SQL})
SELECT * FROM l WHERE date = (SELECT max(date) FROM l)
"""


# ---- jobs -----------------------------------------------------------------------------------


def unpivot_quote_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wide multi-ticker download row as one long row per ticker bar."""
    return quote_source.unpivot_quote_downloads(Chain(spark, tables_dir).table("quote_downloads"))


def map_tickers_to_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quoted vendor ticker with its display symbol, or flagged as unlisted."""
    c = Chain(spark, tables_dir)
    return quote_source.map_tickers_to_symbols(c.table("quote_downloads"), c.table("ticker_map"))


def daily_prices(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Write the long daily price table, by default over all dates: newest download wins per (symbol, date).

    ``start`` and ``end`` restrict it, both included; it is an error if no bar is left.
    """
    c = Chain(spark, tables_dir)
    date_range = prices.default_date_range(start, end) if start or end else None
    table = prices.ingest_prices(c.table("quote_downloads"), c.table("ticker_map"), date_range)
    stored = storage.publish(table, c.out_dir("prices"), if_not_empty=True)
    if stored is None:
        raise ValueError("no price bar falls in the date range")
    return stored


def price_date_range(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                     end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """The daily price table restricted to [start, end]; start defaults to 1,095 days before end."""
    c = Chain(spark, tables_dir)
    start, end = prices.default_date_range(start, end)
    return prices.ingest_prices(c.table("quote_downloads"), c.table("ticker_map"), (start, end))


def upsert_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every download into the stored price history: final bars, download counts and revision flags."""
    c = Chain(spark, tables_dir)
    path = c.out_dir("price_history")
    price_history.merge_downloads(c.table("quote_downloads"), c.table("ticker_map"), path, storage.next_batch(spark, path))
    return price_history.read_history(spark, path)


def rebase_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price table with older adjusted closes brought to the level of later downloads."""
    c = Chain(spark, tables_dir)
    bars = prices.mapped_bars(c.table("quote_downloads"), c.table("ticker_map"))
    return storage.publish(price_rebase.rebased_prices(bars), c.out_dir("rebased_prices"))


def null_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: closed-market bars, missing adjusted closes, zero prices and date span."""
    return prices.null_bar_audit(Chain(spark, tables_dir).prices)


def quote_download_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download: rows, repeated rows, tickers and missing adjusted closes."""
    return prices.quote_download_audit(Chain(spark, tables_dir).table("quote_downloads"))


def period_returns(spark: SparkSession, tables_dir: str, lengths=(1, 5)) -> DataFrame:
    """Per-symbol simple returns over row offsets."""
    df = features.add_returns(Chain(spark, tables_dir).prices, lengths)
    return df.select("symbol", "date", *[f"ret_{n}d" for n in lengths])


def moving_averages(spark: SparkSession, tables_dir: str, lengths=(5, 20)) -> DataFrame:
    """Per-symbol trailing means of adjusted close."""
    df = features.add_moving_averages(Chain(spark, tables_dir).prices, lengths)
    return df.select("symbol", "date", *[f"ma_{n}d" for n in lengths])


def rolling_volatility(spark: SparkSession, tables_dir: str, length: int = 10, min_periods: int = 2) -> DataFrame:
    """Per-symbol rolling sample standard deviation of daily returns."""
    df = features.add_volatility(features.add_returns(Chain(spark, tables_dir).prices, (1,)), length, min_periods)
    return df.select("symbol", "date", f"vol_{length}d")


def sign_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-row direction label per symbol-day."""
    return features.add_sign_label(Chain(spark, tables_dir).prices).select("symbol", "date", "target_label")


def threshold_labels(spark: SparkSession, tables_dir: str, horizon: int = 1, thresh: float = 0.003) -> DataFrame:
    """Forward-return label with a dead band."""
    df = features.add_threshold_label(Chain(spark, tables_dir).prices, horizon, thresh)
    return df.select("symbol", "date", "fwd_ret", "threshold_label")


def multi_horizon_labels(spark: SparkSession, tables_dir: str, horizons=(1, 5, 10), thresh: float = 0.003) -> DataFrame:
    """Threshold labels for several horizons, one row per (symbol, date, horizon)."""
    return features.multi_horizon_labels(Chain(spark, tables_dir).prices, horizons, thresh)


def label_market_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily prices with returns, moving averages, volatility and the next-day label."""
    c = Chain(spark, tables_dir)
    return storage.publish(c.labeled, c.out_dir("labeled_features"))


def label_balance_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BUY, SELL and unlabelled day counts per symbol."""
    return features.label_balance(Chain(spark, tables_dir).labeled)


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each symbol's daily returns."""
    return features.approx_return_quantiles(Chain(spark, tables_dir).labeled)


def latest_day_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled feature rows of the global latest day, features computed over full history."""
    return features.latest_date_rows(Chain(spark, tables_dir).labeled)
