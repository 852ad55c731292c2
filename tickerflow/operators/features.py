"""Per-symbol time-series features and forward-looking labels over row-offset windows.

Every window is ``partitionBy(symbol).orderBy(date)``. Offsets count rows, so a closed-market
(all-NULL) bar occupies a row and prices are never filled forward. The daily price table has one
row per (symbol, date), so a symbol's partition is bounded by its trading calendar; Catalyst plans
all lags, leads, means and deviations over one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.labels import sign_label, threshold_label
from tickerflow.sources.tables import require_columns

PRICE = "adj_close"


def symbol_window(symbol: str = "symbol", date: str = "date"):
    """Rows of one symbol in date order (price rows always carry a date)."""
    return Window.partitionBy(symbol).orderBy(F.asc(date))


def ratio_return(later: Column, earlier: Column) -> Column:
    """later / earlier - 1; NULL if either side is NULL or the divisor is zero."""
    return F.try_divide(later, earlier) - F.lit(1.0)


def add_returns(df: DataFrame, lengths=(1, 5), price: str = PRICE) -> DataFrame:
    """ret_<n>d = p / (p n rows earlier) - 1."""
    w = symbol_window()
    return df.withColumns({f"ret_{n}d": ratio_return(F.col(price), F.lag(price, n).over(w)) for n in lengths})


def add_moving_averages(df: DataFrame, lengths=(5, 20), price: str = PRICE) -> DataFrame:
    """ma_<n>d = mean of the non-NULL prices among the current row and the n - 1 before it."""
    w = symbol_window()
    return df.withColumns({f"ma_{n}d": F.avg(price).over(w.rowsBetween(-(n - 1), 0)) for n in lengths})


def add_volatility(df: DataFrame, length: int = 10, min_periods: int = 2, returns: str = "ret_1d") -> DataFrame:
    """vol_<n>d = sample standard deviation of the non-NULL returns in the last n rows, not annualised."""
    frame = symbol_window().rowsBetween(-(length - 1), 0)
    sd = F.stddev_samp(returns).over(frame)
    if min_periods > 2:
        sd = F.when(F.count(returns).over(frame) >= min_periods, sd)
    return df.withColumn(f"vol_{length}d", sd)


def add_sign_label(df: DataFrame, price: str = PRICE, column: str = "target_label") -> DataFrame:
    """BUY if the next row's price is higher, SELL if not; NULL when either price is unknown.

    An existing label column is left untouched.
    """
    if column in df.columns:
        return df
    nxt = F.lead(price, 1).over(symbol_window())
    return df.withColumn(column, sign_label(ratio_return(nxt, F.col(price))))


def forward_return(horizon: int, price: str = PRICE) -> Column:
    return ratio_return(F.lead(price, horizon).over(symbol_window()), F.col(price))


def add_threshold_label(df: DataFrame, horizon: int = 1, thresh: float = 0.003, price: str = PRICE) -> DataFrame:
    """fwd_ret over ``horizon`` rows and threshold_label: SELL below -thresh, BUY above thresh."""
    df = df.withColumn("fwd_ret", forward_return(horizon, price))
    return df.withColumn("threshold_label", threshold_label(F.col("fwd_ret"), thresh))


def multi_horizon_labels(df: DataFrame, horizons=(1, 5, 10), thresh: float = 0.003, price: str = PRICE) -> DataFrame:
    """One row per input row and horizon with fwd_ret and its threshold label.

    All horizons are computed in one window pass, then unpivoted with a generator.
    """
    wide = df.select("symbol", "date", *[forward_return(h, price).alias(f"f{h}") for h in horizons])
    rows = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"f{h}").alias("fwd_ret")) for h in horizons])
    long = wide.select("symbol", "date", F.inline(rows))
    return long.select(
        "symbol", "date", F.col("horizon").cast("int"), "fwd_ret", threshold_label(F.col("fwd_ret"), thresh).alias("label")
    )


def next_priced_returns(prices: DataFrame) -> DataFrame:
    """(date, symbol, r): return from each priced row to the symbol's next one, closed days bridged."""
    ahead = F.lead("adj_close").over(Window.partitionBy("symbol").orderBy("date"))
    priced = prices.where("adj_close > 0").select("date", "symbol", (ahead / F.col("adj_close") - 1).alias("r"))
    return priced.where("r is not null")


def label_market_features(prices: DataFrame) -> DataFrame:
    """Adds ret_1d, ret_5d, ma_5d, ma_20d, vol_10d and the next-day target_label."""
    require_columns(prices, ["date", "symbol", PRICE])
    df = add_returns(prices)
    df = add_moving_averages(df)
    df = add_volatility(df)
    return add_sign_label(df)


MARKET_FEATURES = ("ret_1d", "ret_5d", "ma_5d", "ma_20d", "vol_10d")


def label_balance(labeled: DataFrame) -> DataFrame:
    """Per symbol: rows, BUY, SELL and unlabelled counts."""
    t = F.col("target_label")
    return labeled.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t == "BUY").alias("buy"),
        F.count_if(t == "SELL").alias("sell"),
        F.count_if(t.isNull()).alias("unlabelled"),
    )


def approx_return_quantiles(labeled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each symbol's non-NULL daily returns (Greenwald-Khanna sketch).

    With the default accuracy the rank error is at most n / 10,000, far inside 1% of n, and the
    sketch merges map-side, so no symbol's returns are gathered in one place.
    """
    q = F.percentile_approx("ret_1d", [0.25, 0.5, 0.75], accuracy)
    return (
        labeled.where(F.col("ret_1d").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("symbol", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def latest_date_rows(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows on the global latest date, as a scalar subquery inside the same plan."""
    latest = df.agg(F.max(date))
    return df.where(F.col(date) == latest.scalar())
