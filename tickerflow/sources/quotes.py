"""Multi-ticker quote downloads to long per-ticker bars, and the vendor-ticker map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.text import nan_to_null, normalize_symbol

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
# Output order of the daily price table.
PRICE_COLUMNS = ("adj_close", "close", "open", "high", "low", "volume")


def normalise_field_name(name: str) -> str:
    """Lower-case, spaces to underscores: 'Adj Close' -> 'adj_close'."""
    return name.strip().lower().replace(" ", "_")


def unpivot_quote_downloads(quotes: DataFrame, bars_column: str = "bars") -> DataFrame:
    """One row per bars element, closed-market (all-NULL) bars and repeated rows included.

    Field names are normalised; a field the download lacks, such as 'Adj Close', becomes NULL, and
    NaN reads as NULL. Runs as a generator inside the scan stage, with no shuffle.
    """
    element = quotes.schema[bars_column].dataType.elementType
    if not isinstance(element, T.StructType):
        raise ValueError(f"{bars_column} must be an array of structs")
    by_norm = {normalise_field_name(f.name): f.name for f in element.fields}
    bar = F.col("bar")

    def field(norm: str, dtype: str):
        src = by_norm.get(norm)
        value = bar[src] if src is not None else F.lit(None)
        value = value.cast(dtype)
        return (nan_to_null(value) if dtype == "double" else value).alias(norm)

    return quotes.select("download_id", "date", "downloaded_at", F.explode(bars_column).alias("bar")).select(
        "download_id",
        "date",
        "downloaded_at",
        field("ticker", "string"),
        field("open", "double"),
        field("high", "double"),
        field("low", "double"),
        field("close", "double"),
        field("adj_close", "double"),
        field("volume", "bigint"),
    )


def listed_tickers(ticker_map: DataFrame) -> DataFrame:
    """Vendor ticker to normalised display symbol; rows whose symbol normalises to NULL are dropped."""
    return ticker_map.select("ticker", normalize_symbol("symbol").alias("symbol")).where(F.col("symbol").isNotNull())


def map_tickers_to_symbols(quotes: DataFrame, ticker_map: DataFrame) -> DataFrame:
    """Every quoted ticker with its bar count, whether the map lists it, and its display symbol."""
    counts = unpivot_quote_downloads(quotes).groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    mapping = ticker_map.select(F.col("ticker").alias("m_ticker"), normalize_symbol("symbol").alias("symbol"))
    joined = counts.join(mapping, counts["ticker"] == mapping["m_ticker"], "left")
    return joined.select(
        "ticker",
        F.col("m_ticker").isNotNull().alias("listed"),
        "symbol",
        "bars",
    )
