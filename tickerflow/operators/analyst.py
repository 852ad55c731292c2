"""External analyst label feed: lenient parsing, normalisation, dedup and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.dates import lenient_date
from tickerflow.functions.labels import binary_label
from tickerflow.functions.text import normalize_symbol


def parse_label_dates(labels: DataFrame) -> DataFrame:
    return labels.select("seq", F.col("date").alias("date_raw"), lenient_date("date").alias("date"))


def normalize_symbols(labels: DataFrame) -> DataFrame:
    return labels.select("seq", F.col("symbol").alias("symbol_raw"), normalize_symbol("symbol").alias("symbol"))


def binary_labels(labels: DataFrame) -> DataFrame:
    return labels.select("seq", F.col("label").alias("label_raw"), binary_label("label").alias("label"))


def dedup_labels(labels: DataFrame) -> DataFrame:
    """First feed row (smallest seq) per normalised (date, symbol); rows missing either are dropped."""
    norm = labels.select(
        lenient_date("date").alias("date"), normalize_symbol("symbol").alias("symbol"), "seq", "label"
    ).where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    first = F.min(F.struct("seq", "label")).alias("f")
    return norm.groupBy("date", "symbol").agg(first).select("date", "symbol", "f.seq", "f.label")


def join_features_labels(labeled: DataFrame, first_labels: DataFrame) -> DataFrame:
    """Inner join on (date, symbol); one copy of adj_close, the label text and its 0/1 value."""
    feats = labeled.select("date", "symbol", "adj_close", "ret_1d", "ret_5d", "ma_5d", "ma_20d", "vol_10d")
    return feats.join(first_labels.select("date", "symbol", "label"), ["date", "symbol"], "inner").withColumn(
        "label_value", binary_label("label")
    )


def label_agreement(labeled: DataFrame, first_labels: DataFrame) -> DataFrame:
    """Per symbol: feed labels with a direction matched to a realised next-day label, and agreement."""
    realised = labeled.select("date", "symbol", "target_label").where(F.col("target_label").isNotNull())
    pairs = (
        realised.join(first_labels.select("date", "symbol", "label"), ["date", "symbol"], "inner")
        .withColumn("label_value", binary_label("label"))
        .where(F.col("label_value").isNotNull())
    )
    agree = ((F.col("label_value") == 1.0) & (F.col("target_label") == "BUY")) | (
        (F.col("label_value") == 0.0) & (F.col("target_label") == "SELL")
    )
    return (
        pairs.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("matched"), F.count_if(agree).alias("agree"))
        .withColumn("agreement_rate", F.col("agree") / F.col("matched"))
    )
