"""A price history without false jumps where a later download restates adjusted closes.

A download usually covers only the latest part of a symbol's history, at a new level after a split or
dividend. Merging it takes the earliest day that both the history and the download price, the anchor,
and brings the older bars to the download's level there.

No download has to be merged in turn. What a bar's predecessor was, and so every anchor, follows from
the order of the downloads that cover each day; only the few anchors of a symbol depend on each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.sources.quotes import PRICE_COLUMNS

_ANCHORS = "array<struct<batch: struct<at: timestamp, id: bigint>, date: date, ratio: double>>"


def _applied(anchors: Column, date: Column, after: Column, before: Column | None = None) -> Column:
    """Product of the ratios of all batches after one (and before another) whose anchor is later than ``date``."""
    def times(product: Column, a: Column) -> Column:
        counts = (a["batch"] > after) & (a["date"] > date)
        return F.when(counts if before is None else counts & (a["batch"] < before), product * a["ratio"]).otherwise(product)
    return F.aggregate(anchors, F.lit(1.0), times)


def rebased_prices(bars: DataFrame) -> DataFrame:
    """Newest bar per (symbol, date) of mapped download bars, its adj_close at the level of the last download.

    ``factor`` is what the bar's own adj_close was multiplied by. A batch, all bars of a symbol in one
    download, rescales the stored bars before its anchor that it does not replace; without a day on which
    both prices are above 0 it rescales nothing. Repeated rows count once.
    """
    batch = F.struct(F.col("downloaded_at").alias("at"), F.col("download_id").alias("id")).alias("batch")
    chosen = bars.repartition("symbol").groupBy("symbol", "date", batch).agg(F.min(F.struct("ticker", *PRICE_COLUMNS)).alias("bar"))
    day = Window.partitionBy("symbol", "date").orderBy("batch")
    supplied = chosen.select(
        "symbol", "date", "batch", "bar", F.lag(F.struct("batch", "bar.adj_close")).over(day).alias("former"),
        F.lead("batch").over(day).isNull().alias("newest"))

    both = (F.col("bar.adj_close") > 0) & (F.col("former.adj_close") > 0)
    found = supplied.where(both).groupBy("symbol", "batch").agg(
        F.min_by(F.struct("date", "former", F.col("bar.adj_close").alias("adj_close")), "date").alias("anchor"))
    raw = found.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("batch", "anchor"))).alias("raw"))

    def with_ratio(known: Column, x: Column) -> Column:
        """The stored price at the anchor has itself been rescaled by the batches since it was supplied."""
        anchor = x["anchor"]
        level = anchor["former"]["adj_close"] * _applied(known, anchor["date"], anchor["former"]["batch"], x["batch"])
        return F.concat(known, F.array(F.struct(
            x["batch"].alias("batch"), anchor["date"].alias("date"), (anchor["adj_close"] / level).alias("ratio"))))

    anchors = raw.select("symbol", F.aggregate("raw", F.array().cast(_ANCHORS), with_ratio).alias("anchors"))
    final = supplied.where("newest").join(anchors, "symbol", "left").select(
        "date", "symbol", "bar", F.coalesce(_applied(F.col("anchors"), F.col("date"), F.col("batch")), F.lit(1.0)).alias("factor"))
    return final.select(
        "date", "symbol", (F.col("bar.adj_close") * F.col("factor")).alias("adj_close"),
        *[F.col(f"bar.{c}").alias(c) for c in PRICE_COLUMNS if c != "adj_close"], "factor")
