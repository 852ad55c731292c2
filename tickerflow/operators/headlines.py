"""Archived headline operators: filtering, exact dedup, coverage and lateness audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.dates import MICROS_PER_DAY, day_start_micros, micros
from tickerflow.functions.text import has_title

ARCHIVE_COLUMNS = ("seq", "source", "title", "url", "date", "ingested_at")


def filter_empty_titles(archive: DataFrame) -> DataFrame:
    """Drop rows whose title is NULL or empty; whitespace-only titles stay."""
    return archive.where(has_title("title"))


def dedup_headlines(archive: DataFrame) -> DataFrame:
    """One row per exact (title, url), NULL equal to NULL: the row with the smallest seq.

    A partial ``min`` over a struct led by seq, so a headline repeated millions of times is
    reduced map-side and never gathered in one task.
    """
    first = F.min(F.struct("seq", "source", "date", "ingested_at")).alias("f")
    return archive.groupBy("title", "url").agg(first).select(
        F.col("f.seq").alias("seq"),
        F.col("f.source").alias("source"),
        "title",
        "url",
        F.col("f.date").alias("date"),
        F.col("f.ingested_at").alias("ingested_at"),
    )


def headline_coverage_by_day(archive: DataFrame) -> DataFrame:
    """Per (date, source): rows, distinct (title, url), empty titles, and first sightings."""
    per_day = archive.groupBy("date", "source").agg(
        F.count(F.lit(1)).alias("headlines"),
        # A struct is never NULL, so NULL title or url still counts as a value.
        F.count_distinct(F.struct("title", "url")).alias("distinct_headlines"),
        F.count_if(~has_title("title")).alias("empty_titles"),
    )
    first_seen = dedup_headlines(archive).groupBy("date", "source").agg(F.count(F.lit(1)).alias("first_seen"))
    return per_day.join(first_seen, ["date", "source"], "left").select(
        "date", "source", "headlines", "distinct_headlines", "empty_titles",
        F.coalesce("first_seen", F.lit(0)).cast("long").alias("first_seen"),
    )


def _lateness(kind: str, df: DataFrame, day: str, arrived: str) -> DataFrame:
    delay = micros(arrived) - day_start_micros(day)
    return df.select(
        F.lit(kind).alias("kind"),
        F.col(day).alias("day"),
        (delay >= MICROS_PER_DAY).alias("is_late"),
        F.floor(delay / F.lit(MICROS_PER_DAY)).cast("int").alias("delay_days"),
    )


def late_arrival_audit(archive: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per (kind, event day): rows, rows arriving on a later UTC day, and the largest whole-day delay."""
    both = _lateness("headline", archive, "date", "ingested_at").unionByName(
        _lateness("payload", payloads, "fetched_on", "landed_at")
    )
    return both.groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_late").alias("late"),
        F.max("delay_days").alias("max_delay_days"),
    )


def approx_daily_distinct_headlines(archive: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per date: exact rows and a sketch estimate of distinct (title, url) pairs.

    Pairs with a NULL title or url are not counted. The DataSketches HLL sketch keeps an exact
    list of hashed coupons while a day is small and switches to 2^lg_config_k registers (relative
    standard error about 0.8% at 14) when it grows; sketches merge map-side, so no day's headlines
    are gathered in one place. The pair enters the sketch as one 64-bit hash of both columns.
    """
    pair = F.when(F.col("title").isNotNull() & F.col("url").isNotNull(), F.xxhash64("title", "url"))
    return archive.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)), F.lit(0)).cast("double").alias(
            "approx_distinct"
        ),
    )
