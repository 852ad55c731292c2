"""The whole daily chain as one job, and CSV exchange of stage tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import features, merge, prices
from tickerflow.plans.context import Chain
from tickerflow.plans.news import collect_news
from tickerflow.plans.scoring import latest_signals
from tickerflow.plans.training import _train
from tickerflow.sources import csv_io, storage
from tickerflow.sources.tables import read_optional


# The rows read back equal the archive exactly.
STAGE_CSV_ROUND_TRIP_SQL = "SELECT seq, source, title, url, date, ingested_at FROM headline_archive"


def run_daily_signals(spark: SparkSession, tables_dir: str, end: dt.date | None = None, start: dt.date | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Landed news and quotes to saved model, per-symbol metrics and the latest signals.

    Stages run in order and each writes its table; a failing stage raises and stops the run, so
    no later stage reads stale output. Each stage reads the table the previous stage wrote, which
    also cuts the lineage. Tension rows with a missing or repeated date are set aside instead of
    multiplying price rows. Rerunning on the same inputs rewrites the same tables.
    """
    base = Chain(spark, tables_dir)
    out = out_dir or base.out_dir("daily")

    def stage(name: str) -> str:
        return f"{out}/{name}"

    # 1. news collection
    headlines = collect_news(base.payloads, stage("rejected_payloads"), stage("provider_article_counts"), stage("headlines"))
    headlines = storage.read_current(spark, stage("headlines")) if headlines is None else headlines
    if headlines is None:
        raise RuntimeError("news collection produced no headlines and no previous headline table exists")
    headlines = headlines.withColumn("seq", F.monotonically_increasing_id())

    # 2. prices, of all dates unless a range is asked for
    date_range = prices.default_date_range(start, end) if start or end else None
    price_rows = prices.ingest_prices(base.table("quote_downloads"), base.table("ticker_map"), date_range)
    price_table = storage.publish(price_rows, stage("prices"), if_not_empty=True)
    if price_table is None:
        raise RuntimeError("no price bar is left" + (f" in {date_range[0]} .. {date_range[1]}" if date_range else ""))

    # 3. headline scoring
    chain = Chain(spark, tables_dir, headlines=headlines)
    scored = storage.publish(chain.scored_headlines.select("source", "title", "url", "date", "vader_compound",
                                                           "finbert_sentiment"), stage("headlines_with_sentiment"))

    # 4. merge, with unusable tension rows set aside
    tension = read_optional(spark, tables_dir, "tension_scores")
    if tension is not None:
        storage.publish(merge.validate_tension_dates(tension), stage("rejected_tension_dates"))
        tension = merge.usable_tension(tension)
    merged = storage.publish(merge.merge_market_data(price_table, scored, tension), stage("merged_features"))

    # 5. market features and labels
    labeled = storage.publish(features.label_market_features(price_table), stage("labeled_features"))

    # 6. training, on the stored stage tables
    staged = StagedChain(spark, tables_dir, merged, labeled, out)
    _train(staged, name="daily_signal_model")

    # 7. latest signals
    signals = latest_signals(staged.model_dir("daily_signal_model"), staged.filled, staged.feature_names)
    return storage.publish(signals, stage("signals_latest"))


class StagedChain(Chain):
    """A chain whose merged and labeled tables are stored stage tables."""

    def __init__(self, spark, tables_dir, merged: DataFrame, labeled: DataFrame, out_dir: str):
        super().__init__(spark, tables_dir)
        self._merged, self._labeled, self._out = merged, labeled, out_dir

    @property
    def merged(self) -> DataFrame:
        return self._merged

    @property
    def labeled(self) -> DataFrame:
        return self._labeled

    @property
    def merged_labeled(self) -> DataFrame:
        added = [c for c in self._labeled.columns if c not in self._merged.columns]
        return self._merged.join(self._labeled.select("date", "symbol", *added), ["date", "symbol"], "inner")

    def model_dir(self, name: str = "signal_model") -> str:
        return f"{self._out}/models/{name}"

    def out_dir(self, *parts: str) -> str:
        return "/".join([self._out, *parts])

    def run_dir(self, *parts: str) -> str:
        return self.out_dir(*parts)


def stage_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline archive written as CSV with a header and read back with its declared schema."""
    c = Chain(spark, tables_dir)
    archive = c.archive
    path = c.out_dir("csv", "headline_archive")
    csv_io.write_csv(archive, path)
    return csv_io.read_csv(spark, path, archive.schema)
