"""Stored stage tables: results outlive the next run, and failed runs leave what was there."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tickerflow.operators import prices
from tickerflow.operators.model import ForestSettings
from tickerflow.operators.sentiment import lexicon_sentiment
from tickerflow.plans import daily, market, text, training
from tickerflow.plans.context import Chain
from tickerflow.sources import storage

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
TINY = ForestSettings(n_trees=3, max_depth=3)


@pytest.mark.parametrize("job", [
    market.daily_prices, market.label_market_features, text.merge_market_data, text.score_headlines])
def test_a_result_is_readable_after_the_next_run(spark, job):
    first = job(spark, SF)
    rows = sorted(map(repr, first.collect()))
    assert sorted(map(repr, job(spark, SF).collect())) == rows
    assert sorted(map(repr, first.collect())) == rows


def test_a_failed_write_leaves_the_former_version(spark):
    path = tempfile.mkdtemp() + "/table"
    storage.publish(spark.range(3), path)
    with pytest.raises(Exception):
        storage.publish(spark.range(1000).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")), path)
    assert storage.read_current(spark, path).count() == 3


def test_threads_may_ask_for_the_same_stage_together(spark):
    chain = Chain(spark, SF)
    with ThreadPoolExecutor(8) as pool:
        counts = set(pool.map(lambda _: chain.symbols.count(), range(8)))
    assert len(counts) == 1


def test_row_audit_counts_the_labels_in_use(spark):
    training.train_on_threshold_labels(spark, SF, thresh=0.01, settings=TINY)
    chain = Chain(spark, SF)
    audit = storage.read_current(spark, chain.out_dir("threshold_label_model_row_audit")).agg(F.sum("joined"), F.sum("kept"), F.sum("dropped")).first()
    calls = market.threshold_labels(spark, SF, thresh=0.01).select("date", "symbol", "threshold_label")
    joined = chain.filled.join(calls, ["date", "symbol"])
    assert audit[0] == joined.count() and audit[1] == joined.where("threshold_label is not null").count() and audit[2] == audit[0] - audit[1] > 0


def test_the_day_of_the_run_does_not_change_the_daily_chain(spark, monkeypatch):
    def latest_rows(path, filled, features):
        return filled.groupBy("symbol").agg(F.max("date"), F.count("*"))

    monkeypatch.setattr(daily, "_train", lambda *_, **__: None)
    monkeypatch.setattr(daily, "latest_signals", latest_rows)
    results = []
    for year in (2025, 2031):
        clock = SimpleNamespace(now=lambda zone, year=year: dt.datetime(year, 12, 1, tzinfo=zone))
        monkeypatch.setattr(prices, "dt", SimpleNamespace(datetime=clock, timezone=dt.timezone, timedelta=dt.timedelta, date=dt.date))
        results.append(sorted(map(tuple, daily.run_daily_signals(spark, SF, out_dir=tempfile.mkdtemp()).collect())))
    assert results[0] == results[1] and results[0]


def test_lexicon_lookup_does_not_depend_on_the_lexicons_size(spark):
    titles = spark.createDataFrame([(1, "good very bad"), (2, "word7 WORD7499!"), (3, None)], "seq long, title string")
    small = spark.createDataFrame([("good", 2.0, "word"), ("bad", -1.0, "word"), ("very", 0.3, "booster"), ("word7", 1.0, "word"), ("word7499", 1.0, "word")], "token string, valence double, kind string")
    large = small.union(spark.range(10, 7499).select(F.concat(F.lit("word"), "id"), F.lit(9.0), F.lit("word")))
    assert lexicon_sentiment(titles, small).collect() == lexicon_sentiment(titles, large).collect()


def test_training_reads_feature_rows_that_were_worked_out_once(spark):
    chain = Chain(spark, SF)
    for rows in (chain.positioned, chain.filled, chain.symbols):
        assert rows.count() > 0
        assert all("/runs/" in path for path in rows.inputFiles())
    assert chain.n_training == chain.positioned.count()
