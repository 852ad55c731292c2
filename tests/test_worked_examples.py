"""Audits, merges and backtests on a few rows made up for the tests, with answers worked out by hand."""

import datetime as dt
import tempfile

import pytest

from tickerflow.operators import analyst, headlines, price_history, prices, signals
from tickerflow.sources.storage import batch_name, next_batch
from tickerflow.sources.tables import require_columns
from tickerflow.streaming import live_signals

DAY, NEXT = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
QUOTES = ("download_id long, date date, downloaded_at timestamp, "
          "bars array<struct<ticker string, Open double, High double, Low double, Close double, `Adj Close` double, Volume long>>")


def at(day, hour=0):
    return dt.datetime(2025, 2, day, hour)


def download(number, date, downloaded_at, **adjusted):
    return number, date, downloaded_at, [(ticker, 1.0, 1.0, 1.0, 1.0, price, 5) for ticker, price in adjusted.items()]


@pytest.fixture
def ticker_map(spark):
    return spark.createDataFrame([("T1", " aa "), ("T2", "AA"), ("T3", "BB")], "ticker string, symbol string")


def test_competing_bars(spark, ticker_map):
    # Later download first, then the larger id, then the smaller ticker.
    rows = [download(1, DAY, at(3), T1=1.0), download(2, DAY, at(2), T1=2.0), download(1, NEXT, at(3), T1=3.0),
            download(4, NEXT, at(3), T2=5.0, T1=4.0), download(4, NEXT, at(3), X9=9.0)]
    got = prices.ingest_prices(spark.createDataFrame(rows, QUOTES), ticker_map)
    assert {(r.date, r.symbol, r.adj_close) for r in got.collect()} == {(DAY, "AA", 1.0), (NEXT, "AA", 4.0)}


def test_merging_downloads(spark, ticker_map):
    path = tempfile.mkdtemp() + "/history"
    newest = [download(3, DAY, at(3), T1=1.5, T3=None), download(3, NEXT, at(3), T3=7.0)]
    late = [download(1, DAY, at(1), T1=1.0, T3=None)]
    want = {(DAY, "AA", 1.5, 2, True), (DAY, "BB", None, 2, False), (NEXT, "BB", 7.0, 1, False)}
    for rows in ([], newest, late, late + newest, []):
        price_history.merge_downloads(spark.createDataFrame(rows, QUOTES), ticker_map, path, next_batch(spark, path))
    got = {(r.date, r.symbol, r.adj_close, r.downloads, r.revised) for r in price_history.read_history(spark, path).collect()}
    assert got == want and next_batch(spark, path) == batch_name(5)
    # A batch that is run again does not see what it stored before.
    price_history.merge_downloads(spark.createDataFrame(late, QUOTES), ticker_map, path, batch_name(1))
    assert price_history.read_history(spark, path).count() == 3


def test_signals_in_need_of_new_scores(spark):
    rows = spark.createDataFrame([("A", DAY), ("A", NEXT), ("B", DAY), ("C", NEXT), ("D", DAY)], "symbol string, date date")
    bars, news = rows.where("symbol = 'D'"), spark.createDataFrame([(NEXT,)], "date date")
    got = live_signals.affected_rows(rows, bars, news).collect()
    assert sorted((r.symbol, r.date) for r in got) == [("A", DAY), ("A", NEXT), ("C", NEXT), ("D", DAY)]


def test_first_label_counts(spark):
    feed = [(3, "2025-01-31", "AA", "SELL"), (2, "01/31/2025", " aa", "BUY"), (1, "junk", "AA", "BUY"), (4, "2025-02-01", "AA", "HOLD"),
            (5, "2025-01-31", "BB", "bear"), (6, "2025-02-01", "BB", "BUY"), (7, "2025-02-01", None, "BUY")]
    first = analyst.dedup_labels(spark.createDataFrame(feed, "seq long, date string, symbol string, label string"))
    assert sorted(r.seq for r in first.collect()) == [2, 4, 5, 6]
    days = [(DAY, "AA", "BUY"), (NEXT, "AA", "SELL"), (DAY, "BB", "BUY"), (NEXT, "BB", "BUY")]
    got = analyst.label_agreement(spark.createDataFrame(days, "date date, symbol string, target_label string"), first)
    assert {(r.symbol, r.matched, r.agree, r.agreement_rate) for r in got.collect()} == {("AA", 1, 1, 1.0), ("BB", 2, 1, 0.5)}


def test_predictions_meet_their_outcome(spark):
    log = [(1, DAY, "aa", 0.7), (1, DAY, "aa", 0.7), (1, DAY, "BB", 0.5), (1, DAY, "CC", float("nan")), (2, NEXT, "AA", 0.9)]
    days = [(DAY, "AA", "SELL"), (DAY, "BB", "BUY"), (DAY, "CC", "BUY"), (NEXT, "AA", None)]
    got = signals.backtest_pairs(spark.createDataFrame(log, "run_id long, scored_on date, symbol string, p_up double"),
                                 spark.createDataFrame(days, "date date, symbol string, target_label string"))
    assert {(r.symbol, r.label, r.prediction) for r in got.collect()} == {("AA", 0.0, 1.0), ("BB", 1.0, 0.0)} and got.count() == 2


def test_headline_audits(spark):
    schema = "seq long, source string, title string, url string, date date, ingested_at timestamp"
    archive = spark.createDataFrame(
        [(1, "S", "a", None, DAY, dt.datetime(2025, 1, 31, 23, 59)), (2, "S", "a", None, DAY, at(1)), (3, "S", "", "u", DAY, at(3, 1)),
         (4, "S", "a", None, NEXT, at(1)), (5, "R", "b", None, NEXT, at(1))], schema)
    coverage = headlines.headline_coverage_by_day(archive).collect()
    assert {(r.date, r.source, r.headlines, r.distinct_headlines, r.empty_titles, r.first_seen) for r in coverage} == {
        (DAY, "S", 3, 2, 1, 2), (NEXT, "S", 1, 1, 0, 0), (NEXT, "R", 1, 1, 0, 1)}
    payloads = spark.createDataFrame([(DAY, at(2))], "fetched_on date, landed_at timestamp")
    late = headlines.late_arrival_audit(archive, payloads).collect()
    assert {(r.kind, r.day, r.rows, r.late, r.max_delay_days) for r in late} == {
        ("headline", DAY, 3, 2, 3), ("headline", NEXT, 2, 0, 0), ("payload", DAY, 1, 1, 2)}


def test_missing_columns_are_named(spark):
    with pytest.raises(ValueError, match="b, c"):
        require_columns(spark.range(1).withColumnRenamed("id", "a"), ["a", "b", "c"])
