"""Physical plan checks: filters reach the scan, windows share one exchange, no Python UDF runs."""

import contextlib
import datetime as dt
import io

from tests.compare import data_dir
from tickerflow.operators import signals
from tickerflow.operators.prices import price_state
from tickerflow.plans import market, text
from tickerflow.plans.context import Chain
from tickerflow.streaming import headlines


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_date_range_reaches_scan(spark):
    p = plan(market.price_date_range(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(date,2022-01-01), LessThanOrEqual(date,2024-12-31)" in p.split("PushedFilters")[1]


def test_features_run_on_one_shuffle(spark):
    p = plan(Chain(spark, data_dir("sf0.01")).labeled, "simple")
    assert p.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(symbol#" in p
    assert "EvalPython" not in p


def test_lexicon_scoring_moves_no_headlines(spark):
    p = plan(text.lexicon_sentiment(spark, data_dir("sf0.01")))
    assert "EvalPython" not in p
    assert "Exchange" not in p.split("Subqueries")[0]
    assert p.count("headline_archive.parquet") == 1


def test_merging_bars_into_a_history_deals_both_out_once(spark):
    bar = "ticker STRING, download_id LONG, downloaded_at TIMESTAMP, adj_close DOUBLE, close DOUBLE, open DOUBLE, high DOUBLE, low DOUBLE, volume LONG"
    at = dt.datetime(2024, 1, 2)
    day = [("A", at.date(), "a", i, at + dt.timedelta(days=i), float(i), 1.0, 1.0, 1.0, 1.0, 1) for i in (1, 2, 2, 3)]
    older, newer = (spark.createDataFrame(rows, f"symbol STRING, date DATE, {bar}") for rows in (day[1:], day[:2]))
    merged = price_state(newer, price_state(older).localCheckpoint())
    assert plan(merged, "simple").count("Exchange hashpartitioning") == 1
    row = merged.first()
    assert (row.last.adj_close, row.first.adj_close, sorted(row.ids)) == (3.0, 1.0, [1, 2, 3])


def test_rows_of_each_symbols_latest_day_are_worked_out_once(spark):
    df = spark.createDataFrame([("2024-01-01", "A"), ("2024-01-02", "A"), ("2024-01-01", "B"), (None, "B"), ("2024-01-03", None)], "date string, symbol string")
    latest = signals.scoring_day_rows(df, per_symbol=True)
    assert sorted(map(tuple, latest.collect())) == [("2024-01-01", "B"), ("2024-01-02", "A")]
    assert "Join" not in latest._jdf.queryExecution().optimizedPlan().toString()


def test_new_headlines_are_told_from_earlier_ones_without_moving_their_texts(spark):
    # Titles and urls made up for the test.
    rows = spark.createDataFrame([("a", None), ("a", ""), ("ab", "c"), ("a", "bc")], "title string, url string")
    assert rows.select(*headlines.fingerprint()).distinct().count() == 4
    assert [f.dataType.simpleString() for f in rows.select(*headlines.fingerprint()).schema] == ["bigint", "bigint"]
