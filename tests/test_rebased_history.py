"""Rebased price histories against merging the downloads one after the other."""

import datetime as dt
import math

import pytest

from tests.compare import data_dir
from tickerflow.operators import prices, price_rebase
from tickerflow.plans import market
from tickerflow.plans.context import Chain

BARS = ("symbol STRING, date DATE, downloaded_at TIMESTAMP, download_id BIGINT, ticker STRING, adj_close DOUBLE, "
        "close DOUBLE, open DOUBLE, high DOUBLE, low DOUBLE, volume BIGINT")


def day(n):
    return dt.date(2024, 5, 1) + dt.timedelta(days=n)


def bar(download, date, adj, ticker="T", symbol="A"):
    return symbol, day(date), dt.datetime(2024, 6, download), download, ticker, adj, 10.0, 10.0, 10.0, 10.0, 5


def merged_in_turn(rows):
    """{(symbol, date): (adj_close, factor)} after merging each symbol's downloads in order."""
    batches = {}
    for r in rows:
        same_day = batches.setdefault((r.symbol, r.downloaded_at, r.download_id), {}).setdefault(r.date, (r.ticker, r.adj_close))
        if r.ticker < same_day[0]:
            batches[r.symbol, r.downloaded_at, r.download_id][r.date] = (r.ticker, r.adj_close)
    stored = {}
    for symbol, *_ in (keys := sorted(batches)):
        stored[symbol] = {}
    for key in keys:
        old, new = stored[key[0]], {date: adj for date, (_, adj) in batches[key].items()}
        shared = [d for d in new if (new[d] or 0) > 0 and d in old and (old[d][0] or 0) > 0]
        if shared:
            anchor = min(shared)
            ratio = new[anchor] / old[anchor][0]
            for d, (adj, factor) in old.items():
                if d < anchor and d not in new:
                    old[d] = (None if adj is None else adj * ratio, factor * ratio)
        old.update({d: (adj, 1.0) for d, adj in new.items()})
    return {(symbol, d): bar for symbol, days in stored.items() for d, bar in days.items()}


def assert_equal_history(out, bars):
    got = {(r.symbol, r.date): (r.adj_close, r.factor) for r in out.collect()}
    want = merged_in_turn(bars.select("symbol", "date", "downloaded_at", "download_id", "ticker", "adj_close").collect())
    assert got.keys() == want.keys()
    for key, (adj, factor) in want.items():
        assert math.isclose(got[key][1], factor, rel_tol=1e-9), key
        assert (got[key][0] is None) == (adj is None) and (adj is None or math.isclose(got[key][0], adj, rel_tol=1e-9)), key


def test_a_restated_download_scales_older_bars(spark):
    rows = [bar(1, 0, 100.0), bar(1, 1, 102.0), bar(1, 2, 104.0), bar(2, 1, 51.0), bar(2, 2, 52.0), bar(2, 3, 53.0)]
    out = {r.date: (r.adj_close, r.factor) for r in price_rebase.rebased_prices(spark.createDataFrame(rows, BARS)).collect()}
    assert out == {day(0): (50.0, 0.5), day(1): (51.0, 1.0), day(2): (52.0, 1.0), day(3): (53.0, 1.0)}


def test_chains_of_downloads_nulls_and_copies(spark):
    rows = [
        bar(1, 0, 100.0), bar(1, 1, 110.0), bar(1, 2, None), bar(1, 3, 120.0), bar(1, 4, 0.0),
        bar(2, 3, 60.0), bar(2, 4, 61.0), bar(2, 4, 61.0), bar(2, 5, 62.0),
        bar(3, 1, 11.0), bar(3, 5, None),                        # its anchor has been rescaled before
        bar(4, 8, 7.0), bar(5, 4, 6.0), bar(5, 8, 1.0),          # no shared day, then two
        bar(1, 0, 5.0, "S"), bar(1, 0, 3.0, symbol="B"), bar(2, 0, None, symbol="B"), bar(3, 0, 4.0, symbol="B"),
    ]
    bars = spark.createDataFrame(rows, BARS)
    assert_equal_history(price_rebase.rebased_prices(bars), bars)
    assert price_rebase.rebased_prices(bars.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_tables(spark, tables):
    c = Chain(spark, data_dir(tables))
    bars = prices.mapped_bars(c.table("quote_downloads"), c.table("ticker_map"))
    assert_equal_history(market.rebase_price_history(spark, data_dir(tables)), bars)
