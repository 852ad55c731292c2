"""Approximate queries against brute-force exact answers within their stated error bounds."""

import math

import pytest

from tests.compare import data_dir, duck
from tickerflow.plans import market
from tickerflow.plans.market import LABELED_FEATURES_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_quartiles_within_one_percent_rank(spark, scale):
    d = data_dir(scale)
    values = {}
    for sym, v in duck(d).execute(f"SELECT symbol, ret_1d FROM ({LABELED_FEATURES_SQL}) WHERE ret_1d IS NOT NULL").fetchall():
        values.setdefault(sym, []).append(v)
    got = market.approx_return_quantiles(spark, d).collect()
    assert {r.symbol for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.symbol])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, f"{est} is not one of the symbol's values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
