"""Lags, lead-lag correlations, threshold sweeps and calibration on small inputs worked out by hand."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tickerflow.operators import dataset, drift, studies

D0 = dt.date(2024, 3, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def test_tension_lags_average_a_day_and_never_multiply(spark):
    prices = spark.createDataFrame([(day(1), "A"), (day(1), "B"), (day(5), "A"), (None, "A")], "date DATE, symbol STRING")
    rows = [(D0, 0.2), (D0, 0.4), (D0, float("nan")), (None, 0.9), (day(1), 0.8)]
    tension = spark.createDataFrame([(d, x, x, x, x) for d, x in rows], "date DATE, " + ", ".join(f"{c} DOUBLE" for c in studies.TENSION_SCORES))
    out = studies.join_tension_lags(prices, tension).collect()
    got = {(r.date, r.symbol): (r.lag1_strait_tension, r.lag5_strait_tension, r.lag20_strait_tension) for r in out}
    assert len(out) == 4 and math.isclose(got[day(1), "A"][0], 0.3) and got[day(1), "A"] == got[day(1), "B"]
    assert math.isclose(got[day(5), "A"][1], 0.3) and got[day(5), "A"][0] is None and got[None, "A"] == (None, None, None)
    absent = studies.join_tension_lags(prices, None)
    assert absent.columns == studies.join_tension_lags(prices, tension.limit(0)).columns and absent.count() == 4


def test_lead_lag_finds_the_delay(spark):
    values = [0.1, 0.5, 0.2, 0.9, 0.3]
    daily = spark.createDataFrame([(day(i), v, 1.0) for i, v in enumerate(values)], "date DATE, s DOUBLE, flat DOUBLE")
    # Returns repeat the series two days later, for two symbols.
    returns = spark.createDataFrame([(day(i + 2), v) for i, v in enumerate(values) for _ in range(2)] + [(None, 1.0), (D0, None)],
                                    "date DATE, ret_1d DOUBLE")
    got = {(r.feature, r.lag): (r.n, r.correlation) for r in studies.lead_lag(returns, daily, ["s", "flat"], 8).collect()}
    assert len(got) == 18
    assert got["s", 2][0] == 10 and math.isclose(got["s", 2][1], 1.0)
    assert got["s", 1][0] == 8 and got["s", 1][1] < 0
    assert got["flat", 2] == (10, None) and got["s", 8] == (0, None)


def test_threshold_sweep_counts_equal_probabilities(spark):
    rows = [("m", 0.55, 1.0, 0.1), ("m", 0.6, 0.0, -0.2), ("m", 0.05, 0.0, -0.3)]
    out = studies.threshold_sweep(spark.createDataFrame(rows, "model_version STRING, p_up DOUBLE, label DOUBLE, fwd_ret DOUBLE")).collect()
    got = {(r.side, str(r.threshold)): (r.signals, r.hits, r.hit_rate, r.mean_return) for r in out}
    assert len(got) == 20
    assert got["BUY", "0.55"][:3] == (2, 1, 0.5) and math.isclose(got["BUY", "0.55"][3], -0.05)
    assert got["BUY", "0.60"][:2] == (1, 0) and got["BUY", "0.65"] == (0, 0, None, None)
    assert got["SELL", "0.05"] == (1, 1, 1.0, 0.3)


def test_calibration_bounds_belong_to_the_upper_tenth(spark):
    rows = [("A", 0.4, 1.0), ("A", 0.39999, 0.0), ("A", 1.0, 1.0), ("A", 0.95, 0.0), ("A", 0.0, 0.0)]
    out = studies.calibration(spark.createDataFrame(rows, "symbol STRING, p_up DOUBLE, label DOUBLE")).collect()
    assert {r.decile: (r.rows, r.rose, r.rose_share) for r in out} == {4: (1, 1, 1.0), 3: (1, 0, 0.0), 9: (2, 1, 0.5), 0: (1, 0, 0.0)}


def test_quantile_cuts_are_exact(spark):
    values = [0.0] * 700 + [float(i * 7919 % 1000) for i in range(1000)] + [-1.5] * 3
    rows = [("many_zeros", v) for v in values] + [("few", v) for v in (3.0, 1.0, 2.0)]
    got = {r.feature: r.cuts for r in drift.quantile_cuts(spark.createDataFrame(rows, "feature string, value double")).collect()}
    ranked = sorted(values)
    assert got["many_zeros"] == [ranked[-(-k * len(ranked) // 10) - 1] for k in range(1, 10)]
    assert got["few"] == [1.0] * 3 + [2.0] * 3 + [3.0] * 3


def test_earliest_rows_are_those_with_the_lowest_positions(spark):
    rows = [(None, "A", 0)] + [(f"2024-01-0{1 + i % 4}", "AB"[i % 2], i * 7 % 5) for i in range(20)]
    df = spark.createDataFrame(rows, "date string, symbol string, x int")
    numbered = dataset.with_positions(df)
    for n in (0, 1, 6, 8, 11, 21, 30):
        want = numbered.where(F.col("position") < n).drop("position")
        got = dataset.earliest_rows(df, n)
        assert sorted(map(tuple, got.collect())) == sorted((r.date, r.symbol, r.x) for r in want.collect()), n
