"""Jobs that judge features and signals before anyone trades on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import dataset, drift, features, merge, signals, studies
from tickerflow.plans import training
from tickerflow.plans.context import Chain
from tickerflow.plans.market import DAILY_PRICES_SQL, LABELED_FEATURES_SQL, THRESHOLD_LABELS_SQL
from tickerflow.plans.text import DAILY_MEAN_SENTIMENT_SQL, TENSION_CLEAN_SQL, WHITESPACE_CLASS

# ---- reference SQL (DuckDB) -----------------------------------------------------------------

DAILY_TENSION_SQL = f"""
SELECT date, {', '.join(f'avg({c}) AS {c}' for c in studies.TENSION_SCORES)}
FROM ({TENSION_CLEAN_SQL}) WHERE date IS NOT NULL GROUP BY date
"""

TENSION_FEATURE_LAGS_SQL = f"""
WITH t AS ({DAILY_TENSION_SQL})
SELECT p.*, {', '.join(f't{n}.{c} AS lag{n}_{c}' for n in (1, 5, 20) for c in studies.TENSION_SCORES)}
FROM ({DAILY_PRICES_SQL}) p {' '.join(f'LEFT JOIN t t{n} ON t{n}.date + {n} = p.date' for n in (1, 5, 20))}
"""

FEATURE_LEAD_LAG_SQL = f"""
WITH t AS ({DAILY_TENSION_SQL}),
s AS (SELECT 'vader_compound' AS feature, date, vader_compound AS value FROM ({DAILY_MEAN_SENTIMENT_SQL})
      {' '.join(f"UNION ALL SELECT '{c}', date, {c} FROM t" for c in studies.TENSION_SCORES)}),
g AS (SELECT feature, CAST(unnest(range(21)) AS INTEGER) AS lag FROM (SELECT DISTINCT feature FROM s)),
r AS (SELECT date, ret_1d FROM ({LABELED_FEATURES_SQL}) WHERE ret_1d IS NOT NULL),
p AS (SELECT g.feature, g.lag, s.value, r.ret_1d FROM g JOIN s USING (feature) JOIN r ON r.date = s.date + g.lag
      WHERE s.value IS NOT NULL)
SELECT g.feature, g.lag, count(p.value) AS n,
  CASE WHEN min(p.value) < max(p.value) AND min(p.ret_1d) < max(p.ret_1d) THEN corr(p.value, p.ret_1d) END AS correlation
FROM g LEFT JOIN p ON p.feature = g.feature AND p.lag = g.lag GROUP BY g.feature, g.lag
"""

SIGNAL_THRESHOLD_SWEEP_SQL = f"""
WITH l AS (SELECT model_version, scored_on, p_up,
             NULLIF(upper(regexp_replace(symbol, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')), '') AS symbol
           FROM (SELECT DISTINCT * FROM signal_log) WHERE p_up IS NOT NULL AND NOT isnan(p_up)),
p AS (SELECT l.model_version, l.p_up, h.fwd_ret AS r, f.target_label = 'BUY' AS rose
      FROM l JOIN ({LABELED_FEATURES_SQL}) f ON f.date = l.scored_on AND f.symbol = l.symbol
      JOIN ({THRESHOLD_LABELS_SQL}) h ON h.date = f.date AND h.symbol = f.symbol WHERE f.target_label IS NOT NULL),
t AS (SELECT 'BUY' AS side, k / 20 AS t FROM range(10, 20) b(k) UNION ALL SELECT 'SELL', k / 20 FROM range(1, 11) b(k)),
x AS (SELECT model_version, side, t, CASE WHEN side = 'BUY' THEN p_up >= t ELSE p_up <= t END AS given,
        (side = 'BUY') = rose AS hit, CASE WHEN side = 'BUY' THEN r ELSE -r END AS earned FROM p, t)
SELECT model_version, side, CAST(t AS DECIMAL(3, 2)) AS threshold, count(*) FILTER (given) AS signals,
  count(*) FILTER (given AND hit) AS hits,
  count(*) FILTER (given AND hit) / NULLIF(count(*) FILTER (given), 0) AS hit_rate, avg(earned) FILTER (given) AS mean_return
FROM x GROUP BY model_version, side, t
"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH b AS (SELECT feature, value FROM (SELECT {', '.join(training.FEATURES)} FROM ({training.POSITIONED_SQL}) WHERE position < floor(n * 0.8))
           UNPIVOT (value FOR feature IN ({', '.join(training.FEATURES)}))),
o AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) AS i, count(*) OVER (PARTITION BY feature) AS n FROM b),
q AS (SELECT feature, k, min(value) AS cut FROM o, range(1, 10) r(k) WHERE i * 10 >= k * n GROUP BY feature, k),
c AS (SELECT feature, list(cut ORDER BY k) AS cuts FROM q GROUP BY feature),
m AS (SELECT feature, CAST(date_trunc('month', date) AS DATE) AS month, value FROM ({training.FILL_NULL_FEATURES_SQL})
      UNPIVOT (value FOR feature IN ({', '.join(training.FEATURES)}))),
bb AS (SELECT feature, len(list_filter(cuts, lambda x: x < value)) AS bin, count(*) AS n FROM b JOIN c USING (feature) GROUP BY ALL),
mb AS (SELECT feature, month, len(list_filter(cuts, lambda x: x < value)) AS bin, count(*) AS n FROM m JOIN c USING (feature) GROUP BY ALL),
t AS (SELECT feature, month, sum(n) AS rows FROM mb GROUP BY ALL),
s AS (SELECT t.feature, t.month, t.rows, greatest(0.0001, coalesce(mb.n, 0) / t.rows) AS m,
        greatest(0.0001, coalesce(bb.n, 0) / (SELECT max(n) FROM o)) AS b
      FROM t CROSS JOIN range(10) r(bin) LEFT JOIN mb ON mb.feature = t.feature AND mb.month = t.month AND mb.bin = r.bin
      LEFT JOIN bb ON bb.feature = t.feature AND bb.bin = r.bin)
SELECT feature, month, CAST(max(rows) AS BIGINT) AS rows, sum((m - b) * ln(m / b)) AS psi FROM s GROUP BY feature, month
"""

# ---- jobs -----------------------------------------------------------------------------------


def tension_feature_lags(spark: SparkSession, tables_dir: str, lags=(1, 5, 20)) -> DataFrame:
    """Daily prices with the tension scores of some days earlier, since they may move prices with a delay."""
    c = Chain(spark, tables_dir)
    return studies.join_tension_lags(c.prices, c.tension, lags)


def feature_lead_lag(spark: SparkSession, tables_dir: str, max_lag: int = 20) -> DataFrame:
    """Whether daily sentiment and tension scores lead returns, and by how many days."""
    c = Chain(spark, tables_dir)
    daily = merge.daily_text_features(c.lexicon_scores, with_class=False)
    names = ["vader_compound", *studies.TENSION_SCORES]
    if c.tension is not None:
        daily = daily.join(studies.daily_tension(c.tension), "date", "full")
    else:
        daily = daily.selectExpr("*", *[f"CAST(NULL AS DOUBLE) AS {name}" for name in studies.TENSION_SCORES])
    return studies.lead_lag(c.labeled, daily, names, max_lag)


def signal_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how profitably logged predictions were right at each threshold, per model version."""
    c = Chain(spark, tables_dir)
    days = features.add_threshold_label(c.labeled, 1, 0.0)
    return studies.threshold_sweep(signals.backtest_pairs(c.table("signal_log"), days, ("model_version",), ("fwd_ret",)))


def per_symbol_holdout_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether hold-out rows rose as often as the model's up-probability says, per symbol."""
    return studies.calibration(training.holdout_predictions(spark, tables_dir))


def feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's features have moved from the rows the model is trained on, to tell when to retrain."""
    c = Chain(spark, tables_dir)
    c.store_filled()
    return drift.monthly_drift(dataset.earliest_rows(c.training_rows, c.cut), c.filled, c.feature_names)
