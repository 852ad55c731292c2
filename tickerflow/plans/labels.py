"""Analyst label feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.functions.labels import DOWN_WORDS, UP_WORDS
from tickerflow.functions.text import WHITESPACE_CLASS
from tickerflow.operators import analyst
from tickerflow.plans.context import Chain
from tickerflow.plans.market import LABELED_FEATURES_SQL

# ---- reference SQL (DuckDB) -----------------------------------------------------------------

_TRIM = f"regexp_replace(@, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"

PARSE_LABEL_DATES_SQL = f"""
WITH t AS (SELECT seq, date AS date_raw, {_TRIM.replace('@', 'date')} AS s FROM analyst_labels)
SELECT seq, date_raw,
  CASE WHEN regexp_full_match(s, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}:?\\d{{2}})?)?')
         THEN TRY_CAST(substr(s, 1, 10) AS DATE)
       WHEN regexp_full_match(s, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN TRY_CAST(try_strptime(s, '%m/%d/%Y') AS DATE)
  END AS date
FROM t
"""

NORMALIZE_SYMBOLS_SQL = f"""
SELECT seq, symbol AS symbol_raw, NULLIF(upper({_TRIM.replace('@', 'symbol')}), '') AS symbol FROM analyst_labels
"""

BINARY_LABEL_SQL = (
    f"CASE WHEN lower({_TRIM}) IN ({', '.join(repr(w) for w in UP_WORDS)}) THEN 1.0 "
    f"WHEN lower({_TRIM}) IN ({', '.join(repr(w) for w in DOWN_WORDS)}) THEN 0.0 END"
)

BINARY_LABELS_SQL = f"SELECT seq, label AS label_raw, {BINARY_LABEL_SQL.replace('@', 'label')} AS label FROM analyst_labels"

DEDUP_LABELS_SQL = f"""
WITH n AS (SELECT d.date, s.symbol, a.seq, a.label FROM analyst_labels a
           JOIN ({PARSE_LABEL_DATES_SQL}) d USING (seq) JOIN ({NORMALIZE_SYMBOLS_SQL}) s USING (seq)
           WHERE d.date IS NOT NULL AND s.symbol IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY date, symbol ORDER BY seq) AS rn FROM n)
SELECT date, symbol, seq, label FROM r WHERE rn = 1
"""

JOIN_FEATURES_LABELS_SQL = f"""
SELECT f.date, f.symbol, f.adj_close, f.ret_1d, f.ret_5d, f.ma_5d, f.ma_20d, f.vol_10d, l.label,
       {BINARY_LABEL_SQL.replace('@', 'l.label')} AS label_value
FROM ({LABELED_FEATURES_SQL}) f JOIN ({DEDUP_LABELS_SQL}) l USING (date, symbol)
"""

LABEL_AGREEMENT_SQL = f"""
WITH p AS (
  SELECT j.symbol, j.label_value, f.target_label FROM ({JOIN_FEATURES_LABELS_SQL}) j
  JOIN ({LABELED_FEATURES_SQL}) f USING (date, symbol)
  WHERE j.label_value IS NOT NULL AND f.target_label IS NOT NULL)
SELECT symbol, count(*) AS matched,
  count(*) FILTER (WHERE (label_value = 1 AND target_label = 'BUY') OR (label_value = 0 AND target_label = 'SELL')) AS agree,
  count(*) FILTER (WHERE (label_value = 1 AND target_label = 'BUY') OR (label_value = 0 AND target_label = 'SELL'))
    / count(*) AS agreement_rate
FROM p GROUP BY symbol
"""

# ---- jobs -----------------------------------------------------------------------------------


def parse_label_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's delivered date texts read leniently as calendar days."""
    return analyst.parse_label_dates(Chain(spark, tables_dir).table("analyst_labels"))


def normalize_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's delivered symbols trimmed and upper-cased."""
    return analyst.normalize_symbols(Chain(spark, tables_dir).table("analyst_labels"))


def binary_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's label texts mapped to 1.0 (up), 0.0 (down) or NULL."""
    return analyst.binary_labels(Chain(spark, tables_dir).table("analyst_labels"))


def dedup_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First feed row per normalised (date, symbol)."""
    return analyst.dedup_labels(Chain(spark, tables_dir).table("analyst_labels"))


def join_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market features joined with the deduplicated feed labels."""
    c = Chain(spark, tables_dir)
    return analyst.join_features_labels(c.labeled, analyst.dedup_labels(c.table("analyst_labels")))


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: how often the feed's call matches the realised next-day direction."""
    c = Chain(spark, tables_dir)
    return analyst.label_agreement(c.labeled, analyst.dedup_labels(c.table("analyst_labels")))
