"""Sentiment and merge jobs: headline scores, daily text features, and the date joins onto prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.text import WHITESPACE_CLASS
from tickerflow.operators import dataset, merge, rated_sentiment, sentiment, session_sentiment
from tickerflow.operators.model import save_model
from tickerflow.plans.context import Chain
from tickerflow.plans.market import DAILY_PRICES_SQL
from tickerflow.sources import storage

# ---- reference SQL (DuckDB) -----------------------------------------------------------------

LEXICON_SENTIMENT_SQL = f"""
WITH t AS (
  SELECT seq, string_split_regex(coalesce(title, ''), '{WHITESPACE_CLASS}+') AS raw FROM headline_archive),
c AS (
  SELECT seq, list_filter(list_transform(raw, lambda x: lower(regexp_replace(x, '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g'))),
                          lambda x: length(x) > 0) AS toks FROM t),
e AS (
  SELECT seq, toks, generate_subscripts(toks, 1) AS i FROM c),
x AS (
  SELECT seq, toks[i] AS tok, CASE WHEN i > 1 THEN toks[i - 1] END AS p1, CASE WHEN i > 2 THEN toks[i - 2] END AS p2,
         CASE WHEN i > 3 THEN toks[i - 3] END AS p3 FROM e),
s AS (
  SELECT x.seq,
    sum((w.valence + sign(w.valence) * (coalesce(CASE WHEN m1.kind = 'booster' THEN m1.valence END, 0)
                                       + coalesce(CASE WHEN m2.kind = 'booster' THEN m2.valence * 0.95 END, 0)
                                       + coalesce(CASE WHEN m3.kind = 'booster' THEN m3.valence * 0.9 END, 0)))
        * CASE WHEN 'negation' IN (coalesce(m1.kind, ''), coalesce(m2.kind, ''), coalesce(m3.kind, '')) THEN -0.74 ELSE 1 END) AS s
  FROM x JOIN sentiment_lexicon w ON w.token = x.tok AND w.kind = 'word'
  LEFT JOIN sentiment_lexicon m1 ON m1.token = x.p1 LEFT JOIN sentiment_lexicon m2 ON m2.token = x.p2
  LEFT JOIN sentiment_lexicon m3 ON m3.token = x.p3
  GROUP BY x.seq)
SELECT h.seq, coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) AS vader_compound
FROM headline_archive h LEFT JOIN s USING (seq)
"""

SCORED_HEADLINES_SQL = f"""
SELECT h.seq, h.source, coalesce(h.title, '') AS title, h.url, h.date, l.vader_compound,
  CASE WHEN l.vader_compound >= 0.05 THEN 'positive' WHEN l.vader_compound <= -0.05 THEN 'negative' ELSE 'neutral' END
    AS finbert_sentiment
FROM headline_archive h JOIN ({LEXICON_SENTIMENT_SQL}) l USING (seq)
"""

DAILY_MEAN_SENTIMENT_SQL = f"""
SELECT date, count(*) AS headlines, avg(vader_compound) AS vader_compound FROM ({SCORED_HEADLINES_SQL}) GROUP BY date
"""

# Most frequent class per date, ties to the smallest name.
DAILY_MODAL_SENTIMENT_SQL = f"""
WITH c AS (SELECT date, finbert_sentiment, count(*) AS n FROM ({SCORED_HEADLINES_SQL}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, finbert_sentiment) AS rn FROM c)
SELECT date, finbert_sentiment FROM r WHERE rn = 1
"""

JOIN_DAILY_SENTIMENT_SQL = f"""
SELECT p.*, d.vader_compound FROM ({DAILY_PRICES_SQL}) p LEFT JOIN ({DAILY_MEAN_SENTIMENT_SQL}) d USING (date)
"""

# A headline belongs to a symbol's first session on or after the day it arrived.
JOIN_SESSION_SENTIMENT_SQL = f"""
WITH p AS ({DAILY_PRICES_SQL}),
s AS (SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS former FROM p
      WHERE coalesce(open, high, low, close, adj_close, volume) IS NOT NULL),
h AS (SELECT CAST(ingested_at AS DATE) AS day, count(*) AS n, sum(vader_compound) AS score
      FROM headline_archive JOIN ({LEXICON_SENTIMENT_SQL}) USING (seq) GROUP BY day),
j AS (SELECT s.symbol, s.date, sum(h.n) AS n, sum(h.score) AS score
      FROM s JOIN h ON h.day <= s.date AND h.day > coalesce(s.former, DATE '0001-01-01') GROUP BY s.symbol, s.date)
SELECT p.*, CAST(coalesce(j.n, 0) AS BIGINT) AS headlines, j.score / j.n AS vader_compound FROM p LEFT JOIN j USING (symbol, date)
"""

TENSION_CLEAN_SQL = """
SELECT date,
  CASE WHEN isnan(strait_tension) THEN NULL ELSE strait_tension END AS strait_tension,
  CASE WHEN isnan(port_tension) THEN NULL ELSE port_tension END AS port_tension,
  CASE WHEN isnan(airspace_tension) THEN NULL ELSE airspace_tension END AS airspace_tension,
  CASE WHEN isnan(cable_tension) THEN NULL ELSE cable_tension END AS cable_tension,
  CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover,
  scene_count
FROM tension_scores
"""

JOIN_TENSION_SCORES_SQL = f"""
SELECT p.*, t.strait_tension, t.port_tension, t.airspace_tension, t.cable_tension, t.cloud_cover, t.scene_count
FROM ({DAILY_PRICES_SQL}) p LEFT JOIN ({TENSION_CLEAN_SQL}) t USING (date)
"""

VALIDATE_TENSION_DATES_SQL = """
SELECT CASE WHEN date IS NULL THEN 'null_date' ELSE 'repeated' END AS problem, date, count(*) AS rows
FROM tension_scores GROUP BY date HAVING date IS NULL OR count(*) >= 2
"""

UNMATCHED_NEWS_DAYS_SQL = f"""
SELECT date, count(*) AS headlines FROM headline_archive
WHERE date NOT IN (SELECT date FROM ({DAILY_PRICES_SQL})) GROUP BY date
"""

MERGE_MARKET_DATA_SQL = f"""
WITH d AS (SELECT m.date, m.vader_compound, o.finbert_sentiment
           FROM ({DAILY_MEAN_SENTIMENT_SQL}) m JOIN ({DAILY_MODAL_SENTIMENT_SQL}) o USING (date))
SELECT p.*, d.vader_compound, d.finbert_sentiment,
       t.strait_tension, t.port_tension, t.airspace_tension, t.cable_tension, t.cloud_cover, t.scene_count
FROM ({DAILY_PRICES_SQL}) p LEFT JOIN d USING (date) LEFT JOIN ({TENSION_CLEAN_SQL}) t USING (date)
"""

FEATURE_COVERAGE_BY_MONTH_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month, count(*) AS rows,
  count(*) FILTER (WHERE vader_compound IS NOT NULL) AS with_sentiment,
  count(*) FILTER (WHERE strait_tension IS NOT NULL OR port_tension IS NOT NULL OR airspace_tension IS NOT NULL
                   OR cable_tension IS NOT NULL) AS with_tension,
  count(*) FILTER (WHERE open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND adj_close IS NULL
                   AND volume IS NULL) AS null_bars
FROM ({MERGE_MARKET_DATA_SQL}) GROUP BY 1
"""

# ---- jobs -----------------------------------------------------------------------------------


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound lexicon score of every archived headline."""
    c = Chain(spark, tables_dir)
    return sentiment.lexicon_sentiment(c.texts, c.lexicon, key="seq")


def model_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-class sentiment of every archived headline's title.

    Uses the transformer in ``spark.tickerflow.sentimentModelDir`` when set; otherwise the
    lexicon-score stand-in classes.
    """
    return Chain(spark, tables_dir).scored_headlines.select("seq", "finbert_sentiment")


SCORED_COLUMNS = ("seq", "source", "title", "url", "date", "vader_compound", "finbert_sentiment")


def score_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rhetoric-processing stage: lexicon and model sentiment for every archived headline,
    written as the scored headline table."""
    c = Chain(spark, tables_dir)
    return storage.publish(c.scored_headlines.select(*SCORED_COLUMNS), c.out_dir("headlines_with_sentiment"))


def daily_mean_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: headline count and mean lexicon score."""
    return sentiment.daily_mean_sentiment(Chain(spark, tables_dir).lexicon_scores)


def daily_modal_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: the most frequent headline sentiment class."""
    scores = Chain(spark, tables_dir).lexicon_scores
    classes = scores.withColumn("finbert_sentiment", sentiment.class_from_compound("vader_compound"))
    return sentiment.daily_modal_sentiment(classes)


def join_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price row with its date's mean headline sentiment."""
    c = Chain(spark, tables_dir)
    daily = sentiment.daily_mean_sentiment(c.lexicon_scores).select("date", "vader_compound")
    return merge.join_daily(c.prices, daily).select(*merge.PRICE_TABLE_COLUMNS, "vader_compound")


def join_session_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price row with the sentiment of all headlines that arrived since the symbol's previous session."""
    c = Chain(spark, tables_dir)
    scored = sentiment.lexicon_sentiment(c.texts, c.lexicon, key="seq", carry=("ingested_at",))
    days = c.table("quote_downloads").select("date")
    return session_sentiment.join_session_sentiment(c.prices.select(*merge.PRICE_TABLE_COLUMNS), scored, days)


def train_headline_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the three-class sentiment model on rated headlines and test it on those rated later.

    Saves the model, and writes its report per class and the class of every archived headline. Returns the test titles.
    """
    c = Chain(spark, tables_dir)
    titles = storage.stored(rated_sentiment.rated_titles(c.table("headline_ratings")))
    cut = dataset.split_point(titles.count())
    if cut == 0:
        raise ValueError("no rated headlines to learn from")
    model = rated_sentiment.fit_sentiment_model(titles.where(F.col("position") < cut))
    save_model(spark, model, c.model_dir("headline_sentiment"))
    tested = rated_sentiment.classify(model, titles.where(F.col("position") >= cut).drop("position"))
    tested = storage.publish(tested, c.out_dir("headline_sentiment_test"))
    storage.publish(rated_sentiment.class_report(tested), c.out_dir("headline_sentiment_report"))
    classes = rated_sentiment.classify(model, c.texts.select("seq", "title")).select("seq", F.col("predicted").alias("sentiment"))
    storage.publish(classes, c.out_dir("headline_classes"))
    return tested


def join_tension_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price row with every tension column of its date (repeated dates repeat the row)."""
    c = Chain(spark, tables_dir)
    return merge.join_tension(c.prices.select(*merge.PRICE_TABLE_COLUMNS), c.tension)


def validate_tension_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tension rows that would corrupt the daily join: repeated dates and missing dates."""
    return merge.validate_tension_dates(Chain(spark, tables_dir).table("tension_scores"))


def unmatched_news_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline days lost by the price join because no symbol has a price row that day."""
    c = Chain(spark, tables_dir)
    return merge.unmatched_news_days(c.archive, c.prices)


def merge_market_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge stage: prices with daily sentiment and tension scores, written as a table."""
    c = Chain(spark, tables_dir)
    return storage.publish(c.merged, c.out_dir("merged_features"))


def feature_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: price rows carrying sentiment and tension scores, and closed-market rows."""
    return merge.feature_coverage_by_month(Chain(spark, tables_dir).merged)
