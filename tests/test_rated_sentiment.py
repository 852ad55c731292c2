"""The sentiment model learned from ratings. Ratings and titles of the small tables are made up for the tests."""

import datetime as dt
import math
from collections import Counter

import pytest

from tests.compare import data_dir
from tickerflow.operators import rated_sentiment
from tickerflow.operators.model import load_model
from tickerflow.operators.sentiment import CLASS_NAMES
from tickerflow.plans import text
from tickerflow.plans.context import Chain
from tickerflow.sources import storage

RATINGS = "rating_id BIGINT, title STRING, rater STRING, sentiment STRING, rated_at TIMESTAMP"


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_majority_of_the_latest_ratings(spark):
    rows = [
        (1, "late", "R1", "positive", at(50)),
        (2, "changed", "R1", "negative", at(9)), (3, "changed", "R1", " POSITIVE\t", at(10)), (4, "changed", "R1", "unsure", at(11)),
        (5, "tie", "R1", "negative", at(1)), (6, "tie", "R2", "neutral", at(1)),
        (7, "none", "R1", None, at(1)), (8, "none", "R2", "mixed", at(1)),
        (9, "early unsure", "R1", "n/a", at(2)), (10, "early unsure", "R2", "neutral", at(60)),
        (11, "same hour", "R1", "negative", at(2)), (12, "same hour", "R1", "neutral", at(2)),
    ]
    out = rated_sentiment.rated_titles(spark.createDataFrame(rows, RATINGS)).collect()
    assert {r.title: (r.sentiment, r.position) for r in out} == {
        "early unsure": ("neutral", 0), "same hour": ("neutral", 1), "changed": ("positive", 2), "late": ("positive", 3)}


def test_report_counts_each_class(spark):
    pairs = [("positive", "positive")] * 3 + [("positive", "neutral"), ("neutral", "neutral"), ("negative", "positive")]
    out = rated_sentiment.class_report(spark.createDataFrame(pairs, "sentiment STRING, predicted STRING"))
    got = {r["class"]: (r.precision, r.recall, r.support) for r in out.collect()}
    assert got == {"positive": (0.75, 0.75, 4), "neutral": (0.5, 1.0, 1), "negative": (0.0, 0.0, 1)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_model_beats_the_commonest_class(spark, tables):
    tables_dir = data_dir(tables)
    out = text.train_headline_sentiment(spark, tables_dir).collect()
    c = Chain(spark, tables_dir)
    titles = rated_sentiment.rated_titles(c.table("headline_ratings")).collect()
    assert len(out) == len(titles) - int(len(titles) * 0.8) and len({r.title for r in out}) == len(out)
    for r in out:
        chances = [r[f"p_{name}"] for name in CLASS_NAMES]
        assert math.isclose(sum(chances), 1.0, rel_tol=1e-9) and max(chances) == r[f"p_{r.predicted}"]
    common = Counter(r.sentiment for r in titles if r.position < int(len(titles) * 0.8)).most_common(1)[0][0]
    right = sum(r.sentiment == r.predicted for r in out) / len(out)
    if tables == "sf0.01":
        assert right > sum(r.sentiment == common for r in out) / len(out) + 0.1

    classes = storage.read_current(spark, c.out_dir("headline_classes"))
    assert classes.count() == c.archive.count() and {r.sentiment for r in classes.select("sentiment").distinct().collect()} <= set(CLASS_NAMES)
    assert storage.read_current(spark, c.out_dir("headline_sentiment_report")).count() == 3
    assert load_model(spark, c.model_dir("headline_sentiment")).stages[-1].getLabels() == list(CLASS_NAMES)
