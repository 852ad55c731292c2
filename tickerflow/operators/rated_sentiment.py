"""A three-class headline sentiment model learned from people's ratings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.text import strip_unicode, tokens
from tickerflow.operators.dataset import with_positions
from tickerflow.operators.sentiment import CLASS_NAMES

HASHED_WORDS = 1 << 14
HASHED_PAIRS = 1 << 16
REGULARISATION = 0.01


def rated_titles(ratings: DataFrame) -> DataFrame:
    """(title, sentiment, position): each title's class by majority, in the order in which titles were first rated.

    A rater's latest usable rating of a title counts. Titles without a usable rating or with a tie are dropped.
    """
    named = F.lower(strip_unicode("sentiment"))
    given = F.when(named.isin(*CLASS_NAMES), F.struct("rated_at", "rating_id", named.alias("sentiment")))
    votes = ratings.groupBy("title", "rater").agg(F.max(given).alias("last"), F.min("rated_at").alias("first_rated"))
    counts = [F.count_if(F.col("last.sentiment") == name).alias(name) for name in CLASS_NAMES]
    titles = votes.groupBy("title").agg(F.min("first_rated").alias("first_rated"), *counts)
    top = F.greatest(*CLASS_NAMES)
    leaders = F.filter(F.array(*[F.when(F.col(name) == top, F.lit(name)) for name in CLASS_NAMES]), lambda name: name.isNotNull())
    decided = titles.where((top > 0) & (F.size(leaders) == 1)).select(
        F.to_date("first_rated").alias("rated_on"), F.struct("first_rated", "title").alias("turn"), "title", F.get(leaders, 0).alias("sentiment"))
    return with_positions(decided, ("rated_on", "turn")).select("title", "sentiment", "position")


def _with_words(titles: DataFrame) -> DataFrame:
    return titles.withColumn("words", tokens("title"))


def fit_sentiment_model(titles: DataFrame) -> PipelineModel:
    """Multinomial logistic regression over a title's words and word pairs; the model carries its class names."""
    labels = StringIndexerModel.from_labels(list(CLASS_NAMES), inputCol="sentiment", outputCol="label")
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=HASHED_WORDS, binary=True, inputCol="words", outputCol="word_vector"),
        HashingTF(numFeatures=HASHED_PAIRS, binary=True, inputCol="pairs", outputCol="pair_vector"),
        VectorAssembler(inputCols=["word_vector", "pair_vector"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=REGULARISATION, standardization=False),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=list(CLASS_NAMES)),
    ]
    return Pipeline(stages=stages).fit(labels.transform(_with_words(titles)))


def classify(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """Adds the predicted class and each class's probability; a NULL title reads as empty."""
    scored = model.transform(_with_words(titles)).withColumn("_p", vector_to_array("probability"))
    # A class that no training title had has no probability.
    chances = [F.coalesce(F.get("_p", i), F.lit(0.0)).alias(f"p_{name}") for i, name in enumerate(CLASS_NAMES)]
    return scored.select(*titles.columns, "predicted", *chances)


def class_report(pairs: DataFrame) -> DataFrame:
    """Per class: precision, recall, F1 and support of (sentiment, predicted) pairs; 0 where nothing can be divided."""
    names = F.array(*map(F.lit, CLASS_NAMES))
    counts = pairs.groupBy("sentiment", "predicted").agg(F.count("*").alias("n")).select("*", F.explode(names).alias("class"))
    true, called = F.col("sentiment") == F.col("class"), F.col("predicted") == F.col("class")

    def rows(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    sums = counts.groupBy("class").agg(rows(true & called).alias("hits"), rows(called).alias("called"), rows(true).alias("support"))

    def share(of):
        return F.coalesce(F.try_divide("hits", of), F.lit(0.0))

    f1 = F.coalesce(F.try_divide(2 * F.col("hits"), F.col("called") + F.col("support")), F.lit(0.0))
    return sums.select("class", share("called").alias("precision"), share("support").alias("recall"), f1.alias("f1"), "support")
