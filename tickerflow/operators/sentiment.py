"""Headline sentiment as Spark jobs.

Lexicon scoring: each title is tokenised with built-in array functions and its tokens are looked up
in the lexicon, a bounded dimension table that travels with the query, divided by hash. A score depends on
its own row alone, so headlines are never shuffled.

Model scoring runs a three-class transformer (ONNX weights plus a tokenizer) through an
Arrow-batched ``predict_batch_udf``, loading the model once per Python worker.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.text import tokens

# Weights of a booster 1, 2 and 3 tokens before a sentiment word, and the factor applied when a
# negation is among those three tokens.
BOOSTER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
COMPOUND_ALPHA = 15.0
# Compound score cut-offs of the positive / negative classes.
POSITIVE_CUTOFF = 0.05
NEGATIVE_CUTOFF = -0.05
LEXICON_BUCKETS = 1024
CLASS_NAMES = ("negative", "neutral", "positive")


def compound(s: Column) -> Column:
    return s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA))


def _bucket(token: Column | str) -> Column:
    return F.pmod(F.hash(token), F.lit(LEXICON_BUCKETS))


def lexicon_buckets(lexicon: DataFrame) -> Column:
    """The lexicon as one value that Spark computes once per query: an array with a small map from token to
    (kind, valence) for each hash, since looking a key up in a map reads all of its entries."""
    entries = lexicon.where(F.col("token").isNotNull()).groupBy("token").agg(F.max(F.struct("kind", "valence")).alias("entry"))
    buckets = entries.groupBy(_bucket("token").alias("bucket")).agg(F.map_from_entries(F.collect_list(F.struct("token", "entry"))).alias("words"))
    whole = buckets.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "words"))).alias("whole"))
    numbers = F.sequence(F.lit(0), F.lit(LEXICON_BUCKETS - 1))
    return whole.select(F.transform(numbers, lambda i: F.try_element_at("whole", i))).scalar()


def _contribution(found: Column, i: Column) -> Column:
    """What the token at ``i`` adds: its valence, changed by boosters and negations among the three before it."""
    boost, negated = F.lit(0.0), F.lit(False)
    for distance, weight in enumerate(BOOSTER_DISTANCE_WEIGHTS, start=1):
        before = F.get(F.col("_found"), i - distance)
        boost = boost + F.when(before["kind"] == "booster", before["valence"] * weight).otherwise(0.0)
        negated = negated | F.coalesce(before["kind"] == "negation", F.lit(False))
    valence = found["valence"]
    value = (valence + F.signum(valence) * boost) * F.when(negated, NEGATION_FACTOR).otherwise(1.0)
    return F.coalesce(F.when(found["kind"] == "word", value), F.lit(0.0))


def lexicon_sentiment(df: DataFrame, lexicon: DataFrame, key: str = "seq", text: str = "title", carry=()) -> DataFrame:
    """(key, *carry, vader_compound): compound lexicon score of each row's text; 0 if no word matched."""
    looked_up = df.withColumn("_lexicon", lexicon_buckets(lexicon)).withColumn(
        "_found", F.transform(tokens(text), lambda token: F.try_element_at(F.get("_lexicon", _bucket(token)), token)))
    total = F.aggregate(F.transform("_found", _contribution), F.lit(0.0), lambda so_far, x: so_far + x)
    return looked_up.select(key, *carry, F.coalesce(total, F.lit(0.0)).alias("_s")).select(
        key, *carry, compound(F.col("_s")).alias("vader_compound"))


def class_from_compound(score: Column | str) -> Column:
    """Stand-in three-class label from the lexicon score: positive >= 0.05, negative <= -0.05."""
    c = F.col(score) if isinstance(score, str) else score
    return F.when(c >= POSITIVE_CUTOFF, "positive").when(c <= NEGATIVE_CUTOFF, "negative").otherwise("neutral")


def daily_mean_sentiment(scored: DataFrame) -> DataFrame:
    """Per date: headline count and mean compound score."""
    return scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("headlines"), F.avg("vader_compound").alias("vader_compound")
    )


def modal_class(col: str) -> Column:
    """Most frequent non-NULL class, ties to the alphabetically smallest; 'neutral' if none."""
    return F.coalesce(F.mode(col, True), F.lit("neutral"))


def daily_modal_sentiment(scored: DataFrame, column: str = "finbert_sentiment") -> DataFrame:
    return scored.groupBy("date").agg(modal_class(column).alias(column))


# ---- transformer classifier -------------------------------------------------------------------


def _load_labels(model_dir: str):
    with open(os.path.join(model_dir, "config.json"), encoding="utf-8") as fh:
        cfg = json.load(fh)
    id2label = cfg.get("id2label") or {}
    return [str(id2label[k]).lower() for k in sorted(id2label, key=lambda x: int(x))]


def model_classifier(model_dir: str, max_length: int = 512, batch_size: int = 64):
    """A Pandas UDF mapping a title column to the model's class name.

    ``model_dir`` holds ``model.onnx``, ``tokenizer.json`` and ``config.json`` (with ``id2label``);
    it must be readable from every executor. Texts are truncated at ``max_length`` tokens and the
    class names come from the model's own configuration.
    """
    from pyspark.ml.functions import predict_batch_udf

    def make_predict_fn():
        import numpy as np
        import onnxruntime as ort
        from tokenizers import Tokenizer

        session = ort.InferenceSession(os.path.join(model_dir, "model.onnx"), providers=["CPUExecutionProvider"])
        tok = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
        tok.enable_truncation(max_length=max_length)
        tok.enable_padding()
        labels = _load_labels(model_dir)
        input_names = {i.name for i in session.get_inputs()}

        def predict(texts):
            encs = tok.encode_batch([t if t is not None else "" for t in texts.tolist()])
            feeds = {"input_ids": np.array([e.ids for e in encs], dtype=np.int64)}
            if "attention_mask" in input_names:
                feeds["attention_mask"] = np.array([e.attention_mask for e in encs], dtype=np.int64)
            if "token_type_ids" in input_names:
                feeds["token_type_ids"] = np.array([e.type_ids for e in encs], dtype=np.int64)
            logits = session.run(None, feeds)[0]
            return np.array([labels[i] for i in logits.argmax(axis=1)], dtype=object)

        return predict

    return predict_batch_udf(make_predict_fn, return_type="string", batch_size=batch_size)


def model_sentiment(df: DataFrame, model_dir: str | None, text: str = "title", lexicon_score: str | None = None) -> Column:
    """Column with the three-class sentiment of ``text``.

    With a model folder the transformer classifies the title; without one, the lexicon score
    (``lexicon_score``) supplies stand-in classes so the pipeline still runs end to end.
    """
    if model_dir:
        classify = model_classifier(model_dir)
        return classify(F.coalesce(F.col(text), F.lit("")))
    if lexicon_score is None:
        raise ValueError("no sentiment model folder given and no lexicon score column to fall back on")
    return class_from_compound(lexicon_score)
