"""Model tests without a reference answer: a planted rule is learned, probabilities stay in [0, 1],
and a saved model scores the same after loading."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tickerflow.operators import model as model_code
from tickerflow.operators.forest import _trees
from tickerflow.operators.model import ForestSettings, fit_forest, load_model, model_layout, save_model, score
from tickerflow.session import work_dir

SMALL = ForestSettings(n_trees=15, max_depth=5, min_leaf=3)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        x = rng.uniform(-1, 1)
        noise = rng.uniform(-1, 1)
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i // 3), f"S{i % 3}", x, noise, 1.0 if x > 0 else 0.0, i))
    return spark.createDataFrame(rows, "date DATE, symbol STRING, signal_x DOUBLE, noise DOUBLE, label DOUBLE, position LONG")


def test_learns_planted_rule(spark, planted):
    train = planted.where(F.col("position") < 480)
    test = planted.where(F.col("position") >= 480)
    model = fit_forest(train, ["signal_x", "noise"], SMALL, partitions=4)
    out = score(model, test)
    acc = out.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9
    bounds = out.agg(F.min("p_up"), F.max("p_up")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    bad = out.where(((F.col("p_up") > 0.5) & (F.col("prediction") != 1.0)) | ((F.col("p_up") < 0.5) & (F.col("prediction") != 0.0)))
    assert bad.count() == 0


def test_save_load_and_alignment(spark, planted):
    model = fit_forest(planted, ["signal_x", "noise"], SMALL, partitions=4)
    path = os.path.join(work_dir(spark), "test-models", "planted")
    save_model(spark, model, path)
    loaded = load_model(spark, path)
    assert model_layout(loaded) == (["signal_x", "noise"], ["S0", "S1", "S2"])
    a = score(model, planted).orderBy("position").select("p_up").collect()
    b = score(loaded, planted).orderBy("position").select("p_up").collect()
    assert a == b
    # An unseen symbol and a missing feature column still score.
    odd = planted.limit(5).withColumn("symbol", F.lit("NEW")).drop("noise")
    assert score(loaded, odd).where(F.col("p_up").isNull()).count() == 0


def test_missing_model_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        load_model(spark, os.path.join(work_dir(spark), "no-such-model"))


def test_class_weights_are_those_of_all_rows(spark, planted, monkeypatch):
    rows = planted.withColumn("label", (F.col("position") % 10 == 0).cast("double"))
    seen = []
    monkeypatch.setattr(model_code, "prepare_for_fit", lambda data, partitions: seen.append(data) or data)
    fit_forest(rows, ["signal_x"], ForestSettings(n_trees=2, max_depth=2, max_fit_rows=100))
    weights = seen[0].groupBy("label").agg(F.min("weight"), F.max("weight"), F.count("*")).collect()
    assert {(r[0], r[1], r[2]) for r in weights} == {(1.0, 5.0, 5.0), (0.0, 600 / 1080, 600 / 1080)}
    assert sum(r[3] for r in weights) < 200


def test_same_seed_same_forest(spark, planted):
    a = score(fit_forest(planted, ["signal_x", "noise"], SMALL, partitions=4), planted).orderBy("position").select("p_up").collect()
    b = score(fit_forest(planted, ["signal_x", "noise"], SMALL, partitions=4), planted).orderBy("position").select("p_up").collect()
    assert a == b


def test_trees_do_not_carry_indicators_that_cannot_fill_a_leaf(spark, planted):
    rare = planted.limit(40).withColumn("symbol", F.concat(F.lit("RARE"), F.col("position") % 20)).withColumn("position", F.col("position") + 600)
    model = fit_forest(planted.union(rare), ["signal_x", "noise"], SMALL, partitions=4)
    assert len(model_layout(model)[1]) == 23
    assert model.stages[-1].numFeatures == 5
    assert score(model, rare).where("p_up is null").count() == 0


def test_scores_are_the_votes_of_the_forest_and_questions_for_other_symbols_take_one_step(spark):
    rng = random.Random(3)
    # Symbols whose labels lean to one side, so that trees ask for one after the other.
    rows = [(f"S{i % 40}", rng.uniform(-1, 1), float(rng.random() < (i % 40) / 40), i) for i in range(2000)]
    data = spark.createDataFrame(rows, "symbol STRING, signal_x DOUBLE, label DOUBLE, position LONG")
    model = fit_forest(data, ["signal_x"], ForestSettings(n_trees=12, min_leaf=3), partitions=4)
    odd = spark.createDataFrame([("NEW", 0.1, 0.0, 2000), (None, -0.1, 0.0, 2001), ("S1", float("nan"), 0.0, 2002)], data.schema)
    rows = data.union(odd)
    votes = model.transform(rows).select("position", "prediction", F.get(vector_to_array("probability"), 1).alias("p_up"))
    assert score(model, rows).select(votes.columns).orderBy("position").collect() == votes.orderBy("position").collect()
    slicer, forest = model.stages[3:]
    trees = _trees(forest, tuple(slicer.getIndices()), 1, 41)
    assert any(len(set(tree.asked // 41)) < len(tree.asked) for tree in trees)
    assert all((tree.feature[tree.after_run] <= 0).all() for tree in trees)
