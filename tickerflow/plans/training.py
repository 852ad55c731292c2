"""Training jobs: feature layout, labelled rows, the chronological split, folds, class weights,
the forest fit with its hold-out reports, walk-forward evaluation and the settings search."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.labels import binary_label
from tickerflow.operators import analyst, dataset, evaluation
from tickerflow.operators import features as market_features
from tickerflow.operators.model import ForestSettings, fit_forest, has_model, load_model, save_model, score
from tickerflow.plans.context import Chain
from tickerflow.plans.labels import BINARY_LABEL_SQL, DEDUP_LABELS_SQL
from tickerflow.plans.market import LABELED_FEATURES_SQL
from tickerflow.plans.text import MERGE_MARKET_DATA_SQL
from tickerflow.sources import storage

FEATURES = ("vader_compound", "strait_tension", "port_tension", "airspace_tension", "cable_tension",
            "ret_1d", "ret_5d", "ma_5d", "ma_20d", "vol_10d")

# ---- reference SQL (DuckDB) -----------------------------------------------------------------

FEATURE_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{name}')" for i, name in enumerate(FEATURES)) + ") AS t(position, feature)"

_ZERO_FILL = ", ".join(f"coalesce(m.{c}, 0.0) AS {c}" if c in FEATURES[:5] else f"coalesce(f.{c}, 0.0) AS {c}"
                       for c in FEATURES)

FILLED_ROWS_SQL = f"""
SELECT m.date, m.symbol, {_ZERO_FILL}, f.target_label
FROM ({MERGE_MARKET_DATA_SQL}) m JOIN ({LABELED_FEATURES_SQL}) f USING (date, symbol)
"""

FILL_NULL_FEATURES_SQL = f"SELECT date, symbol, {', '.join(FEATURES)} FROM ({FILLED_ROWS_SQL})"

ONE_HOT_SYMBOLS_SQL = f"""
SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) - 1 AS INTEGER) AS position, 'sym_' || symbol AS indicator
FROM (SELECT DISTINCT symbol FROM ({FILLED_ROWS_SQL}))
"""

TRAINING_TABLE_SQL = f"""
SELECT r.date, r.symbol, {', '.join('r.' + c for c in FEATURES)}, o.position AS symbol_index,
       CASE r.target_label WHEN 'BUY' THEN 1.0 ELSE 0.0 END AS label
FROM ({FILLED_ROWS_SQL}) r JOIN ({ONE_HOT_SYMBOLS_SQL}) o USING (symbol)
WHERE r.target_label IN ('BUY', 'SELL')
"""

TRAINING_ROW_AUDIT_SQL = f"""
SELECT symbol, count(*) AS joined, count(*) FILTER (WHERE target_label IN ('BUY', 'SELL')) AS kept,
       count(*) FILTER (WHERE target_label IS NULL) AS dropped
FROM ({FILLED_ROWS_SQL}) GROUP BY symbol
"""

POSITIONED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY date, symbol) - 1 AS position, count(*) OVER () AS n FROM ({TRAINING_TABLE_SQL})
"""

CHRONO_SPLIT_SQL = f"""
SELECT date, symbol, count(*) FILTER (WHERE position < floor(n * 0.8)) AS train_rows,
       count(*) FILTER (WHERE position >= floor(n * 0.8)) AS test_rows
FROM ({POSITIONED_SQL}) GROUP BY date, symbol
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH t AS (SELECT date, symbol, position, CAST(floor(n * 0.8) AS BIGINT) AS m FROM ({POSITIONED_SQL})
           WHERE position < floor(n * 0.8)),
f AS (SELECT t.*, k.fold, m // 4 AS s FROM t, (VALUES (0), (1), (2)) AS k(fold)),
r AS (SELECT fold, date, symbol,
        CASE WHEN position < m - (3 - fold) * s THEN 'train'
             WHEN position < m - (2 - fold) * s THEN 'test' END AS role FROM f)
SELECT CAST(fold AS INTEGER) AS fold, date, symbol, count(*) FILTER (WHERE role = 'train') AS train_rows,
       count(*) FILTER (WHERE role = 'test') AS test_rows
FROM r WHERE role IS NOT NULL GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT label FROM ({POSITIONED_SQL}) WHERE position < floor(n * 0.8)),
c AS (SELECT label, count(*) AS rows FROM t GROUP BY label)
SELECT label, rows, (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""

# ---- jobs: layout and rows ------------------------------------------------------------------


def feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature names by naming convention, with their positions."""
    names = Chain(spark, tables_dir).feature_names
    return spark.createDataFrame(list(enumerate(names)), "position INT, feature STRING")


def fill_null_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged and labeled rows with NULL / NaN features replaced by 0.0."""
    c = Chain(spark, tables_dir)
    return c.filled.select("date", "symbol", *c.feature_names)


def one_hot_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol indicator layout: one sym_<SYMBOL> per symbol in code-point order."""
    return dataset.symbol_positions(Chain(spark, tables_dir).filled)


def _training_table(c: Chain) -> DataFrame:
    positions = dataset.symbol_positions(c.filled).select("symbol", F.col("position").alias("symbol_index"))
    return c.training_rows.join(positions, "symbol", "inner").select(
        "date", "symbol", *c.feature_names, "symbol_index", "label"
    )


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows: keys, zero-filled features, symbol index and 0/1 label."""
    c = Chain(spark, tables_dir)
    if c.training_rows.isEmpty():
        raise ValueError("no labelled training rows remain")
    return _training_table(c)


def training_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: joined rows, rows kept with a label, rows dropped without one."""
    return dataset.training_row_audit(dataset.add_label(Chain(spark, tables_dir).filled))


def chrono_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (date, symbol): rows in the first 80% (train) and the rest (test) in time order."""
    c = Chain(spark, tables_dir)
    return dataset.chrono_split_counts(c.counted_positions, c.cut)


def time_series_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three expanding folds over the train rows, counted per (date, symbol)."""
    c = Chain(spark, tables_dir)
    train = c.counted_positions.where(F.col("position") < c.cut)
    return dataset.time_series_fold_counts(train, c.cut)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights over the train rows."""
    c = Chain(spark, tables_dir)
    return dataset.class_weights(c.counted_positions.where(F.col("position") < c.cut))


# ---- jobs: model ----------------------------------------------------------------------------

DEFAULT_FOREST = ForestSettings()
METRIC_COLUMNS = ("symbol", "support_0", "precision_0", "recall_0", "f1_0",
                  "support_1", "precision_1", "recall_1", "f1_1", "accuracy")


class TrainedModel:
    """A fitted forest with its train / test rows and hold-out predictions."""

    def __init__(self, chain: Chain, positioned: DataFrame, cut: int, settings: ForestSettings = DEFAULT_FOREST):
        self.chain = chain
        self.features = chain.feature_names
        self.train = positioned.where(F.col("position") < cut)
        self.test = positioned.where(F.col("position") >= cut)
        parts = chain.spark.sparkContext.defaultParallelism
        self.model = fit_forest(self.train, self.features, settings, partitions=parts, symbols=chain.symbols)

    @property
    def predictions(self) -> DataFrame:
        return score(self.model, self.test).select("date", "symbol", "label", "prediction", "p_up")


def _train(c: Chain, rows: DataFrame | None = None, settings: ForestSettings = DEFAULT_FOREST,
           name: str = "signal_model") -> TrainedModel:
    """Fit, save the model, write per-symbol metrics (only if a symbol qualifies), the overall
    report and the kept / dropped row counts.

    ``rows`` are feature rows with a label of another kind, NULL where they have none.
    """
    if rows is None:
        c.store_filled()
        rows, positioned, cut = dataset.add_label(c.filled), c.positioned, c.cut
    else:
        labelled = dataset.with_positions(rows.where(F.col("label").isNotNull()))
        positioned = storage.publish(labelled, c.run_dir(f"{name}_training_rows"))
        n = positioned.count()
        if n == 0:
            raise ValueError("no labelled training rows remain")
        cut = dataset.split_point(n)
    trained = TrainedModel(c, positioned, cut, settings)
    save_model(c.spark, trained.model, c.model_dir(name))
    preds = trained.predictions.persist()
    metrics = evaluation.per_group_report(preds).select(*METRIC_COLUMNS)
    storage.publish(metrics, c.out_dir(f"{name}_metrics_per_symbol"), if_not_empty=True)
    storage.publish(evaluation.classification_report(preds), c.out_dir(f"{name}_holdout_report"))
    storage.publish(dataset.training_row_audit(rows), c.out_dir(f"{name}_row_audit"))
    trained.metrics = metrics
    trained.preds = preds
    return trained


def train_signal_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the direction forest on the first 80% of rows; per-symbol hold-out metrics."""
    c = Chain(spark, tables_dir)
    return _train(c).metrics


def _holdout(c: Chain) -> DataFrame:
    """Hold-out predictions of the saved model, fitting and saving it first if there is none."""
    if not has_model(c.spark, c.model_dir()):
        return _train(c).preds
    model = load_model(c.spark, c.model_dir())
    test = c.positioned.where(F.col("position") >= c.cut)
    return score(model, test).select("date", "symbol", "label", "prediction", "p_up")


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hold-out row with its label, the model's prediction and up-probability."""
    return _holdout(Chain(spark, tables_dir))


def holdout_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall classification report of the forest on the chronological hold-out."""
    return evaluation.classification_report(_holdout(Chain(spark, tables_dir)))


def _fold_accuracy(c: Chain, train_rows: DataFrame, bounds, settings: ForestSettings) -> list[tuple[int, int, int, float]]:
    parts = c.spark.sparkContext.defaultParallelism
    out = []
    for fold, train_end, test_end in bounds:
        fit_rows = train_rows.where(F.col("position") < train_end)
        test_rows = train_rows.where((F.col("position") >= train_end) & (F.col("position") < test_end))
        model = fit_forest(fit_rows, c.feature_names, settings, partitions=parts, symbols=c.symbols)
        acc = score(model, test_rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        out.append((fold, train_end, test_end - train_end, float(acc) if acc is not None else None))
    return out


def walk_forward_evaluation(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Fit and test the forest once per expanding fold of the train rows."""
    c = Chain(spark, tables_dir)
    train_rows = c.positioned.where(F.col("position") < c.cut).persist()
    rows = _fold_accuracy(c, train_rows, dataset.fold_bounds(c.cut), settings)
    train_rows.unpersist()
    return spark.createDataFrame(rows, "fold INT, train_rows BIGINT, test_rows BIGINT, accuracy DOUBLE")


#: The groups of features that the ablation leaves out in turn, by the names that belong to them.
FEATURE_GROUPS = {
    "none": lambda name: False,
    "text": lambda name: name == dataset.TEXT_FEATURE,
    "tension": lambda name: name.endswith("_tension"),
    "market": lambda name: name.startswith(dataset.MARKET_PREFIXES),
}


def feature_group_ablation(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """Hold-out accuracy of the forest with each group of features left out, beside always naming the commoner label."""
    c = Chain(spark, tables_dir)
    train, test = c.positioned.where(F.col("position") < c.cut), c.positioned.where(F.col("position") >= c.cut)
    rising = train.agg(F.avg("label")).first()[0]
    common = F.lit(1.0 if rising >= 0.5 else 0.0)
    parts, symbols = spark.sparkContext.defaultParallelism, c.symbols

    def evaluate(group: str) -> tuple:
        names = [name for name in c.feature_names if not FEATURE_GROUPS[group](name)]
        model = fit_forest(train, names, settings, partitions=parts, symbols=symbols)
        result = score(model, test).agg(
            F.count("*"), F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg((F.col("label") == common).cast("double"))).first()
        return group, len(names), *result

    with ThreadPoolExecutor(max_workers=2) as pool:
        rows = list(pool.map(evaluate, FEATURE_GROUPS))
    return spark.createDataFrame(rows, "left_out STRING, features INT, test_rows BIGINT, accuracy DOUBLE, baseline_accuracy DOUBLE")


# Search space of the settings search: trees x maximum depth (None = unlimited) x minimum rows
# per leaf x class weighting.
SEARCH_TREES = (100, 300, 500)
SEARCH_DEPTHS = (4, 6, 8, None)
SEARCH_MIN_LEAF = (2, 4, 6)
SEARCH_WEIGHTING = ("balanced", "balanced_subsample")
SEARCH_DRAWS = 10


def draw_settings(draws: int = SEARCH_DRAWS, seed: int = 42) -> list[ForestSettings]:
    grid = list(product(SEARCH_TREES, SEARCH_DEPTHS, SEARCH_MIN_LEAF, SEARCH_WEIGHTING))
    picked = random.Random(seed).sample(grid, draws)
    # MLlib cannot reweight per bootstrap sample, so both weightings train with balanced weights.
    return [ForestSettings(n_trees=t, max_depth=d, min_leaf=leaf, class_weight=w) for t, d, leaf, w in picked]


def tune_signal_model(spark: SparkSession, tables_dir: str, draws: int = SEARCH_DRAWS, parallel: int = 2) -> DataFrame:
    """Score drawn settings by mean expanding-fold accuracy, refit the best on all train rows,
    save it and write its per-symbol hold-out metrics; one row per setting tried."""
    c = Chain(spark, tables_dir)
    train_rows = c.positioned.where(F.col("position") < c.cut).persist()
    bounds = dataset.fold_bounds(c.cut)
    candidates = draw_settings(draws)
    c.symbols, c.feature_names  # worked out once, before the threads below ask for them

    def evaluate(s: ForestSettings) -> float:
        accs = [a for *_, a in _fold_accuracy(c, train_rows, bounds, s) if a is not None]
        return sum(accs) / len(accs) if accs else None

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        scores = list(pool.map(evaluate, candidates))
    train_rows.unpersist()
    best = max(range(len(candidates)), key=lambda i: (scores[i] if scores[i] is not None else -1.0, -i))
    _train(c, settings=candidates[best], name="tuned_signal_model")
    rows = [(s.n_trees, s.max_depth, s.min_leaf, s.class_weight, scores[i], i == best) for i, s in enumerate(candidates)]
    return spark.createDataFrame(
        rows, "n_trees INT, max_depth INT, min_leaf INT, class_weight STRING, mean_accuracy DOUBLE, is_best BOOLEAN"
    )


def train_on_analyst_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest trained on the analyst feed's labels instead of next-day labels."""
    c = Chain(spark, tables_dir)
    c.store_filled()
    feed = analyst.dedup_labels(c.table("analyst_labels")).select(
        "date", "symbol", F.col("label").alias("feed_label")
    )
    rows = (
        c.filled.join(feed, ["date", "symbol"], "inner")
        .withColumn("label", binary_label("feed_label"))
        .drop("feed_label")
    )
    return _train(c, rows, name="analyst_label_model").metrics


#: Names under which a label column is looked for, in this order.
LABEL_COLUMNS = ("target_label", "label", "target", "signal", "class", "direction", "y")


def train_on_threshold_labels(spark: SparkSession, tables_dir: str, horizon: int = 1, thresh: float = 0.003,
                              label_source: str = "threshold", settings: ForestSettings = DEFAULT_FOREST) -> DataFrame:
    """The forest trained on forward returns beyond a threshold, near-flat days left out.

    With ``label_source="column"`` the first label column present counts, and threshold labels only
    if there is none.
    """
    c = Chain(spark, tables_dir)
    c.store_filled()
    column = next((name for name in LABEL_COLUMNS if name in c.filled.columns), None)
    if label_source == "column" and column:
        rows = c.filled.withColumn("label", binary_label(column))
    else:
        calls = market_features.add_threshold_label(c.prices, horizon, thresh).select(
            "date", "symbol", F.col("threshold_label").alias("call"))
        rows = c.filled.join(calls, ["date", "symbol"]).withColumn("label", binary_label("call")).drop("call")
    return _train(c, rows, settings, "threshold_label_model").metrics


TRAIN_ON_ANALYST_LABELS_SUPPORT_SQL = f"""
WITH r AS (
  SELECT f.date, f.symbol, {BINARY_LABEL_SQL.replace('@', 'l.label')} AS label
  FROM ({FILLED_ROWS_SQL}) f JOIN ({DEDUP_LABELS_SQL}) l USING (date, symbol)),
p AS (SELECT *, row_number() OVER (ORDER BY date, symbol) - 1 AS position, count(*) OVER () AS n FROM r
      WHERE label IS NOT NULL)
SELECT symbol, count(*) FILTER (WHERE label = 0) AS support_0, count(*) FILTER (WHERE label = 1) AS support_1
FROM p WHERE position >= floor(n * 0.8) GROUP BY symbol HAVING count(*) >= 5
"""
