"""Direction classifier: an MLlib random forest over numeric features plus one-hot symbols.

The fitted ``PipelineModel`` carries its own layout: the StringIndexer holds the symbols (in
code-point order, unseen symbols encode as all zeros) and the VectorAssembler holds the numeric
feature names, so a saved model can align any scoring table by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.dataset import class_weights
from tickerflow.operators.forest import rising_share
from tickerflow.sources import storage

INDEX_COL = "_symbol_idx"
ONE_HOT_COL = "_symbol_vec"
NUMERIC_COL = "_numeric"
LAYOUT_COL = "_layout"
FEATURES_COL = "features"
WEIGHT_COL = "weight"
# MLlib's deepest allowed tree; it stands for "unlimited depth".
UNLIMITED_DEPTH = 30


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 300
    max_depth: int | None = None
    min_leaf: int = 3
    class_weight: str = "balanced"
    seed: int = 42
    max_bins: int = 32
    max_memory_mb: int = 1024
    #: About so many training rows at most grow the trees, chosen evenly over time; the hold-out stays whole.
    max_fit_rows: int = 20_000

    @property
    def depth(self) -> int:
        return UNLIMITED_DEPTH if self.max_depth is None else self.max_depth


def build_pipeline(features, settings: ForestSettings, used: list[int] | None = None) -> Pipeline:
    """The model's stages; ``used`` are the places in the layout of what the trees may split on."""
    indexer = StringIndexer(inputCol="symbol", outputCol=INDEX_COL, stringOrderType="alphabetAsc", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[INDEX_COL], outputCols=[ONE_HOT_COL], dropLast=True)
    assembler = VectorAssembler(inputCols=[*features, ONE_HOT_COL], outputCol=LAYOUT_COL, handleInvalid="keep")
    slicer = VectorSlicer(inputCol=LAYOUT_COL, outputCol=FEATURES_COL, indices=used)
    forest = RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol="label",
        weightCol=WEIGHT_COL if settings.class_weight else None,
        numTrees=settings.n_trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        maxBins=settings.max_bins,
        seed=settings.seed,
        cacheNodeIds=True,
        maxMemoryInMB=settings.max_memory_mb,
    )
    return Pipeline(stages=[indexer, encoder, assembler, slicer, forest])


def add_balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """weight = n / (k * count of the row's class), computed over ``train``.

    The per-class weights are a table of at most two rows, joined back by broadcast.
    """
    weights = class_weights(train, label).select(label, F.col("weight").alias(WEIGHT_COL))
    return train.join(F.broadcast(weights), label, "left")


def prepare_for_fit(train: DataFrame, partitions: int) -> DataFrame:
    """Fixed partitioning and in-partition order, so the same seed grows the same trees."""
    return train.repartition(partitions, "position").sortWithinPartitions("position")


def usable_places(indexed: DataFrame, n_numeric: int, n_symbols: int, min_leaf: int) -> list[int]:
    """Places of the numeric features and of the indicators of symbols with at least ``min_leaf`` rows.

    There are at most as many such symbols as leaves that the rows can fill.
    """
    frequent = indexed.where(F.col(INDEX_COL) < n_symbols).groupBy(INDEX_COL).count().where(F.col("count") >= min_leaf)
    return [*range(n_numeric), *sorted(n_numeric + int(row[0]) for row in frequent.collect())]


def fit_forest(train: DataFrame, features, settings: ForestSettings = ForestSettings(), partitions: int = 8,
               symbols: DataFrame | None = None) -> PipelineModel:
    """Fit on ``train`` (needs symbol, label, position and the features).

    ``symbols`` (a table with a symbol column) fixes the indicator set; by default it is the
    training rows' own symbols.
    """
    indexer = build_pipeline(features, settings).getStages()[0]
    indexer_model = indexer.fit((symbols if symbols is not None else train).select("symbol"))
    # Weights are those of all training rows, whichever of them grow the trees.
    data = add_balanced_weights(train) if settings.class_weight else train
    rows = train.count()
    if rows > settings.max_fit_rows:
        data = data.where(F.pmod(F.xxhash64("position", F.lit(settings.seed)), F.lit(rows)) < settings.max_fit_rows)
    data = prepare_for_fit(indexer_model.transform(data), partitions).persist()
    try:
        used = usable_places(data, len(features), len(indexer_model.labels), settings.min_leaf)
        rest = Pipeline(stages=build_pipeline(features, settings, used).getStages()[1:]).fit(data)
    finally:
        data.unpersist()
    return PipelineModel(stages=[indexer_model, *rest.stages])


def model_layout(model: PipelineModel) -> tuple[list[str], list[str]]:
    """(numeric feature names, symbols in indicator order) of a fitted pipeline."""
    indexer = model.stages[0]
    assembler = model.stages[2]
    numeric = [c for c in assembler.getInputCols() if c != ONE_HOT_COL]
    return numeric, list(indexer.labels)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds prediction and p_up. Features the model expects but the rows lack are 0; extra
    columns are ignored."""
    numeric, symbols = model_layout(model)
    missing = {c: F.lit(0.0) for c in numeric if c not in rows.columns}
    indexed = model.stages[0].transform(rows.withColumns(missing) if missing else rows)
    p_up = rising_share(model.stages[-1], model.stages[3].getIndices(), len(symbols), INDEX_COL, numeric)
    out = indexed.withColumn("p_up", p_up).drop(INDEX_COL, *missing)
    return out.select(*rows.columns, (F.col("p_up") > 0.5).cast("double").alias("prediction"), "p_up")


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the current one at ``path``; one that was being loaded stays whole."""
    version = storage.new_version(path)
    model.save(version)
    storage.switch_to(spark, path, version)


def has_model(spark: SparkSession, path: str) -> bool:
    return storage.current_version(spark, path) is not None


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model; a missing model is an error."""
    version = storage.current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no model was saved at {path}")
    return PipelineModel.load(version)
