"""Scoring many rows with a fitted MLlib forest, for all rows of a batch at a time.

Most splits of a forest over many symbols ask whether a row is of one symbol. A run of such questions that are
all answered with no leads to the same node for every other symbol, so it is taken in one step: a row leaves a
run early only if the run asks for its own symbol. The votes are those that MLlib's own transform counts.
"""

from __future__ import annotations

import uuid
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import sub_dir


def _followed(step: np.ndarray) -> np.ndarray:
    """Where each node ends up by taking its step again and again."""
    while not np.array_equal(further := step[step], step):
        step = further
    return step


class Tree(NamedTuple):
    """Nodes by number, 0 being the root. A leaf has feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    #: The first node after a run of questions for symbols that begins at a node, if all are answered with no.
    after_run: np.ndarray
    #: Sorted numbers of (first node of a run, symbol that it asks for), and the nodes that a yes leads to.
    asked: np.ndarray
    yes: np.ndarray
    #: Each class's share of a node's training rows.
    shares: np.ndarray


def _tree(nodes: pd.DataFrame, places: np.ndarray, n_numeric: int, n_symbols: int) -> Tree:
    """``places`` are the forest's features in the layout: numeric ones first, then one indicator for each symbol."""
    split = nodes["feature"].to_numpy()
    feature = np.where(split < 0, -1, places[split])
    left, right, limit = (nodes[c].to_numpy() for c in ("left", "right", "limit"))
    numbers = np.arange(len(nodes))
    asks = feature >= n_numeric
    # The limit of an indicator is the value that goes left.
    yes, no = np.where(limit == 1, left, right), np.where(limit == 1, right, left)
    before = numbers.copy()
    before[no[asks]] = numbers[asks]
    asked = _followed(before)[asks] * n_symbols + feature[asks] - n_numeric
    order = np.argsort(asked)
    counts = np.stack(nodes["counts"].to_numpy())
    return Tree(np.where(asks, -1, feature), limit, left, right, _followed(np.where(asks, no, numbers)), asked[order],
                yes[asks][order], counts / counts.sum(axis=1, keepdims=True))


@lru_cache(maxsize=4)
def _trees(forest: RandomForestClassificationModel, places: tuple[int, ...], n_numeric: int, n_symbols: int) -> list[Tree]:
    """The trees of a fitted forest, read from its saved form."""
    spark = SparkSession.builder.getOrCreate()
    path = sub_dir(spark, "steps", uuid.uuid4().hex)
    forest.save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", F.col("nodeData.split.featureIndex").alias("feature"),
        F.coalesce(F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("limit"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.impurityStats").alias("counts")).toArrow().to_pandas()
    by_tree = nodes.sort_values(["treeID", "id"]).groupby("treeID")
    return [_tree(tree, np.array(places), n_numeric, n_symbols) for _, tree in by_tree]


def _voting(trees: list[tuple], width: int):
    """The function that workers run. It refers to nothing in this package, so they need not have it installed."""

    def leaves(tree: tuple, symbol: np.ndarray, values: np.ndarray) -> np.ndarray:
        features, threshold, left, right, after_run, asked, yes, _ = tree
        out, rows, at = np.zeros(len(symbol), np.int64), np.arange(len(symbol)), np.zeros(len(symbol), np.int64)
        while len(rows):
            node, own = after_run[at], np.zeros(len(rows), bool)
            if len(asked):
                key = at * width + symbol[rows]
                place = np.minimum(np.searchsorted(asked, key), len(asked) - 1)
                own = asked[place] == key
                node = np.where(own, yes[place], node)
            feature = features[node]
            done = (feature < 0) & ~own
            out[rows[done]] = node[done]
            node, own, feature, rows = node[~done], own[~done], feature[~done], rows[~done]
            goes_left = values[feature, rows] <= threshold[node]
            at = np.where(own, node, np.where(goes_left, left[node], right[node]))
        return out

    def share(symbols: pd.Series, *features: pd.Series) -> pd.Series:
        of, values = symbols.to_numpy().astype(np.int64), np.stack([x.to_numpy(np.float64) for x in features])
        votes = np.zeros((len(of), 2))
        for tree in trees:
            votes += tree[-1][leaves(tree, of, values)]
        return pd.Series(votes[:, 1] / votes.sum(axis=1))

    return share


def rising_share(forest: RandomForestClassificationModel, places: list[int], n_symbols: int, symbol: str, numeric: list[str]) -> Column:
    """The forest's probability of class 1 for a row's symbol number and numeric features."""
    trees = _trees(forest, tuple(places), len(numeric), n_symbols + 1)
    vote = F.pandas_udf(_voting([tuple(tree) for tree in trees], n_symbols + 1), "double")
    return vote(symbol, *numeric)
