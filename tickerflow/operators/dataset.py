"""Training rows: feature selection by naming convention, zero-fill, symbol indicators,
labels, the chronological 80/20 cut, expanding folds and balanced class weights.

Row order is data here. Positions are computed without moving all rows to one task: per-date
counts (bounded by the calendar) give each date's offset through a small window, and a window
partitioned by date numbers the rows inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.text import nan_to_null

TEXT_FEATURE = "vader_compound"
MARKET_PREFIXES = ("ret_", "vol_", "ma_")
TRAIN_FRACTION = 0.8
N_FOLDS = 3


def feature_columns(columns) -> list[str]:
    """vader_compound, then every *_tension column, then ret_* / vol_* / ma_* columns, in table order."""
    columns = list(columns)
    if TEXT_FEATURE not in columns:
        raise ValueError(f"missing required feature column: {TEXT_FEATURE}")
    tension = [c for c in columns if c.endswith("_tension")]
    market = [c for c in columns if c.startswith(MARKET_PREFIXES)]
    return [TEXT_FEATURE, *tension, *market]


def fill_null_features(df: DataFrame, features) -> DataFrame:
    """NULL and NaN feature values become 0.0 (moving averages included)."""
    return df.withColumns({c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) for c in features})


def symbol_positions(df: DataFrame) -> DataFrame:
    """Distinct symbols with their 0-based rank in code-point order and indicator name sym_<SYMBOL>.

    The window runs over the distinct symbols only, a table bounded by the ticker universe.
    """
    distinct = df.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    w = Window.orderBy("symbol")
    return distinct.select(
        "symbol",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.concat(F.lit("sym_"), F.col("symbol")).alias("indicator"),
    )


def add_label(filled: DataFrame) -> DataFrame:
    """label = 1.0 for BUY, 0.0 for SELL, else NULL."""
    t = F.col("target_label")
    return filled.withColumn("label", F.when(t == "BUY", 1.0).when(t == "SELL", 0.0))


def training_row_audit(rows: DataFrame) -> DataFrame:
    """Per symbol: all rows, those kept for their label, and those dropped for lacking one."""
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("joined"), F.count("label").alias("kept"), F.count_if(F.col("label").isNull()).alias("dropped"))


def with_positions(df: DataFrame, order=("date", "symbol")) -> DataFrame:
    """Adds ``position``: the 0-based rank of each row in (date, symbol) order.

    Rows with equal keys follow each other by their other values, so every run numbers them alike.
    """
    date_col, sym_col = order
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_date.select(
        date_col, (F.sum("_n").over(Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).select(date_col, F.coalesce("_off", F.lit(0)).cast("long").alias("_off"))
    inner = F.row_number().over(Window.partitionBy(date_col).orderBy(sym_col, *[c for c in df.columns if c not in order])) - 1
    return (
        df.join(F.broadcast(offsets), date_col, "inner")
        .withColumn("position", (F.col("_off") + inner).cast("long"))
        .drop("_off")
    )


def earliest_rows(df: DataFrame, n: int, order=("date", "symbol")) -> DataFrame:
    """The rows whose ``position`` is below ``n``, without numbering any but those of the day that the cut falls into."""
    date_col, sym_col = order
    reached = F.sum("_n").over(Window.orderBy(date_col))
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n")).select(date_col, "_n", reached.alias("_reached"))
    dated = df.where(F.col(date_col).isNotNull())
    day = per_date.where(F.col("_reached") > n).orderBy("_reached").first()
    if day is None:
        return dated
    inner = F.row_number().over(Window.partitionBy(date_col).orderBy(sym_col, *[c for c in df.columns if c not in order]))
    of_day = dated.where(F.col(date_col) == F.lit(day[0])).withColumn("_inner", inner)
    return dated.where(F.col(date_col) < F.lit(day[0])).union(
        of_day.where(F.col("_inner") <= n - (day["_reached"] - day["_n"])).drop("_inner"))


def split_point(n: int, fraction: float = TRAIN_FRACTION) -> int:
    return int(n * fraction)


def chrono_split_counts(positioned: DataFrame, cut: int) -> DataFrame:
    """Per (date, symbol): rows before the cut (train) and from the cut on (test)."""
    is_train = F.col("position") < F.lit(cut)
    return positioned.groupBy("date", "symbol").agg(
        F.count_if(is_train).alias("train_rows"), F.count_if(~is_train).alias("test_rows")
    )


def fold_bounds(m: int, n_folds: int = N_FOLDS):
    """Expanding folds over m ordered rows: (fold, train_end, test_end), test = [train_end, test_end)."""
    t = m // (n_folds + 1)
    return [(i, m - (n_folds - i) * t, m - (n_folds - 1 - i) * t) for i in range(n_folds)]


def time_series_fold_counts(positioned_train: DataFrame, m: int, n_folds: int = N_FOLDS) -> DataFrame:
    """Per fold and (date, symbol) used in it: rows in the fold's train and test roles."""
    bounds = fold_bounds(m, n_folds)
    role = F.array(
        *[
            F.struct(
                F.lit(i).alias("fold"),
                F.when(F.col("position") < F.lit(tr), "train")
                .when(F.col("position") < F.lit(te), "test")
                .alias("role"),
            )
            for i, tr, te in bounds
        ]
    )
    roles = positioned_train.select("date", "symbol", F.inline(role)).where(F.col("role").isNotNull())
    return roles.groupBy("fold", "date", "symbol").agg(
        F.count_if(F.col("role") == "train").alias("train_rows"),
        F.count_if(F.col("role") == "test").alias("test_rows"),
    ).withColumn("fold", F.col("fold").cast("int"))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (k * rows) per label value present."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(F.lit(1))
    n = F.sum("rows").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.select(label, "rows", (n / (k * F.col("rows"))).alias("weight"))
