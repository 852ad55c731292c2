"""Input tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "headline_archive",
    "news_payloads",
    "quote_downloads",
    "ticker_map",
    "analyst_labels",
    "signal_log",
    "tension_scores",
    "sentiment_lexicon",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist (an optional source such as tension scores)."""
    try:
        return spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def require_columns(df: DataFrame, columns) -> None:
    """Fail while building the plan, naming every missing column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store Spark reads; a failing store is an error."""
    store, folder = _folder(spark, path)
    return store.exists(folder)


def files_state(spark: SparkSession, path: str) -> str:
    """A text that changes when Parquet files below a folder are added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return str(tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))
