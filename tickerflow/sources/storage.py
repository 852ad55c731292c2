"""Idempotent table writes.

Stage tables are published as whole versions: each run writes a folder of its own and then notes it as the
current one, so no reader ever sees a table change or half of one. Old versions are not removed.

Tables that grow by batches are Parquet folders partitioned by a ``batch`` column. A writer replaces only its
own batch's partition, so re-running a batch, or resuming one that
stopped part way, leaves exactly one copy of its rows. Readers see the union of all batches.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.session import sub_dir
from tickerflow.sources.tables import exists

BATCH_COL = "batch"


def batch_name(number: int) -> str:
    """Partition value of a numbered batch; zero-padded text so it sorts and is never read as a number."""
    return f"b{number:012d}"


def next_batch(spark: SparkSession, path: str) -> str:
    """The name of the first batch that the table at ``path`` does not hold complete."""
    number = 0
    while exists(spark, f"{path}/{BATCH_COL}={batch_name(number)}/_SUCCESS"):
        number += 1
    return batch_name(number)


def write_batch(df: DataFrame, path: str, batch: str, fmt: str = "parquet") -> int:
    """Replace partition ``batch`` of the table at ``path`` with ``df``; returns rows written.

    The partition's folder is written itself, so an empty batch clears what an earlier run stored
    and leaves a table with a schema.
    """
    part = f"{path}/{BATCH_COL}={batch}"
    df.write.mode("overwrite").format(fmt).save(part)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(part).count()


def read_batches(spark: SparkSession, path: str, schema=None, exclude: str | None = None) -> DataFrame | None:
    """All batches of a stored table (optionally without one batch), or None if it does not exist."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if exclude is not None:
        df = df.where(F.col(BATCH_COL) != F.lit(exclude))
    return df


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table into the shared work folder and read it back, which cuts the lineage."""
    path = sub_dir(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


PUBLISHED = "number long, version string"


def new_version(path: str) -> str:
    """A folder of its own for the next version of what is stored at ``path``."""
    return f"{path}/versions/v{uuid.uuid4().hex}"


def switch_to(spark: SparkSession, path: str, version: str) -> None:
    """Make a complete version the current one. Earlier versions stay for those who still read them."""
    newest = _newest(spark, path)
    entry = spark.range(1).select(F.lit((newest.number if newest else 0) + 1).cast("long").alias("number"))
    # A folder for each entry, so that jobs may publish at the same time.
    entry.coalesce(1).write.parquet(f"{path}/published/version={version.rsplit('/', 1)[1]}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version, or None if nothing was ever published at ``path``."""
    newest = _newest(spark, path)
    return f"{path}/versions/{newest.version}" if newest else None


def _newest(spark: SparkSession, path: str):
    try:
        published = spark.read.schema(PUBLISHED).parquet(f"{path}/published")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return published.agg(F.max(F.struct("number", "version")).alias("newest")).first().newest


def publish(df: DataFrame, path: str, if_not_empty: bool = False) -> DataFrame | None:
    """Write a stage table as a new version, make it the current one and return it.

    The result stays readable when the table is published again, and a run that stops part way leaves the
    former version in place. With ``if_not_empty`` so does an empty result, for which None is returned.
    """
    version = new_version(path)
    df.write.parquet(version)
    stored = df.sparkSession.read.schema(df.schema).parquet(version)
    if if_not_empty and stored.isEmpty():
        return None
    switch_to(df.sparkSession, path, version)
    return stored


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a published table, or None if there is none."""
    version = current_version(spark, path)
    return None if version is None else spark.read.parquet(version)
