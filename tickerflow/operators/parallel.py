"""Spreading row-local, CPU-heavy work over more tasks than its scan yields."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt out evenly over ``partitions``; without a number its scan's own partitions stay.

    Worth its shuffle only for tables of few, unsplittable files, whose text would else be
    tokenised or parsed by a few tasks.
    """
    return df if partitions is None else df.repartition(partitions)
