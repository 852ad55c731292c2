"""Cross-site boilerplate removal: lines that many distinct sites carry are kept once and dropped elsewhere.

Every line gets a hash, and a HyperLogLog sketch per hash estimates how many sites carry it; the
sketches merge by aggregation, so a line in a third of all documents is combined before the shuffle.
Only lines whose estimate lies near the threshold have their sites counted exactly. The document
with the lowest doc_id that has such a line keeps it.

Blank lines are never boilerplate. A null site counts as no site. Null texts and rows without a
doc_id come back unchanged. Repeated rows are treated alike. All columns of the input are returned,
whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, stored

MIN_SITES = 10
#: log2 of the sketch's registers; the standard error is 1.04 / sqrt(registers).
SKETCH_LOG2 = 10


def boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes (line) of lines that at least ``min_sites`` sites carry, and each one's first document."""
    lines = _lines(docs.select("doc_id", F.col(site).cast("string").alias("site"), F.col("text").cast("string")))
    margin = 4 * 1.04 / math.sqrt(2**SKETCH_LOG2)
    spread = stored(
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG2)).alias("sites"),
             F.min("doc_id").alias("first_doc"))
        .where((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - margin)))
    )
    sure = F.col("sites") > min_sites * (1 + margin)
    exact = (
        lines.join(spread.where(~sure), "line").select("line", "site", "first_doc").distinct()
        .groupBy("line", "first_doc").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return spread.where(sure).select("line", "first_doc").union(exact.select("line", "first_doc"))


def _lines(docs: DataFrame) -> DataFrame:
    each = docs.withColumn("text", F.explode(F.split("text", "\n")))
    return each.where(F.trim("text") != "").withColumn("line", F.xxhash64("text")).drop("text")


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without other documents' boilerplate lines, and how many lines each lost.

    Returns (doc, n_removed): doc is a struct of the input's columns with the remaining text.
    """
    common = boilerplate_lines(docs, site, min_sites)
    drops = (
        _lines(docs.select("doc_id", F.col("text").cast("string"))).join(common, "line")
        .where("doc_id > first_doc").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
        .withColumnRenamed("doc_id", "id")
    )
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    lines = F.split("doc.text", "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("lines", F.xxhash64(x)))
    joined = packed.join(drops, F.col("doc.doc_id") == F.col("id"), "left").withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    text = F.coalesce(F.array_join("kept", "\n"), "doc.text")
    return joined.select(
        F.col("doc").withField("text", text).alias("doc"),
        F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_removed"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its boilerplate lines removed, and how many it lost."""
    docs = read(spark, tables_dir, "documents")
    return remove_boilerplate(docs).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "n_removed"], "n_removed")
