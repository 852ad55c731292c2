"""From raw documents to a training mix, stage by stage.

Each stage gets the table that the one before it left and decides on it alone: documents in no
recognised language go, lines that many sites share stay in one document only, one document of each
near-duplicate group stays, documents that hold benchmark passages go, and the rest is mixed by source.
All stages but the last return the columns of ``documents``. Rows without a doc_id pass the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.decontamination import benchmark_passages
from tickerflow.llm.language_mixture import identify_languages
from tickerflow.llm.line_dedup import remove_boilerplate
from tickerflow.llm.minhash_dedup import near_duplicates
from tickerflow.llm.source_mix import mix_sources
from tickerflow.llm.tables import read, stored


#: A text goes if chance explains it better by so much log-likelihood; a few odd words do not suffice.
LEAST_FIT = -20


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a mixture of the languages that the labelled ones teach.

    Texts that no such mixture explains better than chance go, and so do null texts and those without
    letters. If no text is labelled, no language can be told, and all texts with letters stay.
    """
    found = identify_languages(docs, docs.select("text", "lang"))
    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    return without(docs, found.where(F.col("fit") < LEAST_FIT)).where(letters | F.col("doc_id").isNull())


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines of other documents that many sites share; those left empty by it go."""
    left = remove_boilerplate(docs)
    kept = left.where((F.col("n_removed") == 0) | (F.trim("doc.text") != "")).select("doc.*")
    sizes = {f.name: F.length("text").cast(f.dataType) for f in docs.schema if f.name == "n_chars"}
    return kept.withColumns(sizes) if sizes else kept


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the lowest doc_id of each near-duplicate group; of identical rows, one."""
    found = stored(near_duplicates(docs).select("doc_id", "kept"))
    rejected = found.where("not kept").select("doc_id")
    repeated = stored(
        found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_and("kept").alias("kept"))
        .where("rows > 1 and doc_id is not null").select("doc_id", "kept"))
    # Each join moves all texts, so the second is left out where no doc_id is repeated.
    if repeated.isEmpty():
        return without(docs, rejected)
    again = docs.join(repeated.where("kept"), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return without(docs, rejected.union(repeated.select("doc_id"))).union(again)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item, reworked ones included."""
    return without(docs, benchmark_passages(docs, read(spark, tables_dir, "benchmark")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies it takes of each."""
    return mix_sources(docs).where("copies > 0").select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("language", recognised_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is a table of its own."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
