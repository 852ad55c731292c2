"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order, again from the start when the queue runs out. A
document's virtual finish time is the number of words its source has given by then, divided by the
source's target. Sorted by finish time over all sources, the queue serves every source in proportion
to its target, and it is cut where the total budget is spent.

Running totals are taken over 1,024 slices of each source, so no task sees a whole source. Null texts
have size 0 and are never taken; a null source is a source of its own and comes last. Identical rows
are separate documents. All columns of the input are returned, whatever their names. An empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, repeats: int) -> DataFrame:
    """Adds each source's target to a table (source_size, weight, ...) with one row per source.

    The targets add up to ``share`` times all sizes and follow the weights, but none exceeds ``repeats``
    times its source's size: with sources sorted by limit per weight, the level at which the rest
    share what is left rises as long as sources reach their limit, and its peak is the level of all.
    """
    limit = F.col("source_size") * repeats
    before = Window.orderBy(limit / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = sizes.withColumn("level", left / weights)
    return level.withColumn("target", F.least(limit.cast("double"), F.max("level").over(everyone) * F.col("weight"))).drop("level")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2, seed: int = 17,
                size: Column | None = None) -> DataFrame:
    """How often the mix takes each document: (doc, size, source_size, target, copies).

    doc is a struct of the input's columns; copies runs from 0 to ``repeats``. The mix holds ``share``
    times the words of all documents, as far as whole documents allow. ``size`` gives the number of words
    where it is known already, so that the texts need not be there.
    """
    queue = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        (word_count(F.col("text").cast("string")) if size is None else size).alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~")).alias("source_key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
    ).withColumn("place", F.xxhash64("id", F.lit(seed))).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = stored(queue.groupBy("source_key", "slice").agg(F.sum("size").alias("slice_size")))
    sizes = slices.groupBy("source_key").agg(F.sum("slice_size").alias("source_size"))
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    targets = source_targets(sizes.withColumn("weight", weight), share, repeats)
    earlier = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).drop("slice_size")
    inside = Window.partitionBy("source_key", "slice").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    given = F.col("before") + F.sum("size").over(inside)
    timed = queue.join(starts.join(targets, "source_key"), ["source_key", "slice"]).withColumn("given", given)

    def finish(turn: Column) -> Column:
        return F.struct(F.try_divide(F.col("given") + turn * F.col("source_size"), "target").alias("time"), "place", "id", "given")

    turns = F.array(*[F.lit(k) for k in range(repeats)])
    entries = timed.where("size > 0").select("size", F.explode(F.transform(turns, finish)).alias("finish"))
    ordered = stored(entries.repartitionByRange("finish").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("part").agg(F.sum("size").alias("part_size"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("spent", F.coalesce(F.sum("part_size").over(so_far), F.lit(0)))
    total = Window.partitionBy("part").orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    # Only the part in which the budget runs out needs a running total of its rows.
    last = parts.where((F.col("spent") <= budget) & (F.col("spent") + F.col("part_size") > budget))
    crossing = ordered.join(last, "part").withColumn("total", F.col("spent") + F.sum("size").over(total)).where(F.col("total") > budget)
    cut = crossing.agg(F.min("finish").alias("cut")).first().cut
    taken = F.lit(repeats)
    if cut is not None:
        end = F.struct(F.lit(cut.time).alias("time"), F.lit(cut.place).alias("place"), F.lit(cut.id).alias("id"), F.lit(cut.given).alias("given"))
        taken = F.size(F.filter(turns, lambda k: finish(k) < end))
    copies = F.when(F.col("size") > 0, taken).otherwise(0)
    return timed.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted, beside its source's target."""
    docs = read(spark, tables_dir, "documents")
    mix = mix_sources(stored(docs.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("words"))), size=F.col("words"))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
