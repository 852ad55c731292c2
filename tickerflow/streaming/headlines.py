"""Continuous headline ingestion from landed provider responses.

Every micro-batch classifies and parses its responses exactly as the batch ingestion does, sets
rejected responses aside, keeps per (title, url) the copy from the earliest-landed response, and
appends only headlines no earlier batch has emitted. Responses are read in landing order, so the
first emission of a headline always comes from the earliest response that carried it, even when a
response lands days after it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.sources import payloads as P
from tickerflow.sources import storage
from tickerflow.streaming.common import run

# Order that decides which copy of a headline is emitted first when reading in landing order.
STREAM_ORDER = ("landed_at", "provider_rank", "payload_id", "position")
HEADLINE_COLUMNS = ("source", "title", "url", "date")


def fingerprint() -> list[Column]:
    """128 bits that stand for a title and its url, so that earlier headlines are looked up without moving their texts."""
    return [F.xxhash64(F.lit(i), "title", "url").alias(f"key_{i}") for i in (1, 2)]


def ingest_batch(spark: SparkSession, responses: DataFrame, batch: str, out_path: str, rejects_path: str) -> None:
    classified = P.classify_payloads(responses).drop("body").persist()
    try:
        storage.write_batch(P.quarantine(classified), rejects_path, batch)
        candidates = P.article_rows(classified, keep_columns=("landed_at",)).withColumn(
            "provider_rank", P.provider_rank("source")
        )
        firsts = candidates.groupBy(*fingerprint()).agg(F.min(F.struct(*STREAM_ORDER, *HEADLINE_COLUMNS)).alias("first"))
        earlier = storage.read_batches(spark, out_path, exclude=batch)
        if earlier is not None:
            firsts = firsts.join(earlier.select(*fingerprint()), ["key_1", "key_2"], "left_anti")
        storage.write_batch(firsts.select(*[f"first.{c}" for c in HEADLINE_COLUMNS]), out_path, batch)
    finally:
        classified.unpersist()


def start(spark: SparkSession, responses: DataFrame, out_path: str, rejects_path: str, checkpoint: str,
          trigger_once: bool = True) -> StreamingQuery:
    """Start the ingestion stream over a streaming DataFrame of landed responses."""

    def each(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch_df, storage.batch_name(batch_id), out_path, rejects_path)

    writer = responses.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def read_headlines(spark: SparkSession, out_path: str) -> DataFrame:
    """The emitted headlines: one row per distinct (title, url)."""
    return storage.read_batches(spark, out_path).select(*HEADLINE_COLUMNS)
