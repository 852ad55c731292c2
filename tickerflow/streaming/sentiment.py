"""Daily headline counts and mean lexicon sentiment, maintained from the archive as a stream.

A headline counts only if it was ingested before midnight UTC three days after its date; that
test depends on the row alone, so the result does not depend on arrival order. Each micro-batch
scores its headlines, drops late ones and stores per-date partial sums; the daily table adds the
partial sums of all batches. Only one row per date and batch is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions.dates import MICROS_PER_DAY, day_start_micros, micros
from tickerflow.operators.sentiment import lexicon_sentiment
from tickerflow.sources import storage
from tickerflow.streaming.common import run

ALLOWED_LATENESS_DAYS = 3


def on_time(df: DataFrame, days: int = ALLOWED_LATENESS_DAYS) -> DataFrame:
    return df.where(micros("ingested_at") < day_start_micros("date") + F.lit(days * MICROS_PER_DAY))


def sentiment_batch(headlines: DataFrame, lexicon: DataFrame, batch: str, state_path: str,
                    days: int = ALLOWED_LATENESS_DAYS) -> None:
    scored = lexicon_sentiment(on_time(headlines, days), lexicon, key="seq", carry=("date",))
    partial = scored.groupBy("date").agg(
        F.count(F.lit(1)).alias("headlines"), F.sum("vader_compound").alias("score_sum")
    )
    storage.write_batch(partial, state_path, batch)


def start(spark: SparkSession, headlines: DataFrame, lexicon: DataFrame, state_path: str, checkpoint: str,
          trigger_once: bool = True, days: int = ALLOWED_LATENESS_DAYS) -> StreamingQuery:
    def each(batch_df: DataFrame, batch_id: int) -> None:
        sentiment_batch(batch_df, lexicon, storage.batch_name(batch_id), state_path, days)

    writer = headlines.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run(writer, trigger_once)


def read_daily(spark: SparkSession, state_path: str) -> DataFrame:
    stored = storage.read_batches(spark, state_path)
    return stored.groupBy("date").agg(
        F.sum("headlines").alias("headlines"), (F.sum("score_sum") / F.sum("headlines")).alias("vader_compound")
    )
