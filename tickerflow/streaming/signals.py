"""Signal counts per scoring day and signal type from the production log, as a stream.

Each micro-batch stores its distinct log rows as a batch of its own; reading removes the copies that
several batches hold and counts. Rows count whenever they land, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions.labels import BUY_THRESHOLD, SELL_THRESHOLD, signal_from_probability
from tickerflow.functions.text import nan_to_null
from tickerflow.sources import storage
from tickerflow.streaming.common import run

#: Rows that are equal in these are the same entry, logged twice.
ENTRY_KEY = ["run_id", "symbol"]


def start(spark: SparkSession, log: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    def each(batch_df: DataFrame, batch_id: int) -> None:
        entries = batch_df.select(*ENTRY_KEY, "scored_on", "p_up").dropDuplicates(ENTRY_KEY)
        storage.write_batch(entries, out_path, storage.batch_name(batch_id))

    return run(log.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger_once)


def read_counts(spark: SparkSession, out_path: str, buy: float = BUY_THRESHOLD, sell: float = SELL_THRESHOLD) -> DataFrame:
    """Counts over everything stored so far."""
    entries = storage.read_batches(spark, out_path).dropDuplicates(ENTRY_KEY)
    signal = signal_from_probability(nan_to_null("p_up"), buy, sell)
    return entries.groupBy("scored_on", signal.alias("signal")).agg(F.count(F.lit(1)).alias("signals"))
