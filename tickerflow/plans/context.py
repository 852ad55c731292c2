"""The daily chain as lazily built DataFrames: prices, features, scored headlines, merged rows,
zero-filled feature rows and positioned training rows."""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators import dataset, features, merge, prices, sentiment
from tickerflow.operators.parallel import spread
from tickerflow.session import sub_dir, use_utc
from tickerflow.sources import payloads as payload_source
from tickerflow.sources import storage
from tickerflow.sources.tables import files_state, read_optional, read_table


class Chain:
    """Stage tables of one input folder. Nothing is computed until a job acts on a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str, date_range=None, sentiment_model_dir: str | None = None,
                 headlines: DataFrame | None = None, drop_bad_tension: bool = False,
                 text_partitions: int | None = None):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.date_range = date_range
        self.sentiment_model_dir = sentiment_model_dir or spark.conf.get("spark.tickerflow.sentimentModelDir", None)
        # Text is parsed in as many tasks as its files yield, unless a number is given.
        text_partitions = text_partitions or spark.conf.get("spark.tickerflow.textPartitions", None)
        self.text_partitions = int(text_partitions) if text_partitions else None
        self._headlines = headlines
        self.drop_bad_tension = drop_bad_tension
        # Stage tables private to this chain live under their own run folder, so a DataFrame
        # returned by one job keeps reading its files while another job runs.
        self.run_id = uuid.uuid4().hex[:12]
        self.filled_is_stored = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # ---- news -------------------------------------------------------------------------------
    @property
    def archive(self) -> DataFrame:
        return self._headlines if self._headlines is not None else self.table("headline_archive")

    @property
    def texts(self) -> DataFrame:
        """The archive as headline scoring reads it."""
        return spread(self.archive, self.text_partitions)

    @property
    def lexicon(self) -> DataFrame:
        return self.table("sentiment_lexicon")

    @cached_property
    def lexicon_scores(self) -> DataFrame:
        """(seq, date, vader_compound) for every archived headline; NULL titles score 0."""
        return sentiment.lexicon_sentiment(self.texts, self.lexicon, key="seq", carry=("date",))

    @cached_property
    def scored_headlines(self) -> DataFrame:
        """Archive rows with the NULL title as '', the lexicon score and the three-class sentiment."""
        carry = ("source", "title", "url", "date")
        scored = sentiment.lexicon_sentiment(self.texts, self.lexicon, key="seq", carry=carry)
        scored = scored.withColumn("title", F.coalesce("title", F.lit("")))
        cls = sentiment.model_sentiment(scored, self.sentiment_model_dir, text="title", lexicon_score="vader_compound")
        return scored.withColumn("finbert_sentiment", cls)

    # ---- prices -----------------------------------------------------------------------------
    @cached_property
    def prices(self) -> DataFrame:
        return prices.ingest_prices(self.table("quote_downloads"), self.table("ticker_map"), self.date_range)

    @cached_property
    def labeled(self) -> DataFrame:
        return features.label_market_features(self.prices)

    # ---- merge ------------------------------------------------------------------------------
    @cached_property
    def tension(self) -> DataFrame | None:
        t = read_optional(self.spark, self.tables_dir, "tension_scores")
        if t is not None and self.drop_bad_tension:
            t = merge.usable_tension(t)
        return t

    @cached_property
    def merged(self) -> DataFrame:
        return merge.merge_market_data(self.prices, self.scored_headlines, self.tension)

    @cached_property
    def merged_labeled(self) -> DataFrame:
        """merge_market_data rows joined with label_market_features on (date, symbol).

        Both come from the same price rows and the merge only adds date-keyed columns, so this
        is computed as features first, then the two broadcast date joins: no (date, symbol)
        shuffle join is needed.
        """
        daily = merge.daily_text_features(self.scored_headlines)
        df = merge.join_daily(self.labeled, daily)
        df = merge.join_tension(df, self.tension)
        merged_cols = [c for c in self.merged.columns]
        added = [c for c in self.labeled.columns if c not in merged_cols]
        return df.select(*merged_cols, *added)

    @cached_property
    def feature_names(self) -> list[str]:
        return dataset.feature_columns(self.merged_labeled.columns)

    @cached_property
    def filled(self) -> DataFrame:
        return dataset.fill_null_features(self.merged_labeled, self.feature_names)

    def store_filled(self) -> None:
        """Write the feature rows once, for jobs that read them several times."""
        if not self.filled_is_stored:
            self.filled = storage.publish(self.filled, self.run_dir("feature_rows"))
            self.filled_is_stored = True

    # ---- training ---------------------------------------------------------------------------
    @cached_property
    def symbols(self) -> DataFrame:
        """All symbols with feature rows, stored once for every fit of the chain."""
        return storage.publish(self.filled.select("symbol").distinct(), self.run_dir("symbols"))

    @cached_property
    def training_rows(self) -> DataFrame:
        return dataset.add_label(self.filled).where(F.col("label").isNotNull())

    @cached_property
    def positioned(self) -> DataFrame:
        """Labelled rows with their (date, symbol) position, stored as a stage table.

        The fit, the hold-out and the fold counts all read it, and it ends the long lineage before training.
        The feature rows are stored first: they are also read for their symbols, their number and audits.
        """
        self.store_filled()
        return storage.publish(dataset.with_positions(self.training_rows), self.run_dir("training_rows"))

    @cached_property
    def counted_positions(self) -> DataFrame:
        """Positions computed on the fly, for jobs that only count rows per key (tie order among
        equal keys does not change any count)."""
        return dataset.with_positions(self.training_rows)

    @cached_property
    def n_training(self) -> int:
        n = self.training_rows.count()
        if n == 0:
            raise ValueError("no labelled training rows remain")
        return n

    @cached_property
    def cut(self) -> int:
        return dataset.split_point(self.n_training)

    def model_dir(self, name: str = "signal_model") -> str:
        """Models belong to the tables' present files: changed tables have no model until one is trained."""
        tag = hashlib.sha1(f"{self.tables_dir} {self.tables_state}".encode()).hexdigest()[:12]
        return sub_dir(self.spark, "models", f"{name}-{tag}")

    @cached_property
    def tables_state(self) -> str:
        return files_state(self.spark, self.tables_dir)

    def run_dir(self, *parts: str) -> str:
        return self.out_dir("runs", self.run_id, *parts)

    def out_dir(self, *parts: str) -> str:
        tag = hashlib.sha1(self.tables_dir.encode("utf-8")).hexdigest()[:12]
        return sub_dir(self.spark, "tables", tag, *parts)

    # ---- payloads ---------------------------------------------------------------------------
    @property
    def payloads(self) -> DataFrame:
        return spread(self.table("news_payloads"), self.text_partitions)

    @cached_property
    def classified_payloads(self) -> DataFrame:
        return payload_source.classify_payloads(self.payloads)
