"""Session settings and the shared work folder used for checkpoints, models and stage tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tickerflow", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE with skew handling, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Day boundaries in every job are UTC; pin the session time zone before plans are built."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


PRIVATE_WORK_CONF = "spark.tickerflow.localWorkDir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and stage tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh private folder (remembered for the session), so tests and laptops work without
    configuration; a cluster session must name a shared folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.conf.get(PRIVATE_WORK_CONF, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tickerflow-")
        spark.conf.set(PRIVATE_WORK_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(configured, "rdd-checkpoints"))
    return configured.rstrip("/")


def sub_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark), *parts])
