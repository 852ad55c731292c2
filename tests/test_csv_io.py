"""CSV exchange keeps every value: quotes, commas, tabs, line breaks, padding, emoji, NFD accents,
empty strings and NULLs."""

import datetime as dt
import os

from tickerflow.session import work_dir
from tickerflow.sources import csv_io
from tickerflow.sources.csv_io import read_csv, write_csv


def test_round_trip_awkward_strings(spark):
    # Made-up titles for the test.
    titles = [
        'He said "no", then left', "a,b,c", "tab\there", "two\nlines", "  padded  ", "\t", "emoji 🚀📉",
        "café", "", None, '"', '""', "\\N", "end with quote\"",
    ]
    rows = [(i, "NewsAPI", t, None if i % 3 else f"https://x.example/{i}?a=1,b=2", dt.date(2024, 1, 2),
             dt.datetime(2024, 1, 2, 3, 4, 5, 123456)) for i, t in enumerate(titles)]
    schema = "seq BIGINT, source STRING, title STRING, url STRING, date DATE, ingested_at TIMESTAMP"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(work_dir(spark), "csv-test", "headlines")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    write_csv(df.limit(2), path)
    assert read_csv(spark, path, df.schema).count() == 2


def test_a_large_partition_is_written_as_several_files(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 100)
    rows = spark.range(950).selectExpr("id", "concat('line ', id, '\n', id) AS text").coalesce(1)
    path = os.path.join(work_dir(spark), "csv-tests", "several")
    write_csv(rows, path)
    back = read_csv(spark, path, rows.schema)
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == rows.collect()
