"""Late, odd and repeated inputs, on small rows made up for the tests."""

import datetime as dt
import tempfile

import pytest

from tickerflow.operators.model import INDEX_COL, ONE_HOT_COL, ForestSettings, build_pipeline
from tickerflow.sources import payloads, storage
from tickerflow.streaming import signals

DAY = dt.date(2025, 1, 3)
PAYLOAD = "payload_id long, provider string, fetched_on date, fetched_at timestamp, landed_at timestamp, http_status int, body string"


def responses(spark, *bodies):
    now = dt.datetime(2025, 1, 3, 9)
    return spark.createDataFrame([(i, "NewsAPI", DAY, now, now, 200, b) for i, b in enumerate(bodies)], PAYLOAD)


def test_odd_elements_and_trailing_text(spark):
    good = '{"title": "A", "url": "u"}'
    rows = responses(
        spark, f'{{"articles": [{good}, "text", {{"title": 123}}, {{"title": {{"x": 1}}}}, null]}}', f'{{"articles": [{good}]}} trailing',
        f'{{"articles": [{good}]}}{{}}', '{"articles": 5}', "[1]", "{")
    classified = payloads.classify_payloads(rows)
    assert [(r.payload_id, r.position, r.title, r.url) for r in payloads.article_rows(classified).collect()] == [(0, 0, "A", "u")]
    reasons = {r.payload_id: r.reason for r in payloads.quarantine(classified).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "no_articles", 4: "not_json", 5: "not_json"}
    counts = payloads.provider_article_counts(rows).first()
    assert (counts.responses, counts.rejected, counts.articles, counts.kept) == (6, 5, 5, 1)


def test_an_empty_batch_clears_its_partition(spark):
    path = tempfile.mkdtemp() + "/table"
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    assert storage.write_batch(rows.limit(0), path, "a") == 0
    assert storage.read_batches(spark, path).count() == 0
    assert storage.write_batch(rows, path, "a") == 2 and storage.write_batch(rows, path, "b") == 2
    assert storage.write_batch(rows.limit(0), path, "a") == 0
    assert [r.batch for r in storage.read_batches(spark, path).collect()] == ["b", "b"]


def test_an_empty_result_leaves_the_stored_table(spark):
    path = tempfile.mkdtemp() + "/table"
    rows = spark.createDataFrame([(1,)], "x int")
    assert storage.read_current(spark, path) is None
    assert storage.publish(rows, path, if_not_empty=True).count() == 1
    assert storage.publish(rows.limit(0), path, if_not_empty=True) is None
    assert storage.read_current(spark, path).count() == 1
    assert storage.publish(rows.limit(0), path).count() == 0 and storage.read_current(spark, path).count() == 0


def test_signal_rows_count_however_late(spark):
    root = tempfile.mkdtemp()
    schema = "run_id string, symbol string, scored_on date, logged_at timestamp, p_up double"
    late = ("r1", "A", DAY, dt.datetime(2025, 1, 3), 0.7)
    for rows in ([("r9", "A", dt.date(2025, 1, 10), dt.datetime(2025, 1, 10), 0.1)], [late, late], [late]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/log")
        log = spark.readStream.schema(schema).parquet(f"{root}/log")
        signals.start(spark, log, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    got = {(r.scored_on, r.signal, r.signals) for r in signals.read_counts(spark, f"{root}/out").collect()}
    assert got == {(DAY, "BUY", 1), (dt.date(2025, 1, 10), "SELL", 1)}


def test_unseen_symbols_have_no_indicator(spark):
    index, encode = build_pipeline(["x"], ForestSettings()).getStages()[:2]
    seen = spark.createDataFrame([("A",), ("B",)], "symbol string")
    index = index.fit(seen)
    encode = encode.fit(index.transform(seen))
    rows = encode.transform(index.transform(seen.union(spark.createDataFrame([("Z",)], "symbol string"))))
    assert {r.symbol: r[ONE_HOT_COL].toArray().tolist() for r in rows.drop(INDEX_COL).collect()} == {"A": [1, 0], "B": [0, 1], "Z": [0, 0]}
