"""Properties: results do not depend on input order or partitioning, and normalisation is idempotent."""


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import data_dir
from tickerflow.functions.text import normalize_symbol
from tickerflow.operators import headlines, prices


def _shuffled(df, seed):
    return df.withColumn("_r", F.rand(seed)).repartition(7).orderBy("_r").drop("_r")


def test_dedup_ignores_order_and_partitioning(spark):
    archive = spark.read.parquet(f"{data_dir('odd')}/headline_archive.parquet")
    a = sorted(headlines.dedup_headlines(archive).collect())
    b = sorted(headlines.dedup_headlines(_shuffled(archive, 3)).collect())
    assert a == b


def test_price_ingest_ignores_order_and_partitioning(spark):
    d = data_dir("odd")
    quotes = spark.read.parquet(f"{d}/quote_downloads.parquet")
    tmap = spark.read.parquet(f"{d}/ticker_map.parquet")
    a = sorted(prices.ingest_prices(quotes, tmap).collect())
    b = sorted(prices.ingest_prices(_shuffled(quotes, 5), _shuffled(tmap, 9)).collect())
    assert a == b


WS = [" ", "\t", " ", "　", "\n"]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ.-1") + WS), max_size=8), min_size=40, max_size=80))
def test_symbol_normalisation_is_idempotent_and_matches_python(spark, values):
    rows = [(v,) for v in values + [None, "", " \t "]]
    df = spark.createDataFrame(rows, "s STRING")
    once = df.select("s", normalize_symbol("s").alias("n"))
    twice = once.select("s", "n", normalize_symbol("n").alias("nn")).collect()
    for r in twice:
        want = None if r.s is None or not r.s.strip() else r.s.strip().upper()
        assert r.n == want
        assert r.nn == r.n
