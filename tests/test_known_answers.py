"""Small hand-built inputs with answers worked out by hand: nulls, ties and boundaries."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickerflow.functions.dates import lenient_date
from tickerflow.functions.labels import binary_label, confidence, signal_from_probability
from tickerflow.functions.text import normalize_symbol, tokens
from tickerflow.operators import dataset, features, merge, prices, sentiment, signals
from tickerflow.sources import payloads as P

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def test_window_features_and_labels(spark):
    # One symbol: row 3 is a closed market, row 4 is followed by a flat day, row 6 by a small rise.
    px = [100.0, 110.0, None, 99.0, 99.0, 108.9, 109.0]
    df = spark.createDataFrame([(day(i), "S", p) for i, p in enumerate(px)], "date DATE, symbol STRING, adj_close DOUBLE")
    out = features.add_threshold_label(features.label_market_features(df)).orderBy("date").collect()
    want = [
        (None, None, 100, 100, None, "BUY", "BUY"),
        (0.1, None, 105, 105, None, None, None),
        (None, None, 105, 105, None, None, None),
        (None, None, 103, 103, None, "SELL", None),
        (0.0, None, 102, 102, 0.070711, "BUY", "BUY"),
        (0.1, 0.089, 104.225, 103.38, 0.057735, "BUY", None),
        (0.000918, -0.009091, 103.975, 104.316667, 0.057471, None, None),
    ]
    for r, w in zip(out, want):
        got = (r.ret_1d, r.ret_5d, r.ma_5d, r.ma_20d, r.vol_10d, r.target_label, r.threshold_label)
        for g, e in zip(got, w):
            if e is None or isinstance(e, str):
                assert g == e
            else:
                assert math.isclose(g, e, abs_tol=5e-7)


def test_zero_price_gives_null_return(spark):
    df = spark.createDataFrame([(day(0), "S", 0.0), (day(1), "S", 5.0)], "date DATE, symbol STRING, adj_close DOUBLE")
    rows = features.label_market_features(df).orderBy("date").collect()
    assert rows[1].ret_1d is None and rows[0].target_label is None


def test_later_price_never_changes_earlier_features(spark):
    base = [(day(i), "S", float(100 + i)) for i in range(30)]
    changed = base[:-1] + [(day(29), "S", 1.0)]
    cols = ["ret_1d", "ret_5d", "ma_5d", "ma_20d", "vol_10d"]
    a = features.label_market_features(spark.createDataFrame(base, "date DATE, symbol STRING, adj_close DOUBLE"))
    b = features.label_market_features(spark.createDataFrame(changed, "date DATE, symbol STRING, adj_close DOUBLE"))
    ra = a.where(F.col("date") < day(29)).orderBy("date").select(cols).collect()
    rb = b.where(F.col("date") < day(29)).orderBy("date").select(cols).collect()
    assert ra == rb


def test_tokens_are_trimmed_only_where_they_end(spark):
    texts = ["--a.b-- 'c' .. d", "\u3000e\u00a0--\u2003f--", "\u0130 x\u0130. y", "g", "", " -- ", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s STRING").select(tokens("s")).collect()]
    assert got == [["a.b", "c", "d"], ["e", "f"], ["i\u0307", "xi\u0307", "y"], ["g"], [], [], []]


def test_text_functions(spark):
    # Made-up delivered values for the test: padded, tabbed, no-break spaces, junk.
    rows = [(" tsmc\t",), (" aaab　",), ("  ",), (None,), ("a b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s STRING").select(normalize_symbol("s")).collect()]
    assert got == ["TSMC", "AAAB", None, None, "A B"]
    labels = [" Buy ", "bear", "TRUE", "0", "HOLD", "-1", "1.0", "", None, "strong buy", "Decrease"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in labels], "s STRING").select(binary_label("s")).collect()]
    assert got == [1.0, 0.0, 1.0, 0.0, None, None, None, None, None, None, 0.0]
    dates = ["2023-02-22", " 2023-02-22 00:00:00", "2023-02-22T16:00:00", "02/22/2023", "2023-02-30", "13/01/2023",
             "not a date", "", None]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in dates], "s STRING").select(lenient_date("s")).collect()]
    d = dt.date(2023, 2, 22)
    assert got == [d, d, d, d, None, None, None, None, None]
    toks = spark.createDataFrame([("  Hello,\tWORLD!! -- 'very' good ",)], "s STRING").select(tokens("s")).first()[0]
    assert toks == ["hello", "world", "very", "good"]


def test_signal_thresholds(spark):
    df = spark.createDataFrame([(0.60,), (0.40,), (0.50,), (1.0,), (None,), (float("nan"),)], "p DOUBLE")
    from tickerflow.functions.text import nan_to_null

    rows = df.select(signal_from_probability(nan_to_null("p")).alias("s"), confidence(nan_to_null("p")).alias("c")).collect()
    assert [r.s for r in rows] == ["BUY", "SELL", "HOLD", "BUY", None, None]
    assert [round(r.c, 9) if r.c is not None else None for r in rows] == [0.2, 0.2, 0.0, 1.0, None, None]


def test_payload_classification(spark):
    # Made-up provider responses for the test, including an error reply, HTML and a cut-off body.
    rows = [
        (1, "NewsAPI", 200, '{"status":"ok","articles":[{"title":"A","url":"u1"},{"title":""},{"url":"u3"},{"title":" ","url":null}]}'),
        (2, "NewsAPI", 200, '{"status":"error","code":"rateLimited"}'),
        (3, "GNews", 502, "<html>bad gateway</html>"),
        (4, "GNews", 200, '{"articles":[{"title":"B","url":"u'),
        (5, "Mediastack", 200, '{"data":[{"title":"caf\\u00e9","url":"u5","published_at":"2024-01-02T03:04:05+02:00"}]}'),
        (6, "Mediastack", 200, None),
        (7, "GNews", 200, "<html>ok</html>"),
        (8, "GNews", 200, '{"articles": []}'),
    ]
    df = spark.createDataFrame(rows, "payload_id BIGINT, provider STRING, http_status INT, body STRING").withColumn(
        "fetched_on", F.lit(D0)
    )
    reasons = {r.payload_id: r.reason for r in P.quarantine(P.classify_payloads(df)).collect()}
    assert reasons == {2: "no_articles", 3: "http_status", 4: "not_json", 6: "empty_body", 7: "not_json"}
    arts = P.article_rows(P.classify_payloads(df)).orderBy("payload_id", "position").collect()
    assert [(a.payload_id, a.position, a.title, a.url) for a in arts] == [(1, 0, "A", "u1"), (1, 3, " ", None), (5, 0, "café", "u5")]
    assert arts[2].published_at == dt.datetime(2024, 1, 2, 1, 4, 5)
    counts = {(r.provider): (r.responses, r.rejected, r.articles, r.kept) for r in P.provider_article_counts(df).collect()}
    assert counts["NewsAPI"] == (2, 1, 4, 2)
    assert counts["GNews"] == (4, 3, 0, 0)


def test_headline_dedup_keeps_provider_order(spark):
    rows = [(10, "GNews", "T", "u", D0, 0), (11, "NewsAPI", "T", "u", D0, 0), (12, "Mediastack", "T", "u2", D0, 0)]
    df = spark.createDataFrame(rows, "payload_id BIGINT, source STRING, title STRING, url STRING, date DATE, position INT")
    df = df.withColumn("provider_rank", P.provider_rank("source")).withColumn("fetched_at", F.lit(None).cast("timestamp"))
    out = {(r.title, r.url): r.source for r in P.first_headlines(df, P.INGEST_ORDER).collect()}
    assert out == {("T", "u"): "NewsAPI", ("T", "u2"): "Mediastack"}


def test_lexicon_rules(spark):
    lex = spark.createDataFrame(
        [("good", 2.0, "word"), ("bad", -2.0, "word"), ("very", 0.293, "booster"), ("not", 0.0, "negation")],
        "token STRING, valence DOUBLE, kind STRING",
    )
    heads = spark.createDataFrame(
        [(1, "good"), (2, "very good"), (3, "not very good"), (4, "very x y good"), (5, None), (6, "GOOD!!! bad"),
         (7, "very x good"), (8, "very x y z good")],
        "seq BIGINT, title STRING",
    )
    got = {r.seq: r.vader_compound for r in sentiment.lexicon_sentiment(heads, lex).collect()}

    def c(s):
        return s / math.sqrt(s * s + 15)

    assert math.isclose(got[1], c(2.0))
    assert math.isclose(got[2], c(2.293))
    assert math.isclose(got[3], c((2.0 + 0.293) * -0.74))
    assert math.isclose(got[4], c(2.0 + 0.293 * 0.9))
    assert math.isclose(got[8], c(2.0))
    assert got[5] == 0.0
    assert math.isclose(got[6], 0.0, abs_tol=1e-12)
    assert math.isclose(got[7], c(2.0 + 0.293 * 0.95))


def test_modal_class_ties_and_empty_days(spark):
    rows = [(D0, "positive"), (D0, "negative"), (day(1), None), (day(2), "neutral"), (day(2), "positive"), (day(2), "positive")]
    df = spark.createDataFrame(rows, "date DATE, finbert_sentiment STRING")
    got = {r.date: r.finbert_sentiment for r in sentiment.daily_modal_sentiment(df).collect()}
    assert got == {D0: "negative", day(1): "neutral", day(2): "positive"}


def test_tension_join_multiplies_and_optional(spark):
    p = spark.createDataFrame([(D0, "A"), (day(1), "A")], "date DATE, symbol STRING")
    t = spark.createDataFrame([(D0, 0.1), (D0, 0.2), (None, 0.3)], "date DATE, x_tension DOUBLE")
    assert merge.join_tension(p, t).count() == 3
    assert merge.join_tension(p, None).columns == ["date", "symbol"]
    assert merge.join_tension(p, t.limit(0)).columns == ["date", "symbol"]
    bad = {(r.problem, r.date): r.rows for r in merge.validate_tension_dates(t).collect()}
    assert bad == {("repeated", D0): 2, ("null_date", None): 1}


def test_split_and_folds(spark):
    assert dataset.split_point(10) == 8 and dataset.split_point(2143) == 1714
    assert dataset.fold_bounds(10) == [(0, 4, 6), (1, 6, 8), (2, 8, 10)]
    rows = [(day(i // 3), f"S{i % 3}", 1.0) for i in range(10)]
    df = dataset.with_positions(spark.createDataFrame(rows, "date DATE, symbol STRING, label DOUBLE"))
    pos = sorted((r.date, r.symbol, r.position) for r in df.collect())
    assert [p for _, _, p in pos] == list(range(10))


def test_class_weights(spark):
    df = spark.createDataFrame([(1.0,)] * 3 + [(0.0,)], "label DOUBLE")
    got = {r.label: (r.rows, r.weight) for r in dataset.class_weights(df).collect()}
    assert got == {1.0: (3, 4 / 6), 0.0: (1, 2.0)}


def _pairs(spark, counts):
    rows = []
    for sym, (tn, fp, fn, tp) in counts.items():
        rows += [(sym, 0.0, 0.0)] * tn + [(sym, 0.0, 1.0)] * fp + [(sym, 1.0, 0.0)] * fn + [(sym, 1.0, 1.0)] * tp
    return spark.createDataFrame(rows, "symbol STRING, label DOUBLE, prediction DOUBLE")


def test_scoring_day_and_alignment(spark):
    rows = [(day(0), "A", 4.0), (day(1), "A", 4.0), (day(1), "A", 0.0), (day(0), "B", 1.0)]
    df = spark.createDataFrame(rows, "date DATE, symbol STRING, f DOUBLE")
    g = signals.scoring_features(signals.scoring_day_rows(df), ["f"]).collect()
    assert [(r.symbol, r.f) for r in g] == [("A", 2.0)]
    per = {r.symbol: r.f for r in signals.scoring_features(signals.scoring_day_rows(df, per_symbol=True), ["f"]).collect()}
    assert per == {"A": 2.0, "B": 1.0}
    scored = spark.createDataFrame([("A", 2.0), ("Z", 3.0)], "symbol STRING, f DOUBLE")
    layout = spark.createDataFrame([("A", 0, "sym_A"), ("B", 1, "sym_B")], "symbol STRING, position INT, indicator STRING")
    out = {(r.symbol, r.feature): r.value for r in signals.align_long(scored, ["f", "missing"], layout).collect()}
    assert out[("A", "sym_A")] == 1.0 and out[("Z", "sym_A")] == 0.0 and out[("Z", "sym_B")] == 0.0
    assert out[("A", "missing")] == 0.0 and out[("Z", "f")] == 3.0


def test_price_range_defaults():
    start, end = prices.default_date_range(None, dt.date(2024, 12, 31))
    assert start == dt.date(2022, 1, 1)


def test_feature_columns_order_and_missing_text():
    cols = ["date", "symbol", "volume", "vader_compound", "b_tension", "cloud_cover", "a_tension", "ret_1d", "ma_5d", "vol_10d"]
    assert dataset.feature_columns(cols) == ["vader_compound", "b_tension", "a_tension", "ret_1d", "ma_5d", "vol_10d"]
    with pytest.raises(ValueError, match="vader_compound"):
        dataset.feature_columns(["ret_1d"])
