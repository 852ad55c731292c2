"""Story groups against joining rows one by one. The headlines and addresses are made up for the tests."""

import datetime as dt
import re
import unicodedata
from urllib.parse import urlsplit

import pytest
from tickerflow.operators import stories

D = dt.date(2024, 2, 1)


def plain_address(url):
    if url is None:
        return None
    parts = urlsplit(url.lower())
    query = "&".join(p for p in parts.query.split("&") if p.split("=")[0] != "ref" and not p.startswith("utm_"))
    return (parts.netloc + parts.path + (f"?{query}" if query else "")) or None


def plain_headline(title):
    return " ".join(unicodedata.normalize("NFC", title or "").lower().split()) or None


def joined_one_by_one(rows):
    parent, first = {r.seq: r.seq for r in rows}, {}

    def top(seq):
        while parent[seq] != seq:
            parent[seq] = seq = parent[parent[seq]]
        return seq

    for r in rows:
        for key in ((plain_address(r.url),), (plain_headline(r.title), r.date)):
            if None not in key:
                a, b = top(r.seq), top(first.setdefault(key, r.seq))
                parent[max(a, b)] = min(a, b)
    return {seq: top(seq) for seq in parent}


def test_addresses_and_headlines(spark):
    urls = {
        "HTTPS://News.test/A?utm_source=x&id=7&ref=feed#top": "news.test/a?id=7", "http://news.test/a?ref": "news.test/a",
        "news.test/a?reference=1&b=2": "news.test/a?reference=1&b=2", "https://#x": None, "": None, None: None,
    }
    titles = {" Café \tOPENS ": "café opens", "　": None, "": None, None: None, "ASCII  only": "ascii only"}
    for texts, key in ((urls, stories.address), (titles, stories.headline_key)):
        rows = spark.createDataFrame([(t,) for t in texts], "text STRING").select("text", key("text").alias("key")).collect()
        assert {r.text: r.key for r in rows} == texts


def test_rows_linked_through_others_and_rows_without_links(spark):
    rows = [
        (5, "B", "Port closes", "http://x.test/1", D), (3, "A", "port  CLOSES", None, D), (9, "C", "other words", "https://X.test/1?utm_a=b", D),
        (7, "A", "Port closes", None, D + dt.timedelta(1)), (1, "A", None, None, D), (2, "A", "", "", D), (4, "A", None, None, None),
        (6, "B", "no date", None, None), (8, "C", "no date", None, None),
    ]
    archive = spark.createDataFrame(rows, "seq BIGINT, source STRING, title STRING, url STRING, date DATE")
    ids = stories.story_ids(archive)
    got = {r.seq: r.story_id for r in ids.collect()}
    assert got == {5: 3, 3: 3, 9: 3, 7: 7, 1: 1, 2: 2, 4: 4, 6: 6, 8: 8}
    story = stories.story_summary(archive, ids).where("story_id = 3").first()
    assert (story.first_source, story.headlines, story.sources, story.first_date, story.last_date) == ("A", 3, 3, D, D)
    assert stories.story_ids(archive.limit(0)).count() == 0
