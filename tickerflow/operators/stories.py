"""Headlines that tell the same story under other addresses or from other providers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickerflow.functions.text import WHITESPACE_CLASS, strip_unicode
from tickerflow.operators.components import connected_components
from tickerflow.sources.storage import stored


def address(url: Column | str) -> Column:
    """The url in lower case without scheme, fragment and tracking parameters; NULL if nothing is left."""
    c = F.lower(F.col(url) if isinstance(url, str) else url)
    c = F.regexp_replace(F.regexp_replace(c, r"^[a-z][a-z0-9+.\-]*://", ""), r"(?s)#.*$", "")
    page, query = F.regexp_extract(c, r"(?s)^([^?]*)", 1), F.regexp_extract(c, r"(?s)^[^?]*\?(.*)$", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda part: ~part.rlike(r"^(ref(=|$)|utm_)")), "&")
    return F.nullif(F.when(F.length(kept) > 0, F.concat(page, F.lit("?"), kept)).otherwise(page), F.lit(""))


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def headline_key(title: Column | str) -> Column:
    """The title in composed form and lower case with single spaces; NULL if nothing is left.

    Spark has no function that composes accents, so titles with other than ASCII characters, and only
    those, visit Python in batches.
    """
    c = F.col(title) if isinstance(title, str) else title
    composed = F.coalesce(_composed(F.when(c.rlike(r"[^\x00-\x7F]"), c)), c)
    return F.nullif(strip_unicode(F.regexp_replace(F.lower(composed), f"{WHITESPACE_CLASS}+", " ")), F.lit(""))


def _links(rows: DataFrame, *keys: str) -> DataFrame:
    """A link from each row to the first row with the same keys; rows with a NULL key have none."""
    keyed = rows.select("seq", *keys).dropna(subset=list(keys))
    first = keyed.groupBy(*keys).agg(F.min("seq").alias("first"))
    return keyed.join(first, list(keys)).where("seq <> first").select(F.col("seq").alias("a"), F.col("first").alias("b"))


def story_ids(archive: DataFrame) -> DataFrame:
    """(seq, story_id) of every archive row; story_id is the smallest seq of its story.

    Rows belong together if they share their address, or their headline and date, directly or through
    others. Each row is linked only to the first one that shares its key, never to all of them, so the
    links grow with the rows whatever the size of a story.
    """
    keyed = stored(archive.select("seq", address("url").alias("address"), headline_key("title").alias("headline"), "date"))
    found = connected_components(_links(keyed, "address").union(_links(keyed, "headline", "date")))
    return keyed.select("seq").join(found.withColumnRenamed("node", "seq"), "seq", "left").select(
        "seq", F.coalesce("component", "seq").alias("story_id"))


def story_summary(archive: DataFrame, stories: DataFrame) -> DataFrame:
    """Per story: who had it first, its headlines, its providers, and its first and last date."""
    return archive.select("seq", "source", "date").join(stories, "seq").groupBy("story_id").agg(
        F.min_by("source", "seq").alias("first_source"), F.count("*").alias("headlines"),
        F.count_distinct("source").alias("sources"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
