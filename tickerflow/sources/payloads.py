"""Landed news-provider responses to headline rows.

Each provider returns a JSON object holding an array of article objects. The array name and
publish-time field differ per provider; everything else is one shared Spark plan: ``try_parse_json``
parses the body once, ``posexplode`` flattens the articles, and unusable responses are classified
instead of raising, so one failing provider never stops the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.text import has_title


@dataclass(frozen=True)
class ProviderSpec:
    name: str
    array_field: str
    published_field: str
    rank: int


# Provider name, array holding the articles, publish-time field, and priority when the same
# headline comes from several providers (lower wins).
PROVIDERS = (
    ProviderSpec("NewsAPI", "articles", "publishedAt", 0),
    ProviderSpec("GNews", "articles", "publishedAt", 1),
    ProviderSpec("Mediastack", "data", "published_at", 2),
)
PROVIDER_BY_NAME = {p.name: p for p in PROVIDERS}

ARTICLE_TYPE = "STRUCT<title: STRING, url: STRING, published: STRING>"


def provider_rank(provider: Column | str) -> Column:
    c = F.col(provider) if isinstance(provider, str) else provider
    expr = F.lit(None).cast("int")
    for spec in reversed(PROVIDERS):
        expr = F.when(c == spec.name, F.lit(spec.rank)).otherwise(expr)
    return expr


def _articles(spec: ProviderSpec) -> Column:
    """The provider's articles; an element that is no object, or whose title is no text, has a NULL title."""
    body = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    elements = F.try_variant_get(body, f"$[0].{spec.array_field}", "array<variant>")

    def article(element: Column) -> Column:
        title = F.try_variant_get(element, "$.title", "variant")
        return F.struct(
            F.when(F.schema_of_variant(title) == "STRING", F.try_variant_get(element, "$.title", "string")).alias("title"),
            F.try_variant_get(element, "$.url", "string").alias("url"),
            F.try_variant_get(element, f"$.{spec.published_field}", "string").alias("published"),
        )

    return F.when(F.size(F.try_variant_get(body, "$", "array<variant>")) == 1, F.transform(elements, article))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Adds ``articles`` (the provider's parsed array, NULL when unusable) and ``reason``.

    reason is the first failing test, in order: 'http_status' (not 200), 'empty_body' (NULL or
    ''), 'not_json' (not one complete JSON object), 'no_articles' (the object lacks the provider's
    array); NULL for a usable response. An unknown provider is 'no_articles'.
    """
    articles = F.lit(None).cast(f"ARRAY<{ARTICLE_TYPE}>")
    for spec in reversed(PROVIDERS):
        articles = F.when(F.col("provider") == spec.name, _articles(spec)).otherwise(articles)
    # Text after the object would be a second element, or no JSON at all.
    parsed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    is_object = (F.size(F.try_variant_get(parsed, "$", "array<variant>")) == 1) & F.json_object_keys("body").isNotNull()
    usable_body = (F.col("http_status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0)
    df = payloads.withColumn("articles", F.when(usable_body, articles))
    reason = (
        F.when(F.col("http_status") != 200, "http_status")
        .when(F.col("body").isNull() | (F.length("body") == 0), "empty_body")
        .when(F.col("articles").isNotNull(), F.lit(None).cast("string"))
        .when(~F.coalesce(is_object, F.lit(False)), "not_json")
        .otherwise("no_articles")
    )
    return df.withColumn("reason", reason)


def quarantine(classified: DataFrame) -> DataFrame:
    """Every unusable response with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "payload_id", "provider", "fetched_on", "http_status", "reason"
    )


def article_rows(classified: DataFrame, keep_columns=()) -> DataFrame:
    """One row per article with a non-empty string title, keeping its 0-based array position."""
    exploded = classified.where(F.col("reason").isNull()).select(
        "payload_id", "provider", "fetched_on", *keep_columns, F.posexplode("articles").alias("position", "a")
    )
    return exploded.where(has_title(F.col("a.title"))).select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        F.col("provider").alias("source"),
        F.col("a.title").alias("title"),
        F.col("a.url").alias("url"),
        F.col("fetched_on").alias("date"),
        F.col("a.published").try_cast("timestamp").alias("published_at"),
        *keep_columns,
    )


def parse_provider(payloads: DataFrame, provider: str) -> DataFrame:
    """Flatten one provider's landed responses into one row per usable article."""
    if provider not in PROVIDER_BY_NAME:
        raise ValueError(f"unknown provider {provider!r}")
    own = payloads.where(F.col("provider") == provider)
    return article_rows(classify_payloads(own))


def provider_article_counts(payloads: DataFrame) -> DataFrame:
    """Per fetch day and provider: responses, rejected responses, articles returned and kept."""
    return article_counts(classify_payloads(payloads))


def article_counts(classified: DataFrame) -> DataFrame:
    kept_articles = F.size(F.filter("articles", lambda a: has_title(a["title"])))
    return classified.groupBy("fetched_on", "provider").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.size("articles"))), F.lit(0)).cast("long").alias("articles"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), kept_articles)), F.lit(0)).cast("long").alias("kept"),
    )


def headline_candidates(payloads: DataFrame) -> DataFrame:
    """Usable articles of every provider with the columns that decide which copy is kept first."""
    return candidates(classify_payloads(payloads))


def candidates(classified: DataFrame) -> DataFrame:
    rows = article_rows(classified, keep_columns=("fetched_at", "landed_at"))
    return rows.withColumn("provider_rank", provider_rank("source"))


def first_headlines(candidates: DataFrame, order_columns) -> DataFrame:
    """One row per exact (title, url), NULL url equal to NULL, keeping the smallest order key.

    ``min`` over a struct is a partial aggregate, so a headline repeated across many responses is
    collapsed map-side before the shuffle.
    """
    key = [F.col(c).alias(f"k{i}") for i, c in enumerate(order_columns)]
    winner = F.min(F.struct(*key, F.col("source").alias("source"), F.col("date").alias("date"))).alias("w")
    return candidates.groupBy("title", "url").agg(winner).select(
        F.col("w.source").alias("source"), "title", "url", F.col("w.date").alias("date")
    )


# Order that decides which copy of a headline survives batch ingestion.
INGEST_ORDER = ("date", "provider_rank", "fetched_at", "payload_id", "position")


def ingest_headlines(payloads: DataFrame) -> DataFrame:
    """Deduplicated headline table from landed responses of all providers."""
    return first_headlines(headline_candidates(payloads), INGEST_ORDER)
