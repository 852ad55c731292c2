"""Language identification as a mixture: which languages a text holds, and in what proportions.

Each word's likelihood in a language is the product of its letter trigrams' probabilities there.
Expectation-maximisation then estimates the proportions of the languages that best explain all words of
the text. Starting from the strongest language, further ones join in the order of their proportions as
long as the likelihood outgrows the Bayesian penalty for one more proportion.

Trigrams are byte triples with word ends marked, all letters lower-cased, folded into a table of 2**16
cells per language; the table is all that workers need. Characters without meaning for a language
(digits, signs, white space) only part words. Texts that are null or have no letter are ``und`` with
score 0, and so are all texts if no language was learned. Languages that explain a text equally well
rank by their share of the training text, then by name. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read
from tickerflow.llm.textarrays import blocks, per_text, text_bytes, word_spans

CELLS = 1 << 16
ROUNDS = 12
UNKNOWN = "und"
#: Bytes that part words: ASCII other than letters.
LETTERS_ONLY = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def word_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table cells of all trigrams, the words' offsets among them, and the texts' offsets among the words."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    data = LETTERS_ONLY[data]
    starts, ends, at = word_spans(data, offsets)
    # A word of n bytes, with its ends marked, has n trigrams: one around each byte.
    around = np.concatenate(([32], data, [32])).astype(np.uint32)
    cells = (around[:-2] * np.uint32(0x9E3779B1) ^ around[1:-1] * np.uint32(0x85EBCA77) ^ around[2:] * np.uint32(0xC2B2AE3D)) if len(data) else around[:0]
    cells = (cells * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    length = ends - starts
    first = np.concatenate(([0], np.cumsum(length)))
    inside = np.repeat(starts - first[:-1], length) + np.arange(first[-1])
    return cells[inside].astype(np.int64), first, at


def _count_trigrams(batches):
    counts: dict[str, np.ndarray] = {}
    for batch in blocks(batches):
        langs = batch.column("lang").dictionary_encode()
        cells, words, at = word_trigrams(batch.column("text"))
        lang = np.repeat(langs.indices.to_numpy(), np.diff(words[at]))
        for i, name in enumerate(langs.dictionary.to_pylist()):
            counts[name] = counts.get(name, 0) + np.bincount(cells[lang == i], minlength=CELLS)
    for name, row in counts.items():
        some = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(row[some])], ["lang", "cell", "n"])


def learn(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of labelled texts (text, lang) and a row of trigram log-probabilities for each."""
    rows = (
        texts.where("text is not null and lang is not null").mapInArrow(_count_trigrams, "lang string, cell long, n long")
        .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    )
    names = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(names), CELLS))
    counts[np.searchsorted(np.array(names, object), rows.column("lang").to_numpy(zero_copy_only=False)), rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    order = np.argsort(-counts.sum(1), kind="stable")
    counts = counts[order] + 0.1
    return [names[i] for i in order], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def fit_proportions(likelihood: np.ndarray, at: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once: their proportions of each language, and log-likelihoods.

    ``likelihood`` has a row for each language and a column for each word, ``at`` the texts' offsets among the words.
    """
    size = np.diff(at)
    share = np.full((len(likelihood), len(size)), 1 / len(likelihood))
    for _ in range(rounds):
        joint = likelihood * np.repeat(share, size, axis=1)
        joint /= joint.sum(0)
        share = np.stack([per_text(np.add, row, at) for row in joint]) / np.maximum(1, size)
    total = (likelihood * np.repeat(share, size, axis=1)).sum(0)
    return share, per_text(np.add, np.log(total), at)


def mixtures(likelihood: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each text's proportions over the set of languages with the best penalised likelihood."""
    size, everyone = np.diff(at), np.arange(len(at) - 1)
    order = np.argsort(-fit_proportions(likelihood, at, rounds=2)[0], axis=0, kind="stable")
    best = np.zeros((len(likelihood), len(size)))
    best[order[0], everyone] = 1
    value = per_text(np.add, np.log(likelihood[np.repeat(order[0], size), np.arange(at[-1])]), at)
    texts = everyone
    for langs in range(2, len(likelihood) + 1):
        # Only texts that gained by the last language are tried with another.
        words = np.flatnonzero(np.repeat(np.isin(everyone, texts), size))
        chosen = np.repeat(order[:langs, texts], size[texts], axis=1)
        share, fit = fit_proportions(likelihood[chosen, words], np.concatenate(([0], np.cumsum(size[texts]))))
        fit -= (langs - 1) * np.log(np.maximum(2, size[texts])) / 2
        better = fit > value[texts]
        texts, share = texts[better], share[:, better]
        if not len(texts):
            break
        value[texts] = fit[better]
        best[:, texts] = 0
        best[order[:langs, texts], texts] = share
    return best.T


def _identify(model):
    def run(batches):
        names, logs = model.value
        for batch in blocks(batches):
            column = batch.column("text")
            cells, words, at = word_trigrams(column)
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            fit = np.zeros(len(column))
            if len(names):
                scores = np.stack([per_text(np.add, row[cells], words) for row in logs]).astype(np.float64)
                # A word tells at most so much against a language; the bound keeps likelihoods above zero.
                likelihood = np.exp(np.maximum(scores - scores.max(0), -200))
                share = mixtures(likelihood, at)
                explained = np.log((likelihood * np.repeat(share.T, np.diff(at), axis=1)).sum(0)) + scores.max(0)
                fit = per_text(np.add, explained + np.diff(words) * np.log(CELLS), at)
                top = share.argmax(1)
                score = np.where(lettered, np.clip(share[np.arange(len(top)), top], 0, 1), 0.0)
            else:
                lettered, share, top, score = lettered & False, np.zeros((len(column), 0)), np.zeros(len(column), int), np.zeros(len(column))
            pick = [names[i] if known else UNKNOWN for i, known in zip(top, lettered, strict=True)]
            parts = [{names[i]: float(row[i]) for i in np.flatnonzero(row > 0.005)} if known else {} for row, known in zip(share, lettered, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(pick, pa.string()), pa.array(score), pa.array(fit),
                 pa.array([list(p.items()) for p in parts], pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "fit", "proportions"])

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row (doc_id, lang_pred, score, fit, proportions) for each document (doc_id, text): its main
    language, that language's proportion, and the proportions of all languages found in it.

    fit is how much better these languages explain the text than chance does, as a difference of
    log-likelihoods; far below zero, the text is in none of the languages learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _identify(model), "doc_id long, lang_pred string, score double, fit double, proportions map<string,double>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages of all documents; those held out by a checksum of their doc_id teach nothing."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, docs.where(~held_out).select(F.col("text").cast("string"), F.col("lang").cast("string")))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *found.columns[1:])
