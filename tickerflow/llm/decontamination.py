"""Benchmark decontamination: passages of training texts that copy or rework a test item.

Every item's word trigrams are looked up in the whole corpus. Those that occur become its seeds unless they
are more than ten times as frequent as the item's median, so each item has seeds however common its words
are. Where a text holds a seed and enough of the item's other words around it, the item is aligned with the surrounding passage by
Smith-Waterman over words, which scores copies with words changed, added or left out. The score is relative
to that of the item with itself. Short items share phrases like "what is the" with many texts, so the shorter
an item is, the larger the part of it that has to match, up to all of it.

Words are runs of letters and digits with A-Z lower-cased. Items of fewer than three words, null ones
included, cannot be found, and null or empty texts hold nothing. The test items go to the workers in
blocks of bounded size, each matched against all texts. Other columns are ignored; repeated rows give
repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read
from tickerflow.llm.textarrays import FOLDED_VALUES, U64, WITHOUT_SIGNS, Hasher, as_long, blocks, mix, owners, text_bytes, word_spans

SEED_WORDS = 3
#: A trigram this many times as frequent as the item's median is no seed.
COMMONER = 10
MIN_SCORE = 0.45
#: A passage matches at least this many words of an item, or the whole item if it is shorter.
MIN_WORDS = 6
MISMATCH = GAP = 0.25
#: Words of test items that are sent to the workers at a time.
BLOCK_WORDS = 1_000_000
FILTER_BITS = 22


class Items:
    """A block of test items and the places of their trigrams."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids = ids
        self.words, self.at, _, _ = plain_words(pa.array(texts, pa.string()))
        grams, inside = trigrams(self.words, self.at)
        place = np.flatnonzero(inside)
        order = np.argsort(grams[place], kind="stable")
        self.grams, self.places = grams[place][order], place[order]
        self.owner = owners(self.at)[self.places]

    def keep(self, chosen: np.ndarray) -> None:
        self.grams, self.places, self.owner = self.grams[chosen], self.places[chosen], self.owner[chosen]

    def index(self) -> None:
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[(self.grams >> U64(64 - FILTER_BITS)).astype(np.int64)] = True

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Positions of the given trigrams that belong to the items."""
        maybe = np.flatnonzero(self.filter[(grams >> U64(64 - FILTER_BITS)).astype(np.int64)])
        return maybe[np.isin(grams[maybe], self.grams)]


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the texts' offsets among the words, and the words' first and last bytes in their text."""
    data, offsets = text_bytes(column)
    data = WITHOUT_SIGNS[data]
    starts, ends, at = word_spans(data, offsets)
    base = np.repeat(offsets[:-1], np.diff(at))
    return Hasher(data, FOLDED_VALUES)(starts, ends), at, starts - base, ends - base


def trigrams(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the trigram at each word, and whether it lies in one text."""
    grams = np.zeros(len(words), U64)
    n = len(words) - SEED_WORDS + 1
    for j in range(SEED_WORDS if n > 0 else 0):
        grams[:n] = mix(grams[:n] + words[j : j + n])
    return grams, np.arange(len(words)) + SEED_WORDS <= np.repeat(at[1:], np.diff(at))


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score, matches counting 1, and the number of passage words up to its end."""
    slope = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1.0, -MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def _count(shared):
    def run(batches):
        items = shared.value
        own = np.unique(items.grams)
        counts = np.zeros(len(own), np.int64)
        for batch in blocks(batches):
            grams, inside = trigrams(*plain_words(batch.column("text"))[:2])
            counts += np.bincount(np.searchsorted(own, grams[inside][items.find(grams[inside])]), minlength=len(own))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(as_long(own[some])), pa.array(counts[some])], ["gram", "n"])

    return run


def passages(items: Items, words: np.ndarray, at: np.ndarray, min_score: float) -> Iterator[tuple[int, int, float, int, int]]:
    """Text index, item index, score and word range of every passage that aligns with an item."""
    grams, inside = trigrams(words, at)
    hits = items.find(grams)
    hits = hits[inside[hits]]
    if not len(hits):
        return
    low, high = (np.searchsorted(items.grams, grams[hits], side) for side in ("left", "right"))
    hit = np.repeat(hits, high - low)
    seed = np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange(len(hit))
    item, text = items.owner[seed], np.searchsorted(at, hit, "right") - 1
    begin = hit - (items.places[seed] - items.at[item])  # where the whole item would begin
    order = np.lexsort((begin, item, text))
    item, text, begin = item[order], text[order], begin[order]
    length = np.diff(items.at)[item]
    new = np.concatenate(([True], (np.diff(item) != 0) | (np.diff(text) != 0) | (np.diff(begin) > length[1:] // 2)))
    first = np.flatnonzero(new)
    for a, b in zip(first, np.append(first[1:], len(begin)) - 1, strict=True):
        i, t, spare = item[a], text[a], length[a] // 2
        own = items.words[items.at[i] : items.at[i + 1]]
        start, end = max(at[t], begin[a] - spare), min(at[t + 1], begin[b] + length[a] + spare)
        needed = max(min_score * len(own), min(MIN_WORDS, len(own)))
        # No alignment scores higher than the number of the item's words that are there at all.
        if np.isin(own, words[start:end]).sum() < needed:
            continue
        score, stop = best_alignment(own, words[start:end])
        if score >= needed:
            _, back = best_alignment(own[::-1], words[start : start + stop][::-1])
            yield int(t), int(i), score / len(own), int(start + stop - back), int(start + stop)


def _align(shared, min_score: float):
    def run(batches):
        items = shared.value
        for batch in blocks(batches):
            words, at, starts, ends = plain_words(batch.column("text"))
            found = [
                (t, items.ids[i], score, int(starts[a]), int(ends[b - 1])) for t, i, score, a, b in passages(items, words, at, min_score)
            ]
            t, item, score, start, end = zip(*found, strict=True) if found else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(t, pa.int64())), pa.array(item, pa.int64()), pa.array(score, pa.float64()),
                 pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                ["doc_id", "item_id", "score", "start_byte", "end_byte"])

    return run


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += row.text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
    yield Items(ids, texts)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Passages of documents (doc_id, text) that copy items (item_id, text) of a benchmark:
    (doc_id, item_id, score, start_byte, end_byte)."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    result = None
    for items in item_blocks(benchmark):
        items.index()
        counts = texts.mapInArrow(_count(spark.sparkContext.broadcast(items)), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        grams, n = counts.column("gram").to_numpy().view(U64), counts.column("n").to_numpy()
        order = np.argsort(grams)
        common = np.zeros(len(items.grams), np.int64)
        if len(grams):
            at = np.minimum(np.searchsorted(grams[order], items.grams), len(grams) - 1)
            common = np.where(grams[order][at] == items.grams, n[order][at], 0)
        items.keep(common > 0)
        common = common[common > 0]
        by_item = np.lexsort((common, items.owner))
        first, size = np.unique(items.owner[by_item], return_index=True, return_counts=True)[1:]
        median = np.zeros(len(items.ids))
        median[items.owner[by_item[first]]] = common[by_item[first + size // 2]]
        items.keep(common <= COMMONER * median[items.owner])
        items.index()
        found = texts.mapInArrow(
            _align(spark.sparkContext.broadcast(items), min_score), "doc_id long, item_id long, score double, start_byte long, end_byte long")
        result = found if result is None else result.union(found)
    return result


def leaked_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of the documents that copy or rework a benchmark item."""
    return benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
