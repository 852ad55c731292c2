"""Scoring texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counts are quantised in steps by a factor of 2 ** 0.5. The filter holds an n-gram once for each step that
its count has reached, so asking for one step after another until the first miss returns the count's size.

Every n-gram is kept, however rare, so the filter grows with the corpus. It is split by hash into blocks of
bounded size, and texts are dealt out to chunks of bounded size. A chunk asks each block once for the n-grams that
fall into it, and says how often its training texts hold them. The task of a block adds these counts up, builds the
block and answers from it; the answers return to the texts. So all of it moves by shuffles, each n-gram once for each
chunk that it occurs in, and no worker holds more than a block or a chunk.

A second, plain score beside the model's is the unigram probability with one added to every count. Its exact
counts come with the answers for words.

Tokens are words with A-Z lower-cased, and one end after each text. Null texts are empty and consist of
their end. Rows without a doc_id are scored but never learned from, repeated rows count each. Other
columns are ignored. Without training rows, every score follows from counts of 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, stored
from tickerflow.llm.textarrays import U64, as_long, blocks, mix, per_text, word_hashes

END = U64(0x5DEECE66D)
BITS_PER_ENTRY = 12
PROBES = 6
#: Size of a block of a filter that is built from a table of n-grams; a filter of one block may be smaller.
BLOCK_BITS = 2**24
STEP = 2**0.5
#: Weight of the pair's own frequency in a token's probability; the rest is the single word's.
PAIR_WEIGHT = 0.1
COUNT_TOKENS = 500_000
#: Text of a chunk, and the text whose n-grams fill a block; an n-gram takes about 50 bytes of a task's memory.
CHUNK_BYTES = 1 << 23
BLOCK_TEXT_BYTES = 1 << 24
#: Text that is cut into words at a time.
TEXT_BYTES = 1 << 18


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes, each text's end included, and the texts' n + 1 offsets."""
    words, at = word_hashes(column)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def in_parts(batch: pa.RecordBatch, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """A large batch in small ones, as the receiving side sets memory aside for the largest that it meets."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _counted(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    gram, n = np.unique(np.concatenate(parts), return_counts=True)
    return in_parts(pa.RecordBatch.from_arrays([pa.array(as_long(gram)), pa.array(n)], ["gram", "n"]))


def _count_words(batches):
    parts, size = [], 0
    for batch in blocks(batches, limit=TEXT_BYTES):
        words, _ = tokens(batch.column("text"))
        parts.append(words)
        size += len(words)
        if size >= COUNT_TOKENS:
            yield from _counted(parts)
            parts, size = [], 0
    if parts:
        yield from _counted(parts)


def places(grams: np.ndarray, step: int, probe: int, size: int) -> np.ndarray:
    """The bits that stand for n-grams and a step in a block of this many bits, a power of two."""
    base = mix(grams + U64(step))
    return ((base + U64(probe) * ((base >> U64(32)) | U64(1))) & U64(size - 1)).astype(np.int64)


def filter_block(grams: np.ndarray, top: np.ndarray, size: int | None = None) -> np.ndarray:
    """The packed bits of a block that holds n-grams up to the last step that each has reached."""
    size = size or max(8, 1 << math.ceil(math.log2(BITS_PER_ENTRY * int((top + 1).sum()) or 1)))
    bits = np.zeros(size, bool)
    for step in range(int(top.max(initial=-1)) + 1):
        grams, top = grams[top >= step], top[top >= step]
        for probe in range(PROBES):
            bits[places(grams, step, probe, size)] = True
    return np.packbits(bits, bitorder="little")


def steps_reached(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The number of steps that a block holds of each n-gram."""
    out, alive, step = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
    while len(alive):
        for probe in range(PROBES):
            place = places(grams[alive], step, probe, 8 * len(bits))
            alive = alive[(bits[place >> 3] >> (place & 7)) & 1 == 1]
        step += 1
        out[alive] = step
    return out


def block_edges(grams: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` blocks begins and ends among sorted n-grams."""
    return np.searchsorted((grams >> U64(32)) * U64(size) >> U64(32), np.arange(size + 1, dtype=U64))


@dataclass
class CountFilter:
    """A Bloom filter of (n-gram, step) entries, in blocks that each hold a range of hashes."""

    blocks: dict[int, np.ndarray]
    size: int

    def steps(self, *grams: np.ndarray) -> list[np.ndarray]:
        """The number of steps that each n-gram has reached for sure, for sorted arrays of them."""
        reached = [np.zeros(len(x), np.uint8) for x in grams]
        for own, out in zip(grams, reached, strict=True):
            at = block_edges(own, self.size)
            for i, bits in self.blocks.items():
                out[at[i] : at[i + 1]] = steps_reached(bits, own[at[i] : at[i + 1]])
        return reached


def build_filter(ngrams: DataFrame) -> CountFilter:
    """The filter of a table of n-grams and the last step that each has reached (gram, top), for use in one process,
    which has to hold the table."""
    table = ngrams.select("gram", "top").toArrow()
    grams, top = table.column("gram").to_numpy().view(U64), table.column("top").to_numpy()
    order = np.argsort(grams)
    grams, top = grams[order], top[order]
    bits = BITS_PER_ENTRY * int((top + 1).sum()) or 1
    size = math.ceil(bits / BLOCK_BITS)
    at, each = block_edges(grams, size), max(8, 1 << math.ceil(math.log2(bits / size)))
    return CountFilter({i: filter_block(grams[at[i] : at[i + 1]], top[at[i] : at[i + 1]], each) for i in range(size)}, size)


def counts_of_steps(steps: np.ndarray) -> np.ndarray:
    return np.where(steps > 0, STEP ** (steps - 1.0), 0.0)


@dataclass
class Model:
    """What the words of the training texts add up to."""

    tokens: int
    types: int
    #: Probability of a word for each count that the filter tells, and of a word that it lacks.
    unit: float
    unseen: float


def last_step(n: Column) -> Column:
    return F.floor(F.log(n) / math.log(STEP) + 1e-9)


def train(texts: DataFrame) -> Model:
    """The totals of a table (text)."""
    counts = texts.mapInArrow(_count_words, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("types"), F.sum(F.pow(F.lit(STEP), last_step(F.col("n")))).alias("told")).first()
    n_tokens, types = total.tokens or 0, total.types
    everything = n_tokens + types + 1
    return Model(n_tokens, types, (n_tokens + types) / (total.told or 1.0) / everything, 1 / everything)


def packed(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}" if n else "u1").astype(np.int64)


def _grams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words and its pairs of neighbouring words, token by token, and the texts' n + 1 offsets."""
    parts, ends, size = [], [np.zeros(1, np.int64)], 0
    for batch in blocks(texts.to_batches(), limit=TEXT_BYTES):
        words, at = tokens(batch.column("text"))
        parts.append(words)
        ends.append(size + at[1:])
        size += len(words)
    words = np.concatenate(parts)
    # The first token is taken to follow an end, as the last one is an end.
    return words, pair(np.roll(words, 1), words), np.concatenate(ends)


ASKED = "block int, chunk long, pairs boolean, grams binary, counts binary"
ANSWERS = "chunk long, block int, pairs boolean, steps binary, counts binary"


def _ask(size: int):
    """A chunk's distinct n-grams for each of ``size`` blocks, and how often its training texts hold them."""

    def run(texts: pa.Table) -> pa.Table:
        *both, at = _grams(texts)
        learned = np.repeat(texts.column("learned").to_numpy(), np.diff(at))
        chunk, rows = texts.column("chunk")[0].as_py(), []
        for pairs, all_grams in enumerate(both):
            grams, place = np.unique(all_grams, return_inverse=True)
            counts, edges = np.bincount(place[learned], minlength=len(grams)), block_edges(grams, size)
            rows += [(block, chunk, bool(pairs), grams[a:b].tobytes(), packed(counts[a:b]))
                     for block, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
        types = (pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary())
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                        ["block", "chunk", "pairs", "grams", "counts"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Builds a block from the counts of all chunks and looks up in it what those with texts to score ask for."""
    grams = [np.frombuffer(x.as_buffer(), U64) for x in asked.column("grams")]
    counts = np.concatenate([unpacked(x.as_buffer(), len(own)) for x, own in zip(asked.column("counts"), grams, strict=True)])
    ends = np.cumsum([len(own) for own in grams])
    known, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, counts, len(known)).astype(np.int64)
    seen = totals > 0
    top = np.floor(np.log(totals[seen]) / math.log(STEP) + 1e-9).astype(np.int64)
    steps = steps_reached(filter_block(known[seen], top), known).astype(np.uint8)
    rows = asked.select(["chunk", "block", "pairs"])
    own = [place[end - len(x) : end] for x, end in zip(grams, ends, strict=True)]
    scored = rows.column("chunk").to_numpy() >= 0
    return rows.append_column("steps", pa.array([steps[x].tobytes() if s else b"" for x, s in zip(own, scored, strict=True)], pa.binary())).append_column(
        "counts", pa.array([packed(totals[x]) if s and not p.as_py() else b"" for x, s, p in zip(own, scored, rows.column("pairs"), strict=True)], pa.binary())
    ).filter(pa.array(scored))


def _score(model: Model):
    """Scores a chunk's texts with the answers to what it asked."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    all_types, unit, unseen = math.log10(model.tokens + model.types + 1), model.unit, model.unseen

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return schema.empty_table()
        words, pairs, at = _grams(texts)
        answers = answers.sort_by("block")
        of_pairs = answers.column("pairs").to_numpy()
        steps = [np.frombuffer(x.as_buffer(), np.uint8) for x in answers.column("steps")]
        exact = [unpacked(x.as_buffer(), len(own)) for x, own, p in zip(answers.column("counts"), steps, of_pairs, strict=True) if not p]
        word, both = (np.unique(x, return_inverse=True)[1] for x in (words, pairs))
        counts = counts_of_steps(np.concatenate([x for x, p in zip(steps, of_pairs, strict=True) if not p]))[word]
        together = counts_of_steps(np.concatenate([x for x, p in zip(steps, of_pairs, strict=True) if p]))[both]
        exact, history = np.concatenate(exact)[word], np.roll(counts, 1)
        single = np.where(counts > 0, counts * unit, unseen)
        # The history may have occurred up to a step more often than the filter tells.
        after = np.minimum(together, history) / np.maximum(history * STEP, 1e-9)
        score = np.log10((1 - PAIR_WEIGHT) * single + PAIR_WEIGHT * after)
        known, base, score = (per_text(np.add, x, at) for x in ((exact > 0).astype(np.int64), np.log10(exact + 1.0) - all_types, score))
        return pa.table([texts.column("doc_id"), np.diff(at), known, base, score], schema=schema)

    return run


def _scores(texts: DataFrame, model: Model, size: int) -> DataFrame:
    """Scores a table (doc_id, text, learned, chunk); chunks below 0 only teach the model."""
    blocks_of_filter = math.ceil(size / BLOCK_TEXT_BYTES) or 1
    answers = texts.groupBy("chunk").applyInArrow(_ask(blocks_of_filter), ASKED).groupBy("block").applyInArrow(_answer, ANSWERS)
    scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return stored(scored).select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_size(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def chunk_of(size: int) -> Column:
    """The chunk of a document. It follows from the row alone, so that a row read again belongs to the same one."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / CHUNK_BYTES) or 1))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores documents (doc_id, text) with a model of other texts (text): (doc_id, n_tokens, n_known,
    train_tokens, base_score, score), scores being log10 probabilities of whole texts."""
    size, taught = text_size(docs), text_size(training)
    own = docs.select("doc_id", "text", F.lit(False).alias("learned"), chunk_of(size).alias("chunk"))
    chunk = -1 - F.pmod(F.monotonically_increasing_id(), F.lit(math.ceil(taught / CHUNK_BYTES) or 1))
    others = training.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("learned"), chunk.alias("chunk"))
    return _scores(own.union(others), train(training), size + taught)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents; those held out by a checksum of their doc_id teach the model nothing."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    size = text_size(docs)
    texts = docs.select("doc_id", "text", F.coalesce(~held_out, F.lit(False)).alias("learned"), chunk_of(size).alias("chunk"))
    scores = _scores(texts, train(docs.where(~held_out).select("text")), size)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores.columns[1:])
