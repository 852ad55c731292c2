"""Packing documents into training sequences of at most a fixed number of tokens, best fit decreasing.

Documents are taken by falling length, and each goes into the open sequence that it fills up best, or opens
a new one. A segment tree over the room left in the open sequences finds that one in logarithmic time.

Documents of one length are interchangeable, and so are sequences with the same room. The packing is
therefore worked out from the number of documents of each length alone, for whole runs of documents and
sequences at a time. Neither that table nor the steps that come out of it grow with the corpus; they are
bounded by the length of a sequence. Workers then find their documents' places in the steps.

A document longer than a sequence is cut into full sequences and a rest. Every document ends with an end
token, so null and empty texts have one token. Names of control tokens in a text are ordinary text. Repeated rows are packed each. Rows keep their other
columns, so one named like a column of the result must be renamed before. An empty table gives none.
"""

from __future__ import annotations

import math
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerflow.llm.tables import read, stored
from tickerflow.llm.textarrays import FOLDED_VALUES, IS_SPACE, Hasher, blocks, text_bytes

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Documents of one length are numbered in slices of about this many.
SLICE_ROWS = 100_000


#: White space parts words, and so does the border between ASCII letters or digits and ASCII signs; the
#: apostrophe and other characters stick to both sides.
KINDS = np.array([0 if IS_SPACE[b] else 4 if b > 127 or b == 39 else 1 if chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 offsets of the texts in the list of words."""
    kind = KINDS[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (kind[1:] == 0) | (kind[:-1] == 0) | (kind[1:] + kind[:-1] == 3)
    cut[offsets] = True
    inside = kind > 0
    starts = np.flatnonzero(inside & cut[:-1])
    return starts, np.flatnonzero(inside & cut[1:]) + 1, np.searchsorted(starts, offsets)


class WordTokens:
    """Token ids of texts, with the tokens of words seen before looked up instead of computed.

    The tokenizer must lower-case, drop white space, and never join what ``words`` parts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.at = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def learn(self, hashes: list[int], texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        first, have = len(self.known), self.at[len(self.known)]
        ends = have + np.cumsum([len(x) for x in found])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while len(self.at) <= first + len(texts):
            self.at = np.concatenate((self.at, np.zeros_like(self.at)))
        self.ids[have : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, ends[-1] - have)
        self.at[first + 1 : first + 1 + len(texts)] = ends
        self.known.update(zip(hashes, range(first, first + len(texts)), strict=True))

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, an end token after each text, and the texts' n + 1 offsets among them."""
        data, offsets = text_bytes(column)
        starts, ends, at = words(data, offsets)
        own, first, back = np.unique(Hasher(data, FOLDED_VALUES)(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        hashes = own.tolist()
        place = np.array([self.known.get(x, -1) for x in hashes], np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            place[new] = len(self.known) + np.arange(len(new))
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self.learn([hashes[i] for i in new], [data[a:b].tobytes().decode() for a, b in spans])
        word = place[back]
        size = self.at[word + 1] - self.at[word]
        before = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(self.at[word] - before[:-1], size) + np.arange(before[-1])]
        text_ends = before[at]
        return np.insert(ids, text_ends[1:], END_TOKEN), text_ends + np.arange(len(at))


_tokenizers: dict[str, WordTokens] = {}


def _cut(file: str, limit: int):
    def run(batches):
        if file not in _tokenizers:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
            _tokenizers[file] = WordTokens(Tokenizer.from_file(SparkFiles.get(file)))
        for batch in blocks(batches):
            ids, at = _tokenizers[file](batch.column("text"))
            length = np.diff(at)
            pieces = -(-length // limit)
            doc = np.repeat(np.arange(len(length)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * limit
            size = np.minimum(limit, length[doc] - start)
            cuts = pa.py_buffer(4 * np.append(at[doc] + start, at[-1]).astype(np.int64))
            tokens = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, cuts, pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), tokens.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents (doc_id, text) as token ids, cut after every ``limit`` tokens: (doc_id, piece, start,
    length, ids), ids being unsigned 32-bit numbers, least byte first."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _cut(os.path.basename(tokenizer_file), limit), "doc_id long, piece int, start long, length long, ids binary")


class Room:
    """Runs of open sequences by the room left in them, with a segment tree over the sizes of room."""

    def __init__(self, limit: int):
        self.leaves = 1 << limit.bit_length()
        self.some = [False] * (2 * self.leaves)  # whether any sequence below a node of the tree is open
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, some: bool) -> None:
        node = room + self.leaves
        self.some[node] = some
        while node > 1:
            node //= 2
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Removes a run of the sequences with the least room that is enough: (room, first, count)."""
        node = length + self.leaves
        while not self.some[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.some[2 * node])
        room = node - self.leaves
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return room, first, count


def packing_steps(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit decreasing for so many documents of each length: rows (length, rank, each, sequence, offset).

    From that rank among the documents of its length on, ``each`` documents go into every sequence from
    ``sequence`` on, the first of them at ``offset``.
    """
    steps, room, opened = [], Room(limit), 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = room.take_tightest(length)
            if found is None:
                found = limit, opened, -(-left // (limit // length))
                opened += found[2]
            free, first, count = found
            # A sequence that took one of these documents is the tightest for the next, while it has room.
            each = free // length
            full = min(count, left // each)
            for sequences, documents in ((full, each), (int(full < count), min(each, left - full * each))):
                if sequences and documents:
                    steps.append((length, rank, documents, first, limit - free))
                    room.add(free - documents * length, first, sequences)
                    rank, left, first, count = rank + sequences * documents, left - sequences * documents, first + sequences, count - sequences
            room.add(free, first, count)
    return steps


def _place(shared):
    def run(batches):
        length, rank, each, sequence, offset = shared.value
        keys = (length << 40) + rank
        for batch in batches:
            size, own = (batch.column(c).to_numpy() for c in ("length", "rank"))
            step = np.searchsorted(keys, (size << 40) + own, "right") - 1
            place = own - rank[step]
            yield pa.RecordBatch.from_arrays(
                [*(c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "rank"),
                 pa.array(sequence[step] + place // each[step]), pa.array(offset[step] + place % each[step] * size)],
                [*(name for name in batch.schema.names if name != "rank"), "sequence_id", "offset"])

    return run


def pack_best_fit(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds to stored rows with a length of 1 to ``limit`` their (sequence_id, offset); sequences have no gaps."""
    spark = pieces.sparkSession
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    steps = np.array(sorted(packing_steps(counts, limit)), np.int64).reshape(-1, 5).T
    slices = math.ceil(max(counts.values(), default=1) / SLICE_ROWS)
    order = F.xxhash64(*pieces.columns)
    numbered = pieces.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_starts = numbered.groupBy("length", "slice").agg(F.count("*").alias("n")).select(
        "length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "slice").orderBy("order")) - 1
    ranked = numbered.withColumn("inside", inside).join(slice_starts, ["length", "slice"]).select(
        *pieces.columns, (F.col("first") + F.col("inside")).cast("long").alias("rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(_place(spark.sparkContext.broadcast(steps)), f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: (sequence_id, length, ids), with their documents' ids in a row."""
    packed = pack_best_fit(stored(token_pieces(docs, tokenizer_file, limit)), limit)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part.ids)).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read(spark, tables_dir, "documents"), path)
    return pack_best_fit(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
