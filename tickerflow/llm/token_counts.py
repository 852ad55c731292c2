"""Token counts under a unigram tokenizer: how many pieces the likeliest segmentation of each text has.

A text is split into pre-tokens, and of the ways to cut one into vocabulary pieces, the one with the
highest sum of piece scores counts. The best score of a prefix does not depend on what follows, so a
batch's distinct pre-tokens go into a trie: the forward score of each node is computed once for all
pre-tokens that begin with it, and the node where one ends tells its count.

Scores come from the vocabulary's order of frequency. Every single byte is a piece, so any text has a
count. Ties go to fewer pieces. Null and empty texts have none. Other columns are ignored, repeated rows
are counted each.
"""

from __future__ import annotations

import base64
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read
from tickerflow.llm.textarrays import blocks

PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pre-tokens whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """A vocabulary of byte pieces with their ranks, from lines of a base64 piece and its rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def piece_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities that fall with the rank as word frequencies do."""
    total = sum(1 / (rank + 1) for rank in ranks.values())
    return {piece: -float(np.log((rank + 1) * total)) for piece, rank in ranks.items()}


def trie_counts(words: list[bytes], scores: dict[bytes, float], longest: int) -> list[int]:
    """The number of pieces in each word's best segmentation.

    In sorted order, a word shares with its predecessor the path from the trie's root down to where
    the two part; the scores along that path are kept, and only the new nodes below it are computed.
    """
    counts: dict[bytes, int] = {}
    best, number, before = [0.0], [0], b""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1 :], number[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, pieces = -np.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or (score == top and number[start] + 1 < pieces):
                        top, pieces = score, number[start] + 1
            best.append(top)
            number.append(pieces)
        counts[word] = number[-1]
        before = word
    return [counts[word] for word in words]


def _count(vocabulary):
    def run(batches):
        # The value lives as long as the worker process, and so do the counts that its tasks add.
        scores, known = vocabulary.value
        longest = max(map(len, scores))
        for batch in blocks(batches):
            texts = [Counter(PRE_TOKEN.findall(text or "")) for text in batch.column("text").to_pylist()]
            new = list({word for text in texts for word in text if word not in known})
            known.update(zip(new, trie_counts([word.encode() for word in new], scores, longest), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([sum(text.values()) for text in texts], pa.int64()),
                 pa.array([sum(n * known[word] for word, n in text.items()) for text in texts], pa.int64())],
                ["doc_id", "n_pre_tokens", "n_tokens"])
            if len(known) > REMEMBERED:
                known.clear()

    return run


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row (doc_id, n_pre_tokens, n_tokens) for each document (doc_id, text)."""
    scores = docs.sparkSession.sparkContext.broadcast((piece_scores(ranks), {}))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _count(scores), "doc_id long, n_pre_tokens long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary file defaults to the multilingual one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path) as lines:
        return count_tokens(read(spark, tables_dir, "documents"), read_ranks(lines.readlines()))
