"""Near-duplicate documents: circulant MinHash finds candidates, exact Jaccard similarity confirms them.

A document is the set of its distinct five-word shingles. Two permutations give every signature
coordinate: the first scatters the shingles over a circle of 2**32 places, the second ranks the
places, and coordinate k looks at the circle turned by k. Documents that agree on all coordinates of
a band meet in a bucket, where their full sets are compared.

Identical sets are merged before anything is compared, so copies cost nothing. A bucket's members
are compared inside tasks that return only the links that join groups, never all pairs; a large
bucket is cut into blocks and every two blocks meet in a task of their own.

Null and empty texts have an empty set and are linked with nothing. Texts of fewer than five words
have their whole word sequence as single member. Other columns are ignored. Rows that repeat a
doc_id are all returned; each is grouped by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, stored
from tickerflow.llm.textarrays import U64, as_long, blocks, mix, per_text, word_hashes
from tickerflow.operators.components import connected_components

SHINGLE_WORDS = 5
#: A pair at similarity 0.8 misses all 20 bands of 4 coordinates once in 37,000 times.
BANDS = 20
BAND_ROWS = 4
#: Shingles in one block of a bucket; two blocks are compared at a time.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and the texts' n + 1 offsets in them."""
    hashes, at = word_hashes(column)
    rolled = np.zeros(max(0, len(hashes) - words + 1), U64)
    for j in range(words):
        rolled = mix(rolled + hashes[j : j + len(rolled)])
    sets = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - start >= words:
            sets.append(np.unique(rolled[start : end - words + 1]))
        elif end > start:
            whole = np.full(1, end - start, U64)
            for j in range(start, end):
                whole = mix(whole + hashes[j])
            sets.append(whole)
        else:
            sets.append(rolled[:0])
    return np.concatenate([rolled[:0], *sets]), np.cumsum([0, *map(len, sets)])


def _rank(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijective scrambling of 32-bit places, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash: a row of 32-bit coordinates for each text."""
    places = (mix(shingles + U64(1)) >> U64(32)).astype(np.uint32)
    out = np.zeros((len(offsets) - 1, coordinates), np.uint32)
    for k in range(coordinates):
        out[:, k] = per_text(np.minimum, _rank(places + np.uint32(k)), offsets)
    return out


def _fingerprints(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            shingles, offsets = shingle_sets(batch.column("text"))
            coordinates = signatures(shingles, offsets, bands * rows).astype(U64)
            keys = np.zeros((len(offsets) - 1, bands), U64)
            for b in range(bands):
                keys[:, b] = b
                for k in range(b * rows, (b + 1) * rows):
                    keys[:, b] = mix(keys[:, b] + coordinates[:, k])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array(as_long(per_text(np.add, mix(shingles), offsets))),
                    pa.array(as_long(per_text(np.bitwise_xor, mix(~shingles), offsets))),
                    pa.FixedSizeListArray.from_arrays(pa.array(as_long(keys.ravel())), bands).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_sum", "set_xor", "bands"],
            )

    return run


def _doc_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        shingles, offsets = shingle_sets(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(as_long(shingles)))
        yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("tasks"), lists], ["rep", "tasks", "shingles"])


def join_groups(ids: np.ndarray, shingles: np.ndarray, offsets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of at least this similarity that join the sets into groups, one fewer than a group has sets.

    Starting from one set, each set reached is compared with all that no group has reached yet, so
    a dense group costs little more than one look at each member.
    """
    _, places = np.unique(shingles, return_inverse=True)
    here = np.zeros(len(places) + 1, bool)
    sizes = np.diff(offsets)
    left = np.arange(len(ids))
    links, queue = [], []
    flat, at = places, offsets
    while len(left):
        if not queue:
            queue.append(left[0])
            keep = np.arange(len(left)) > 0
        else:
            keep = None
        one = queue.pop()
        own = places[offsets[one] : offsets[one + 1]]
        here[own] = True
        common = per_text(np.add, here[flat].astype(np.int64), at)
        here[own] = False
        near = 100 * common >= percent * (sizes[left] + sizes[one] - common)
        if keep is not None:
            near &= keep
        new = left[near]
        links += [(int(ids[one]), int(ids[x])) for x in new]
        queue += new.tolist()
        if len(new) or keep is not None:
            stay = ~near if keep is None else ~near & keep
            flat, left = flat[np.repeat(stay, np.diff(at))], left[stay]
            at = np.concatenate(([0], np.cumsum(sizes[left])))
    return links


def _bucket_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        links = join_groups(
            table.column("rep").to_numpy(), lists.flatten().to_numpy().view(U64),
            np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))), percent,
        )
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) per document.

    Documents are linked if their sets' similarity is at least ``percent`` / 100; component_id is the
    smallest doc_id reachable by links, and the document that bears it is kept. Rows without a doc_id
    are returned with themselves only: component_id null and kept true.
    """
    prints = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _fingerprints(bands, band_rows),
            "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>",
        )
    )
    same = ["n_shingles", "set_sum", "set_xor"]
    sets = stored(
        prints.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
        .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"))
    )
    places = sets.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    # Bands often gather the same documents: of equal buckets, one is compared.
    buckets = (
        places.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.expr("bit_xor(xxhash64(rep))").alias("who"))
        .where("n > 1").groupBy("n", "size", "who").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("rep", F.lit(1)), "parts").cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part")))
    meetings = F.transform(others, lambda x: F.struct("bucket", F.least(x, "part").alias("i"), F.greatest(x, "part").alias("j")))
    members = (
        places.join(buckets, "bucket").withColumn("part", part)
        .groupBy("rep").agg(F.flatten(F.collect_list(meetings)).alias("tasks"))
    )
    links = (
        docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string")).join(members, "rep")
        .mapInArrow(_doc_sets, "rep long, tasks array<struct<bucket:long,i:int,j:int>>, shingles array<long>")
        .select("rep", "shingles", F.explode("tasks").alias("task")).select("task.*", "rep", "shingles")
        .groupBy("bucket", "i", "j").applyInArrow(_bucket_links(percent), "a long, b long")
    )
    groups = connected_components(links)
    found = sets.join(groups, sets.rep == groups.node, "left").select(*same, F.coalesce("component", "rep").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return prints.join(found, same, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read(spark, tables_dir, "documents"), percent=85)
