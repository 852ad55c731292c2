"""Removing repeated passages: every byte in a window of 400 bytes that also starts anywhere else.

A suffix array finds repeats by ordering all suffixes. Only their first 400 bytes matter here, so the
order can stop there, and equal groups are then exactly the repeated windows. The suffixes are sorted
like numbers in a radix sort, by one digit of their text after another, most significant first, and
after each pass those without company drop out:

1. The first digit is the least of the window's 200-byte substrings in a fixed random order.
   Neighbouring windows mostly share it, so one row stands for a run of about a hundred suffixes.
2. The second digit is the text that the run's windows cover. Runs with equal texts are settled, and
   one of them stands for all from here on.
3. Runs are cut into pieces of 16 windows, at the same places in equal texts. The text that all windows
   of a piece share comes first, then the text that they cover, with the same outcome.
4. What is left are the few windows about the ends of repeats; their whole 400 bytes are the last digit.

Texts are UTF-8 bytes, judged as given; matches never cross texts. Null texts are empty. Repeated rows
are separate texts, so each is the other's repeat. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.tables import read, stored
from tickerflow.llm.textarrays import U64, Hasher, as_long, blocks, text_bytes

WINDOW = 400
GRAM = 200
STEP = 16
#: Windows are read in stretches of this many, so that a place in one fits into 21 bits.
STRETCH = 1 << 20


def least_places(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys, from running minima of blocks in both directions."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, U64)
    padded[: len(keys)] = keys
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, gram: int = GRAM):
    """Runs of windows with the same least substring: text index, start, length, place of the substring
    in the run, and the hashes of the substring and of the whole run."""
    found = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0, U64)] * 2]
    for start in range(0, max(0, len(data) - window + 1), STRETCH):
        part = data[start : start + STRETCH + window - 1]
        hasher = Hasher(part)
        grams = hasher.every(gram)
        low = U64((1 << 21) - 1)
        places = (least_places((grams & ~low) | np.arange(len(grams), dtype=U64), window - gram + 1) & low).astype(np.int64)
        at = np.arange(len(places))
        text = np.searchsorted(offsets, at + start, "right") - 1
        inside = at + start + window <= offsets[text + 1]
        at, places, text = at[inside], places[inside], text[inside]
        if not len(at):
            continue
        first = np.flatnonzero(np.concatenate(([True], (np.diff(places) != 0) | (np.diff(text) != 0))))
        length = np.diff(np.append(first, len(at)))
        begin, place = at[first], places[first]
        found.append([text[first], begin + start - offsets[text[first]], length, place - begin, grams[place],
                      hasher(begin, begin + length - 1 + window)])
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _runs(batches):
    for batch in blocks(batches):
        text, start, length, place, gram, whole = window_runs(*text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (start, length, place)),
             pa.array(as_long(gram)), pa.array(as_long(whole))],
            ["row", "start", "length", "place", "gram", "whole"])


def _cut_out(batches):
    """The bytes that the asked-for runs cover."""
    for batch in blocks(batches):
        data, offsets = text_bytes(batch.column("text"))
        for base, asked in zip(offsets[:-1].tolist(), batch.column("asked").to_pylist(), strict=True):
            rows = [x | {"bytes": data[base + x["start"] : base + x["start"] + x["length"] - 1 + WINDOW].tobytes()} for x in asked]
            yield pa.RecordBatch.from_pylist(rows, RUN_BYTES)


RUN_BYTES = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("place", pa.int32()), ("n", pa.int64()), ("bytes", pa.binary())])


def _small(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 2_000):
            yield batch.slice(start, 2_000)


def _pieces(batches):
    """Cuts each run before every 16th window, counted from the place of its least substring."""
    for batch in _small(batches):
        data, offsets = text_bytes(batch.column("bytes"))
        hasher = Hasher(data)
        length, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "place"))
        before = -place % STEP  # windows that the first piece lacks
        count = -(-(length + before) // STEP)
        run = np.repeat(np.arange(len(length)), count)
        cut = (np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)) * STEP - before[run]
        first, last = np.maximum(cut, 0), np.minimum(cut + STEP, length[run]) - 1
        base, take = offsets[:-1][run], pa.array(run)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(take), batch.column("start").take(take), pa.array(first.astype(np.int32)),
             pa.array((last - first + 1).astype(np.int32)), batch.column("n").take(take),
             # All 16 windows share this text, and so do those of a piece that lacks some.
             pa.array(as_long(hasher(base + cut + STEP - 1, base + cut + WINDOW))),
             pa.array(as_long(hasher(base + first, base + last + WINDOW)))],
            ["row", "run", "first", "length", "n", "shared", "whole"])


def _windows(batches):
    """Hashes of all windows of the asked-for pieces."""
    for batch in _small(batches):
        data, offsets = text_bytes(batch.column("bytes"))
        asked = batch.column("asked")
        run = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
        first, length, n = (asked.flatten().field(k).to_numpy().astype(np.int64) for k in ("first", "length", "n"))
        piece = np.repeat(np.arange(len(run)), length)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(length) - length, length) + first[piece]
        starts, take = offsets[:-1][run[piece]] + at, pa.array(run[piece])
        begin = batch.column("start").take(take).to_numpy() + at
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(take), pa.array(begin.astype(np.int32)), pa.array(n[piece]),
             pa.array(as_long(Hasher(data)(starts, starts + WINDOW)))],
            ["row", "start", "n", "digit"])


def sort_out(rows: DataFrame, digit: str, *fields: str) -> tuple[DataFrame, DataFrame]:
    """One pass over rows (digit, whole, n, fields): those whose whole text has company, and of those
    whose digit has company in other texts, one for each text, with the number of its like."""
    texts = stored(rows.groupBy(digit, "whole").agg(F.sum("n").alias("n"), F.min(F.struct(*fields)).alias("one")))
    settled = rows.join(texts.where("n > 1").select(digit, "whole"), [digit, "whole"])
    several = stored(texts.groupBy(digit).agg(F.count("*").alias("texts")).where("texts > 1").select(digit))
    return settled, texts.join(several, digit).select("one.*", "n")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Stretches of each text (row, text) that repeated windows cover: (row, spans), overlaps not merged."""
    runs = stored(texts.mapInArrow(_runs, "row long, start int, length int, place int, gram long, whole long"))
    # Stored, so that the join deals out both sides itself and can split a frequent digit's rows.
    grams = stored(runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"))
    common = stored(runs.join(grams, "gram").withColumn("n", F.lit(1)))
    whole_runs, open_runs = sort_out(common, "gram", "row", "start", "length", "place")
    asked = open_runs.groupBy("row").agg(F.collect_list(F.struct("row", "start", "length", "place", "n")).alias("asked"))
    open_runs = stored(
        texts.join(asked, "row").select("text", "asked")
        .mapInArrow(_cut_out, "row long, start int, length int, place int, n long, bytes binary").dropDuplicates(["row", "start"]))
    pieces = stored(open_runs.mapInArrow(_pieces, "row long, run int, first int, length int, n long, shared long, whole long"))
    whole_pieces, open_pieces = sort_out(pieces, "shared", "row", "run", "first", "length")
    asked = open_pieces.groupBy("row", F.col("run").alias("start")).agg(F.collect_list(F.struct("first", "length", "n")).alias("asked"))
    windows = stored(
        open_runs.select("row", "start", "bytes").join(asked, ["row", "start"])
        .mapInArrow(_windows, "row long, start int, n long, digit long"))
    repeated = stored(windows.groupBy("digit").agg(F.sum("n").alias("n")).where("n > 1").select("digit"))
    spans = (
        whole_runs.select("row", "start", "length")
        .union(whole_pieces.select("row", F.col("run") + F.col("first"), "length"))
        .union(windows.join(repeated, "digit").select("row", "start", F.lit(1)))
    )
    end = F.col("start") + F.col("length") - 1 + WINDOW
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", end.alias("end"))).alias("spans"))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _remove(batches):
    for batch in blocks(batches):
        data, offsets = text_bytes(batch.column("text"))
        spans, kept = [], []
        for start, end, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("spans"), strict=True):
            text, merged = data[start:end], []
            if found.is_valid:
                flat = found.values
                merged = list(zip(*(x.tolist() for x in merge_spans(flat.field("start").to_numpy(), flat.field("end").to_numpy())), strict=True))
                edges = [0, *(x for span in merged for x in span), len(text)]
                text = np.concatenate([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
            spans.append([{"start": a, "end": b} for a, b in merged])
            kept.append(text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """One row (doc_id, n_bytes, spans, kept) per document: the maximal removed stretches of its bytes
    and the bytes that remain, which may part a character."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("row", "text"))
    return texts.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, the digest of what remains, and that text itself.

    Where a cut parts a character, the text has a replacement character for each half.
    """
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x.end - x.start)
    return remove_repeated_windows(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
