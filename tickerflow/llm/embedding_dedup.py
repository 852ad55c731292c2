"""Near-duplicate vectors: spherical k-means parts the space into cells, and cosines are taken within cells.

Every vector belongs to the cell of its nearest centre and visits the cells just across a border. Two
vectors at cosine t are at most sqrt(2 - 2t) apart, so if they belong to different cells, one of them
lies within half that distance of the border between the cells. Looking into every cell whose border is
that near therefore misses no pair, however the centres lie; centres may come from a sample.

In many dimensions most borders are near, so vectors are first compared in half precision, large parts of
the table at a time, and a vector then visits only the cells that hold one about as close as asked. What is
sent between tasks so grows with the vectors and their neighbours, not with the number of cells.

Identical vectors are merged first and counted, so a vector that a third of all rows share is compared
once. Large cells are cut into blocks, and every two blocks are multiplied in a task of their own.

Vectors of different lengths are never linked; those of each length have centres of their own. Null and
zero vectors, and those with null or non-finite components, are linked with nothing. Other columns are ignored. Repeated rows are separate vectors with one vec_id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tickerflow.llm.tables import read, stored
from tickerflow.operators.components import connected_components

#: Centres are fitted to about this many vectors at most.
SAMPLE_SIZE = 20_000
CELL_SIZE = 500
MAX_CELLS = 1_000
BLOCK_SIZE = 16_384
#: Parts of the table that are compared in half precision: up to 8, so that tasks can share the work, and
#: more only where a part would be larger than a task should hold.
MIN_PART, MAX_PART = 16_384, 262_144
#: More than half precision can change a cosine.
ROUGH_ERROR = 0.002


def fit_centres(vectors: DataFrame, n: int, length: int, seed: int = 5) -> np.ndarray:
    """Unit centres of spherical k-means over a sample of the vectors; few vectors share any one centre."""
    cells = min(MAX_CELLS, math.ceil(n / CELL_SIZE))
    if cells == 1:
        return np.eye(1, length)
    sample = vectors.sample(min(1.0, SAMPLE_SIZE / n), seed) if n > SAMPLE_SIZE else vectors
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=10, seed=seed).fit(
        stored(sample.select(array_to_vector(F.transform("embedding", lambda x: x / largest)).alias("features"))))
    centres = np.array(model.clusterCenters(), np.float64)
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def unit_rows(column: pa.ListArray) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled by a power of two, which is exact, so that squares neither vanish nor overflow.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(1, initial=0))[1][:, None])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _assign(centres: np.ndarray):
    """Adds the cell that each vector belongs to, and its direction in half precision."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                rows = unit_rows(part.column("embedding"))
                home = pa.array((rows @ centres.T).argmax(1), pa.int32())
                rough = pa.array([x.tobytes() for x in rows.astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, home, rough], [*part.schema.names, "home", "rough"])

    return run


def cells_to_visit(
    rows: np.ndarray, home: np.ndarray, others: np.ndarray, other_home: np.ndarray, centres: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, cell): row i lies near the border of another cell, in which one of the others is about as close as asked."""
    order = np.argsort(other_home, kind="stable")
    at = np.searchsorted(other_home[order], np.arange(len(centres) + 1))
    centres = centres.astype(np.float32)
    reach = math.sqrt(2 - 2 * cosine) / 2 * np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + ROUGH_ERROR
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(rows), 8_192):
        some, own = rows[start : start + 8_192].astype(np.float32), home[start : start + 8_192]
        scores = some @ centres.T
        near = scores[np.arange(len(some)), own][:, None] - scores <= reach[own]
        near[np.arange(len(some)), own] = False
        for cell in np.flatnonzero(near.any(0) & (np.diff(at) > 0)):
            visitors = np.flatnonzero(near[:, cell])
            close = np.zeros(len(visitors), bool)
            for first in range(at[cell], at[cell + 1], 1_024):
                residents = others[order[first : min(first + 1_024, at[cell + 1])]].astype(np.float32)
                close |= (some[visitors] @ residents.T).max(1) >= cosine - ROUGH_ERROR
            found.append((start + visitors[close], np.full(close.sum(), cell)))
    i, cells = (np.concatenate(x) for x in zip(*found, strict=True))
    return i, cells


def _visits(centres, cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        rep, home, part = (table.column(c).to_numpy() for c in ("rep", "home", "part"))
        rough = np.concatenate([np.frombuffer(b"".join(c.to_pylist()), np.float16) for c in table.column("rough").chunks]).reshape(len(rep), -1)
        one, other = (np.flatnonzero(part == k.as_py()) for k in key)
        out = []
        for a, b in [(one, other), (other, one)][: 1 if key[0] == key[1] else 2]:
            i, cells = cells_to_visit(rough[a], home[a], rough[b], home[b], centres.value, cosine)
            out.append(pa.table({"rep": rep[a][i], "cell": cells.astype(np.int32)}))
        return pa.concat_tables(out)

    return run


def find_visits(placed: DataFrame, n: int, centres: np.ndarray, cosine: float) -> DataFrame:
    """The cells (rep, cell) that vectors (rep, home, rough) visit beside their own: those where they have near neighbours."""
    parts = max(min(8, math.ceil(n / MIN_PART)), math.ceil(n / MAX_PART))
    part = F.pmod(F.xxhash64("rep"), F.lit(parts)).cast("int")
    dealt = placed.select("rep", "home", "rough", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other"))
    pairs = dealt.groupBy(F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    shared = placed.sparkSession.sparkContext.broadcast(centres)
    return stored(pairs.applyInArrow(_visits(shared, cosine), "rep long, cell int").distinct())


def linked_in_block(
    rows: np.ndarray, copies: np.ndarray, part: np.ndarray, cells: np.ndarray, at: np.ndarray, cell: int, cosine: float
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many vectors each one is linked to by pairs that count here, and links that join its groups.

    Vector i belongs to the first of ``cells[at[i]:at[i + 1]]`` and visits the others. Those that belong
    to this cell are compared with all that are here. A pair counts in one place only: in its common
    home, or else in the lower-numbered of the homes where the two meet; pairs within a part are left
    to the task that holds this part alone.
    """
    home = cells[at[:-1]]
    homes, code = np.unique(home, return_inverse=True)
    column = np.minimum(np.searchsorted(homes, cells), len(homes) - 1)
    known = homes[column] == cells
    visits = np.zeros((len(rows), len(homes)), bool)
    visits[np.repeat(np.arange(len(rows)), np.diff(at))[known], column[known]] = True
    residents, lower = np.flatnonzero(home == cell), home < cell
    two_parts = len(np.unique(part)) > 1
    links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
    joins: list[tuple[int, int]] = []
    for start in range(0, len(residents), 256):
        some = residents[start : start + 256]
        near = rows[some] @ rows.T >= cosine
        near[np.arange(len(some)), some] = False
        if two_parts:
            near &= part[some][:, None] != part
        for i in np.flatnonzero(near.any(1)):
            found, me = np.flatnonzero(near[i]), some[i]
            # Pairs also met in the visitor's own, lower-numbered home are counted there.
            counted = found[~(visits[me, code[found]] & lower[found])]
            links[me] = copies[counted].sum()
            links[counted[home[counted] != cell]] += copies[me]
            groups = np.unique(label[np.append(found, me)])
            if len(groups) > 1:
                joins += [(groups[0], g) for g in groups[1:]]
                label[np.isin(label, groups)] = groups[0]
    return links, joins


def _compare(cosine: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("rep").to_numpy()
        cells = table.column("cells").chunk(0)
        links, joins = linked_in_block(
            unit_rows(table.column("embedding").chunk(0)), table.column("n").to_numpy(), table.column("part").to_numpy(),
            cells.flatten().to_numpy(), np.concatenate(([0], np.cumsum(cells.value_lengths().to_numpy()))), key[0].as_py(), cosine,
        )
        some = np.flatnonzero(links)
        a, b = np.array(joins, np.int64).reshape(-1, 2).T
        return pa.table({
            "a": np.concatenate((ids[some], ids[a])),
            "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[b], pa.int64())]),
            "n_links": np.concatenate((links[some], np.zeros(len(a), np.int64))),
        })

    return run


def find_links(distinct: DataFrame, n: int, length: int, cosine: float) -> DataFrame:
    """Links among n different vectors of one length (rep, n, embedding): rows (a, null, n_links) with the
    number of vectors that a is linked to, and rows (a, b, 0) that join groups."""
    centres = fit_centres(distinct, n, length)
    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = stored(distinct.select("rep", "n", "embedding").mapInArrow(
        _assign(centres), f"rep long, n long, embedding {kind}, home int, rough binary"))
    visits = find_visits(placed, n, centres, cosine)
    present = placed.select(F.col("home").alias("cell")).union(visits.select("cell"))
    parts = present.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("parts"))
    parts = F.create_map(*[F.lit(x) for row in parts.collect() for x in (row.cell, row.parts)])
    away = visits.groupBy("rep").agg(F.collect_set("cell").alias("away"))
    cells = F.concat(F.array("home"), F.coalesce("away", F.array().cast("array<int>"))).alias("cells")
    met = placed.drop("rough").join(away, "rep", "left").select("rep", "n", "embedding", cells)
    meet = met.select("*", F.explode("cells").alias("cell")).withColumn("parts", parts[F.col("cell")])
    meet = meet.withColumn("part", F.pmod(F.xxhash64("rep"), "parts").cast("int"))
    meet = meet.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "cell", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "rep", "n", "embedding", "cells")
    return stored(meet.groupBy("cell", "i", "j").applyInArrow(_compare(cosine), "a long, b long, n_links long"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per vector (vec_id, embedding).

    n_links counts the other vectors at this cosine or more, component_id is the smallest vec_id
    reachable by such links, and the vector that bears it is kept.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Single precision is kept as it is, in half the space; cosines are taken in double precision either way.
    kind = "float" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "double"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>")).select(
        "vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    keys = [F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b")]
    keyed = rows.select("*", *keys)
    distinct = stored(
        keyed.where("embedding is not null and vec_id is not null").groupBy("key_a", "key_b")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("n"), F.first("embedding").alias("embedding"))
        # A vec_id may stand for several vectors, so vectors are linked by their hash.
        .withColumn("rep", F.col("key_a"))
    )
    lengths = distinct.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("vectors")).where("vectors > 1").collect()
    found = distinct.select(F.col("rep").alias("a"), F.col("rep").alias("b"), F.lit(0).cast("long").alias("n_links")).limit(0)
    for row in lengths:
        found = found.union(find_links(distinct.where(F.size("embedding") == row.length), row.vectors, row.length, cosine))
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n_links").alias("more"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    named = distinct.select("rep", "first").join(groups, F.col("rep") == F.col("node")).groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(named, "component").select("node", "component_id")
    known = (
        distinct.select("rep", "first", "n", "key_a", "key_b").join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
        .select("key_a", "key_b", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"))
    )
    usable_key = F.col("embedding").isNotNull()
    keyed = keyed.select("vec_id", *[F.when(usable_key, F.col(k)).alias(k) for k in ("key_a", "key_b")])
    own = F.coalesce("component_id", "vec_id")
    return keyed.join(known, ["key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
