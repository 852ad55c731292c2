"""Centroid clusters and sequence packing, on small made-up rows and whole tables, against plain versions."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tickerflow.llm import centroid_clusters, packing
from tickerflow.llm.tables import read

DATA = os.environ["TEST_DATA_DIR"]
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_clusters(rows):
    """Centroids and assignments by comparing every vector with every centroid."""
    vectors = {
        i: [math.floor(64 * float(x)) for x in v] for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]

    def assign():
        found = {}
        for i, v in vectors.items():
            found[i] = min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
        return found

    for _ in range(3):
        members = defaultdict(list)
        for i, (_, k) in assign().items():
            members[k].append(vectors[i])
        for k, own in members.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return centroids, assign()


def check_clusters(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in read(spark, folder, "embeddings").collect()]
    centroids, expected = plain_clusters(rows)
    got = centroid_clusters.clustered_embeddings(spark, folder).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == expected and len(got) == len(expected)
    sums = Counter()
    for distance, k in expected.values():
        sums[k] += distance
    for r in got:
        assert (r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_equal_a_full_comparison(spark):
    for name in ("odd", "sf0.001"):
        check_clusters(spark, os.path.join(DATA, name))


def test_clusters_of_odd_vectors(spark, tmp_path):
    dice = random.Random(3)
    point = [dice.choice((-1.0, 0.5)) for _ in range(64)]
    rows = [(i, [dice.choice((-0.5, 0.0, 0.25)) for _ in range(64)]) for i in range(40)]  # many ties
    rows += [(i, point) for i in range(40, 60)]  # copies
    rows += [(60, None), (61, []), (62, [1.0] * 63), (63, [float("nan")] + [0.0] * 63), (64, [float("inf")] * 64), (65, [None] + [0.0] * 63), (66, [0.0] * 64)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    check_clusters(spark, str(tmp_path))
    few = centroid_clusters.integer_vectors(frame.where("vec_id < 3 or vec_id = 60").drop("cluster"))
    assert len(centroid_clusters.fit_centroids(few)) == 3
    assert centroid_clusters.assign_clusters(few.limit(0), centroid_clusters.fit_centroids(few.limit(0))).collect() == []


def test_packed_documents_round_trip(spark):
    docs = read(spark, os.path.join(DATA, "odd"), "documents").select("doc_id", "text")
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = {k: [*x.ids, 1] for k, x in zip(texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False), strict=True)}
    pieces = packing.stored(packing.token_pieces(docs, VOCABULARY))
    placed = packing.pack_best_fit(pieces).collect()
    sequences, lengths = defaultdict(list), Counter()
    for r in placed:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id][r.start : r.start + r.length] and r.start == 4096 * r.piece
        sequences[r.sequence_id].append((r.offset, bytes(r.ids)))
        lengths[r.doc_id] += r.length
    assert lengths == {k: len(v) for k, v in ids.items()}
    assert len(sequences) == math.ceil(sum(lengths.values()) / 4096)
    for parts in sequences.values():
        at = 0
        for offset, part in sorted(parts):
            assert offset == at
            at += len(part) // 4
        assert at <= 4096
    built = {r.sequence_id: (r.length, bytes(r.ids)) for r in packing.packed_sequences(docs, VOCABULARY).collect()}
    assert len(built) == len(sequences) and all(n == len(x) // 4 for n, x in built.values())
    assert Counter(x for _, x in built.values()) == Counter(b"".join(p for _, p in sorted(parts)) for parts in sequences.values())


def test_tokens_of_odd_texts(spark):
    texts = [None, "", " \n\t", "It's 3.5%--'s OK?", "é ệx. ≠ ́a", "«Été…», 12ABC\x1cx y z", "'", "a'b ''s ’s", "日本語。テスト", "x" * 5000, "A.b,C;d" * 3000]
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY, limit=10).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [got[i] for i in range(len(texts))] == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    control = packing.token_pieces(spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string"), VOCABULARY).first()
    assert control.length > 2


def plain_best_fit(lengths, limit):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, free in enumerate(room) if free >= length]
        if fits:
            i = min(fits, key=lambda i: room[i])
            room[i] -= length
        else:
            room.append(limit - length)
    return Counter(room)


def filled_by_steps(lengths, limit):
    """The room left in each sequence when the steps are carried out one document after another."""
    filled, steps = Counter(), packing.packing_steps(lengths, limit)
    for i, (length, rank, each, sequence, offset) in enumerate(steps):
        following = steps[i + 1][1] if i + 1 < len(steps) and steps[i + 1][0] == length else lengths[length]
        for n in range(following - rank):
            assert filled[sequence + n // each] == offset + n % each * length
            filled[sequence + n // each] += length
    return Counter(limit - x for x in filled.values())


def test_packing_equals_document_by_document_best_fit(spark):
    dice = random.Random(9)
    for limit in (1, 7, 16, 100):
        for n in (0, 1, 40, 300):
            lengths = Counter(dice.randint(1, dice.randint(1, limit)) for _ in range(n))
            assert filled_by_steps(lengths, limit) == plain_best_fit(lengths.elements(), limit)
    frame = spark.createDataFrame([(i % 5, length) for i, length in enumerate(lengths.elements())], "name long, length long")
    filled = Counter()
    for r in packing.pack_best_fit(frame, limit).collect():
        filled[r.sequence_id] += r.length
    assert Counter(limit - x for x in filled.values()) == plain_best_fit(lengths.elements(), limit)
    assert packing.pack_best_fit(frame.limit(0), limit).collect() == []
