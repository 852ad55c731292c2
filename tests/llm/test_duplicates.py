"""Duplicate detection against brute force, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tickerflow.llm import embedding_dedup, minhash_dedup, repeated_windows
from tickerflow.operators.components import connected_components


def groups(ids, linked):
    """Smallest reachable id of each id, by repeated relabelling."""
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_copies():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = []
    for size in (60, 80, 120):
        base = [word() for _ in range(size)]
        texts += [" ".join(word() if rng.random() < share else w for w in base) for share in (0, 0, 0.01, 0.02, 0.03, 0.05) * 4]
    return [*texts, texts[0].upper(), None, "", "  ", "one two", "One  two", "one two three", "é è"]


@pytest.mark.parametrize("block", [1_000_000, 300])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", block)
    rows = [(i, t, "x") for i, t in enumerate(near_copies(), 10)]
    sets = {}
    for i, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(list(sets), links)
    got = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bucket string"), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


@pytest.mark.parametrize("block", [8_192, 150])
def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_SIZE", block)
    monkeypatch.setattr(embedding_dedup, "CELL_SIZE", 60)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 8))
    vectors = np.concatenate([base[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) * 0.25, base[[1] * 50]])
    odd = [(901, None), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8), (905, [1.0]), (906, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = groups([i for i, _ in rows], np.argwhere(near).tolist())
    want = {i: (int(near[i].sum()) if i < len(vectors) else 0, label[i], label[i] == i) for i, _ in rows}
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


def test_vectors_are_compared_within_each_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [0.0, 1.0, 0.0]), (7, [1.0]), (1, [0.0, 0.0, 1.0])]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [
        (1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 2, 3), (4, 2, 3), (5, 2, 3), (6, 0, 6), (7, 0, 7)]


def test_repeated_windows_match_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage, other = text(700), text(450)
    rows = [
        (1, "a" * 1000), (2, "a" * 399), (3, "ab" * 300), (4, None), (5, ""), (6, text(900) + passage), (7, passage + text(50)),
        (8, text(33) + passage[:200] + "!" + passage[201:] + other), (9, other[10:] + passage[100:650]), (None, "k" * 401), (10, other), (10, other),
    ]
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = [b[s : s + 400] for _, b in texts for s in range(len(b) - 399)]
    repeated = {w for w in set(seen) if seen.count(w) > 1}
    want = []
    for i, b in texts:
        covered = [False] * len(b)
        for s in range(len(b) - 399):
            if b[s : s + 400] in repeated:
                covered[s : s + 400] = [True] * 400
        kept = bytes(x for x, gone in zip(b, covered, strict=True) if not gone)
        want.append((i, len(b), hashlib.sha256(kept).hexdigest()))
    got = repeated_windows.remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_bytes, hashlib.sha256(r.kept).hexdigest()) for r in got), key=str) == sorted(want, key=str)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in got)


def test_vectors_of_any_magnitude(spark):
    rows = [(1, [1.0, 0.5]), (2, [1e-200, 1e-200]), (3, [1e200, 1e200]), (4, [2e200, 2.1e200]), (5, [-1e-310, 1e-310])]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (0, 1), 2: (2, 2), 3: (2, 2), 4: (2, 2), 5: (0, 5)}


def test_vectors_visit_only_cells_with_near_neighbours():
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rows, centres = unit(rng.normal(size=(3_000, 48))), unit(rng.normal(size=(30, 48)))
    home = (rows @ centres.T).argmax(1)
    # Copies moved towards their second centre, so that some lie across the border.
    second = centres[np.argsort(rows[:600] @ centres.T, axis=1)[:, -2]]
    moved = unit(rows[:600] + 0.2 * second)
    moved_home = (moved @ centres.T).argmax(1)
    near = rows @ moved.T >= 0.95
    across = {(i, j) for i, j in np.argwhere(near).tolist() if home[i] != moved_home[j]}
    there, back = (
        set(zip(*(x.tolist() for x in embedding_dedup.cells_to_visit(a.astype(np.float16), own, b.astype(np.float16), other, centres, 0.95)), strict=True))
        for a, own, b, other in ((rows, home, moved, moved_home), (moved, moved_home, rows, home)))
    assert len(across) > 100
    assert all((i, moved_home[j]) in there or (j, home[i]) in back for i, j in across)
    assert len(there) <= 1.2 * len(across)
