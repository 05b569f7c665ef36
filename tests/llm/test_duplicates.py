"""Near-duplicate texts and vectors against brute force."""

from __future__ import annotations

import random

import numpy as np

from moodring.llm.components import connected_components
from moodring.llm.embedding_dedup import near_duplicate_vectors
from moodring.llm.simhash import drop_near_duplicates, fingerprint, golay_keys, near_duplicates, similar_fingerprints


def groups(items, linked):
    """Least member of each item's group."""
    least = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]) and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    return least


def test_components_of_a_long_chain_and_a_star(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(7, 7)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 61 + 50
    assert len({r.root for r in found if r.node < 100}) == len({r.root for r in found if r.node >= 100}) == 1


def test_close_fingerprints_share_a_key():
    rng = random.Random(2)
    one = np.array([rng.getrandbits(64) for _ in range(3000)], np.uint64)
    two = one.copy()
    for i in range(len(two)):
        for bit in rng.sample(range(64), i % 3):
            two[i] ^= np.uint64(1 << bit)
    assert all(np.intersect1d(a, b).size for a, b in zip(golay_keys(one.view(np.int64)), golay_keys(two.view(np.int64)), strict=True))


def test_crowded_and_sparse_keys_link_all_pairs_within_two_bits(spark):
    rng = random.Random(3)
    base = rng.getrandbits(63)
    crowd = {base ^ (1 << a) ^ (1 << b) for a in range(0, 20) for b in range(a, 20)}  # more than one key compares pair by pair
    values = sorted(crowd | {rng.getrandbits(63) for _ in range(50)})
    links = similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = groups(values, lambda a, b: (a ^ b).bit_count() <= 2)
    for i, j in ((i, j) for i in range(len(values)) for j in range(i)):
        assert (want[i] == want[j]) == (roots.get(values[i], values[i]) == roots.get(values[j], values[j]))


def test_text_groups_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (2, long.upper()), (9, long + " end"), (1, None), (4, ""), (4, " \n"), (None, long), (7, "one two"), (7, "one two"), (8, "ONE\ttwo")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], "doc_id long, text string, component_id string, _id string, _copies int")
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = [fingerprint(t) for _, t in rows]
    least = groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    want = sorted((r[0] is None, r[0] or 0, min(q[0] for q, g in zip(rows, least, strict=True) if g == own and q[0] is not None)) for r, own in zip(rows, least, strict=True))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in found) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w[2] for w in want})
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_vectors_against_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.12 * rng.normal(size=16)).tolist() for i in range(240)]
    rows = [(i, i % 2, v) for i, v in enumerate(vectors)]
    rows += [(300, 0, None), (301, 0, [0.0] * 16), (302, 0, [float("nan")] * 16), (303, None, vectors[0]), (304, 0, []), (305, 0, [None] + [1.0] * 15),
             (306, 0, vectors[0]), (307, 0, [2 * x for x in vectors[0]]), (308, 1, [1.0] * 5), (309, 1, [1.0] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}

    def usable(row):
        return row[1] is not None and row[2] and None not in row[2] and np.isfinite(row[2]).all() and np.any(row[2])

    def linked(a, b):
        if not (usable(a) and usable(b) and a[1] == b[1] and len(a[2]) == len(b[2])):
            return False
        x, y = np.float32(a[2]).astype(float), np.float32(b[2]).astype(float)
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    least = groups(rows, linked)
    assert len(got) == len(rows)
    for row, own in zip(rows, least, strict=True):
        assert got[row[0]].n_links == sum(linked(row, other) for other in rows if other is not row)
        assert got[row[0]].component_id == rows[own][0]
        assert got[row[0]].kept == (rows[own][0] == row[0])
    assert near_duplicate_vectors(table.limit(0)).count() == 0
