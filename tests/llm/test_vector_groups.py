"""Clusters and hard negatives against plain versions over small tables."""

import hashlib
import math
import random

import numpy as np

from shelfline.llm import centroids, hard_negatives


def _vectors(count, size, seed):
    """Made-up rows of (vec_id, embedding, label), some of them copies or not usable."""
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(size)], rng.randrange(3)) for i in range(count)]
    rows += [(1000 + i, rows[i][1], rows[i][2]) for i in range(count // 3)]
    broken = [None, [], [0.1] * (size - 1) + [None], [0.1] * (size - 1) + [math.nan], [math.inf] + [0.1] * (size - 1)]
    return rows + [(2000 + i, v, 1) for i, v in enumerate(broken)]


def _whole(vector, scale):
    return [math.floor(scale * x) for x in np.array(vector, np.float32).tolist()]


def _usable(rows, scale):
    return {i: (_whole(v, scale), label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)}


def _plain_clusters(vectors, k, rounds):
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda v: min(range(len(centres)), key=lambda c: (distance(v, centres[c]), c))
    centres = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    for _ in range(rounds):
        groups = {}
        for v in vectors.values():
            groups.setdefault(assign(v), []).append(v)
        for c, members in groups.items():
            centres[c] = [sum(x) // len(members) for x in zip(*members)]
    return {i: (c := assign(v), distance(v, centres[c])) for i, v in vectors.items()}, centres


def test_clusters_equal_plain_version(spark):
    rows = _vectors(150, 6, 1)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    vectors = centroids.quantise(df, size=6)
    found, centres = centroids.cluster_vectors(vectors, centroids.first_by_hash(vectors, 4), 5)
    expected, plain = _plain_clusters({i: v for i, (v, _) in _usable(rows, 1024).items()}, 4, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centres.tolist() == plain


def test_fewer_vectors_than_clusters(spark):
    schema = "vec_id long, vector array<long>"
    few = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [7, 0])], schema)
    found, _ = centroids.cluster_vectors(few, centroids.first_by_hash(few), 3)
    assert sorted(r.distance for r in found.collect()) == [0, 0, 0]
    none = spark.createDataFrame([], schema)
    assert centroids.cluster_vectors(none, centroids.first_by_hash(none), 3)[0].count() == 0


def test_codes_hold_the_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-50, 50, (40, 7)), rng.integers(1, 30, 40), axis=0)
    vectors[::3, 4] = rng.integers(-9, 9, len(vectors[::3]))
    again = np.zeros_like(vectors)
    for block in centroids.encode(vectors):
        again[:, block["at"] : block["at"] + block["width"]] = block["entries"].reshape(-1, block["width"])[block["codes"]]
    assert (again == vectors).all()


def _plain_negatives(rows, anchors):
    out = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a in anchors:
        query, label = rows[a]
        scores = sorted((-dot(query, v), i) for i, (v, other) in rows.items() if i != a and other == label)[:5]
        for score, positive in scores:
            others = sorted((-dot(query, v), i) for i, (v, other) in rows.items() if other != label)
            inside = [(s, i) for s, i in others if 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(a, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(inside, 1)}
    return out


def test_hard_negatives_equal_plain_version(spark):
    rows = _vectors(400, 5, 2)
    df = spark.createDataFrame([*rows, (3, None, 1), (4000, [0.1] * 5, None), (None, [0.1] * 5, 1)], "vec_id long, embedding array<float>, label int")
    vectors = hard_negatives.labelled_vectors(df.repartition(3)).persist()
    got = hard_negatives.mine_hard_negatives(vectors, vectors.filter("vec_id % 20 = 0"), size=90)
    usable = _usable(rows, 256)
    expected = _plain_negatives(usable, [i for i in usable if i % 20 == 0])
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 100


def test_search_in_a_deep_tree():
    rng = np.random.default_rng(3)
    rows = rng.integers(-20, 20, (700, 3))
    order = hard_negatives.tile(rows, 4)
    assert sorted(order) == list(range(700))
    trees = [hard_negatives.Tree(order[part], rows[order[part]], 4) for part in (slice(0, 300), slice(300, 700))]
    for query, window in ((rows[5], (-hard_negatives.ANY, hard_negatives.ANY)), (rows[9], (-30, 12)), (np.zeros(3, int), (0, 0)), (rows[1], (5, 4))):
        scores = rows @ query
        expected = sorted((-int(s), i) for i, s in enumerate(scores) if i != 5 and window[0] <= s <= window[1])[:6]
        assert hard_negatives.search(trees, query, window, 6, 5, {}) == expected


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
