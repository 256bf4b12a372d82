"""Vector search and near-duplicates against brute force."""

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import neighbours, topk


def test_search_is_exact(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-40, 40, (600, 8))
    rows[300:420] = rows[0]  # many equal vectors, so ties decide
    vectors = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, vector array<long>")
    found = topk.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5).collect()
    want = set()
    for q in range(0, 600, 50):
        scores = rows @ rows[q]
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:5]
        want |= {(q, i + 1, int(k), int(scores[k])) for i, k in enumerate(best)}
    assert set(map(tuple, found)) == want


def test_search_is_the_same_when_pivots_are_split(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = rng.integers(-40, 40, (500, 6))
    rows[:400] = rows[0] + rng.integers(0, 2, (400, 6))  # most vectors lie near one pivot
    vectors = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, vector array<long>")
    search = lambda: sorted(map(tuple, topk.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0)).collect()))
    whole = search()
    monkeypatch.setattr(topk, "INDEX_ROWS", 16)
    monkeypatch.setattr(topk, "PART_BLOCKS", 3)
    assert search() == whole and len(whole) == 50


def test_search_with_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [])], "vec_id long, vector array<long>")
    found = topk.top_inner_products(vectors, vectors.where("vec_id = 0"), k=5).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert topk.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0
    unnamed = vectors.unionAll(spark.createDataFrame([(None, [9, 9])], vectors.schema))
    assert sorted(map(tuple, topk.top_inner_products(unnamed, unnamed.where("vec_id = 0 or vec_id is null"), k=5).collect())) == sorted(map(tuple, found))


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(None, 1, [1.0, 2.0]), (None, 1, [1.0, 2.0]), (5, 1, [1.0, 2.0]), (4, 1, [1.0, 2.01]), (3, 2, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = sorted(map(tuple, neighbours.near_duplicate_vectors(vectors).collect()), key=repr)
    assert found == sorted([(None, 0, None, True)] * 2 + [(5, 1, 4, False), (4, 1, 4, True), (3, 0, 3, True)], key=repr)
    assert neighbours.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(k, int(k % 3), (centres[k % 20] + rng.normal(size=16) * 0.12).tolist()) for k in range(400)]
    rows += [(400, 0, rows[0][2]), (401, None, rows[0][2]), (402, 0, None), (403, 0, [0.0] * 16), (404, 0, [float("nan")] * 16), (405, 0, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {r["vec_id"]: r for r in neighbours.near_duplicate_vectors(vectors).collect()}
    assert len(found) == len(rows)
    unit = {k: np.array(v) / np.linalg.norm(v) for k, label, v in rows[:401]}
    label = {k: l for k, l, _ in rows}
    links = {k: [j for j in unit if j != k and label[j] == label[k] and unit[k] @ unit[j] >= 0.93] for k in unit}
    group = {k: k for k in unit}
    for _ in range(20):
        group = {k: min([group[k], *(group[j] for j in links[k])]) for k in unit}
    for k in unit:
        assert (found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (len(links[k]), group[k], group[k] == k)
    for k in range(401, 406):
        assert (found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (0, k, True)


def near(rng, centres, cosine):
    """One unit vector at the given cosine to each of ``centres`` (unit vectors)."""
    aside = rng.normal(size=centres.shape)
    aside -= (aside * centres).sum(1)[:, None] * centres
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    return cosine * centres + np.sqrt(1 - cosine**2) * aside


def test_tight_groups_keep_their_links_to_each_other(spark):
    rng = np.random.default_rng(3)
    first = near(rng, np.eye(64)[:40], 0.5)
    second = near(rng, first, 0.945)
    tight = [near(rng, centres, 0.9995) for centres in (first, second) for _ in range(12)]
    rows = np.concatenate([*tight, rng.normal(size=(3000, 64))])
    vectors = spark.createDataFrame([(k, 0, r.tolist()) for k, r in enumerate(rows)], "vec_id long, label int, embedding array<double>")
    found = sorted(neighbours.near_duplicate_vectors(vectors).collect())
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    assert [r["n_links"] for r in found] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()
    assert [r["component_id"] for r in found[:960]] == [k % 40 for k in range(960)]


def test_few_pairs_among_many_vectors_are_found(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(6000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows[:60] = near(rng, rows[60:120], 0.931)
    vectors = spark.createDataFrame([(k, 0, r.tolist()) for k, r in enumerate(rows)], "vec_id long, label int, embedding array<double>")
    found = sorted(neighbours.near_duplicate_vectors(vectors).collect())
    assert [r["component_id"] for r in found] == [k - 60 if 60 <= k < 120 else k for k in range(6000)]
    assert [r["n_links"] for r in found] == [int(k < 120) for k in range(6000)]


def test_descent_finds_more_than_the_first_lists(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(8000, 32))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows[:500] = near(rng, rows[500:1000], 0.95)
    vectors = spark.createDataFrame([(k, 0, r.tolist()) for k, r in enumerate(rows)], "vec_id long, label int, embedding array<double>")
    points = neighbours.cut_lineage(neighbours._points(vectors))
    nodes = neighbours.cut_lineage(neighbours._signed(points))
    lists = neighbours.cut_lineage(neighbours._closest(neighbours.first_lists(nodes, 0)))
    pairs = F.col("id") + 500 == F.col("other_id")
    first = lists.where(pairs).count()
    for _ in range(3):
        lists = neighbours.cut_lineage(neighbours.descend(lists))
    assert 100 < first < lists.where(pairs).count()
    missed, recall = neighbours.missed_links(points, nodes, 0.93, 0)
    assert recall == 0 and missed.where(F.abs(F.col("a") - F.col("b")) == 500).count() == missed.count() > 0
