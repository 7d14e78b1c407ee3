from __future__ import annotations

import random

import numpy as np

from shelfwise.llm import embeddings, simhash
from shelfwise.llm.components import connected_components
from tests.llm.rows import documents, odd_documents, words


def reachable(linked: np.ndarray) -> np.ndarray:
    """Smallest reachable index per row of a matrix of links, by brute force."""
    least = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, least[None, :], len(linked)).min(axis=1)
        if (lower == least).all():
            return least
        least = lower


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(7, 7), (None, 3), (100, 101)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 300), 100)}


def test_vantage_tree_finds_all_pairs():
    random_ = np.random.default_rng(4)
    points = random_.integers(0, 1 << 62, 3000).astype(np.uint64)
    points = np.unique(np.r_[points, points[:900] ^ np.uint64(0b1111), points[0] ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))])
    groups = simhash.VantageTree(points, 4).groups.of(np.arange(len(points)))
    assert (groups == reachable(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)).all()


def test_every_close_pair_shares_a_shard():
    chance = random.Random(5)
    for count in (10, 10 ** 7, 10 ** 10):
        masks = simhash.shard_masks(count, 4)
        for _ in range(300):
            difference = sum(1 << bit for bit in chance.sample(range(64), 4))
            assert any(mask & difference == 0 for mask in masks)


def test_text_groups_equal_brute_force(spark):
    chance = random.Random(6)
    texts = [words(chance, chance.choice((3, 30, 300))) for _ in range(60)]
    texts += [t + " end" for t in texts[:30]] + texts[:20] + [None, "", " \n"]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).toPandas().sort_values("doc_id")
    prints = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
    assert rows.fingerprint.tolist() == [f"{int(p):016x}" for p in prints]
    assert rows.component_id.tolist() == reachable(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4).tolist()


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "None"]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(8)
    base = random_.standard_normal((150, 24))
    x = np.r_[base, base[:80] + 0.05 * random_.standard_normal((80, 24)), base[:40] * 3, base[[0] * 60] + 0.02 * random_.standard_normal((60, 24))]
    x, labels = x.astype(np.float32), random_.integers(0, 2, len(x)).tolist()
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] * 24, 0), (903, rows[0][1], None), (904, [None] * 24, 0), (905, [1.0], 0)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    found = found.toPandas().sort_values("vec_id")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels) & ~np.eye(len(x), dtype=bool)
    assert found.n_links.tolist()[:len(x)] == linked.sum(axis=1).tolist()
    assert found.component_id.tolist() == reachable(linked).tolist() + [r[0] for r in odd]
    assert (found.kept == (found.vec_id == found.component_id)).all()
