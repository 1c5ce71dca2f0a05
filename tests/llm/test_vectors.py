import numpy as np
import pytest

from regiostat.llm import vectors


def expected(rows: list, least: float) -> dict:
    """Links and components from the cosines of all pairs."""
    unit = {}
    for k, (_, own, label) in enumerate(rows):
        if label is not None and own and None not in own and np.isfinite(own).all() and any(own):
            own = np.array(own, float)
            unit[k] = own / np.linalg.norm(own)
    links, leader = [0] * len(rows), [r[0] for r in rows]
    for a in unit:
        for b in unit:
            if a < b and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= least:
                links[a] += 1
                links[b] += 1
                low, high = sorted((leader[a], leader[b]))
                leader = [low if x == high else x for x in leader]
    return {r[0]: (n, c) for r, n, c in zip(rows, links, leader)}


def made(seed: int, size: int, groups: int) -> list:
    """Vectors around common centres, from equal ones to ones just too far apart; made up for the test."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        centre = rng.normal(size=size)
        for _ in range(rng.integers(1, 30)):
            own = centre + rng.normal(size=size) * rng.choice([0, 0.05, 0.1, 0.14])
            rows.append([float(x) for x in (own * rng.choice([1.0, 4.0])).astype(np.float32)])
    return [(7 * k % (len(rows) * 7 + 1), own, int(rng.integers(2))) for k, own in enumerate(rows)]


SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("length, numbers", [(vectors.LIST_LENGTH, vectors.BLOCK_NUMBERS), (40, 600)])
def test_links_against_all_pairs(spark, monkeypatch, length, numbers):
    monkeypatch.setattr(vectors, "LIST_LENGTH", length)
    monkeypatch.setattr(vectors, "BLOCK_NUMBERS", numbers)
    rows = made(1, 32, 40)
    want = expected(rows, 0.98)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert set(found) == set(want)
    assert all(found[k][0] <= want[k][0] for k in want)  # no link below the bound
    assert sum(n for n, _ in found.values()) >= 0.98 * sum(n for n, _ in want.values()) > 0
    if length == vectors.LIST_LENGTH and numbers > 600:
        assert found == want  # one list misses nothing


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [nan, 1.0], 1), (5, [None, 1.0], 1), (6, [inf, 1.0], 1), (7, [1.0, 2.0], None), (8, [1.0, 2.0], None),
            (9, [1.0, 2.0], 1), (10, [2.0, 4.0], 1), (11, [1.0, 2.0], 2), (12, [1.0, 2.0, 0.0], 1), (13, [1.0, 2.0], 1), (14, [-1.0, -2.0], 1), (15, [3e38, 3e38], 3), (16, [1.0, 1.0], 3),
            (17, [0.0, 1.0], 4), (18, [-0.0, 1.0], 4)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", vector string, n int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(docs).collect()}
    assert found == expected(rows, 0.98)
    assert vectors.near_vectors(docs.limit(0)).count() == 0
    assert {tuple(r) for r in vectors.near_vectors(docs.limit(2)).collect()} == {(1, 0, 1), (2, 0, 2)}


def test_given_embeddings(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    found = vectors.embedding_copies(spark, sf0001).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected(rows, 0.98)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
