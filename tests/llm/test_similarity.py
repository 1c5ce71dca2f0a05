import random

import pytest

from regiostat.llm import similarity
from regiostat.operators.components import components
from regiostat.llm.totals import summed
from tests.llm.odd import odd_documents

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(texts: dict, n: int, percent: int) -> dict:
    sets = {}
    for i, t in texts.items():
        w = [x for x in (t or "").translate(UPPER).replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if x]
        sets[i] = {tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()
    leader = {i: i for i in texts}

    def find(x):
        while leader[x] != x:
            x = leader[x]
        return x

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                leader[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(seed: int, copies: int) -> list[tuple[int, str]]:
    """A text and copies of it with few to many words changed, made up for the test."""
    rng = random.Random(seed)
    words = [f"w{rng.randrange(400)}" for _ in range(150)]
    out = []
    for k in range(copies):
        own = list(words)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(len(own))] = f"x{rng.randrange(10 ** 6)}"
        out.append((1000 * seed + k, " ".join(own)))
    return out


@pytest.mark.parametrize("block", [similarity.BLOCK, 20])
def test_against_all_pairs(spark, sf0001, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    given = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    made = spark.createDataFrame(edited(1, 60) + edited(2, 8), "doc_id long, text string")
    for docs in ([made, odd_documents(spark), given, given.limit(0)] if block > 20 else [made]):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for n, percent in ((3, 90), (5, 80)):
            got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs, n, percent).collect()}
            assert got == brute(texts, n, percent)


def test_few_counters_hide_no_link(spark, monkeypatch):
    """Counters that hold hundreds of shingles each tell little of what is rare, which must not change the result or gather strangers."""
    made = [r for seed in range(3, 9) for r in edited(seed, 12)]
    phrase = " this passage stands in each and every one of the texts here"  # made up for the test
    docs = spark.createDataFrame([(i, t + phrase) for i, t in made], "doc_id long, text string")
    want = brute({i: t + phrase for i, t in made}, 5, 80)
    ranks = similarity._ranks(docs, 5, bits=6)
    assert len(ranks) == 64 and (ranks == 0).sum() >= 32  # what all counters gather counts as nothing
    monkeypatch.setattr(similarity, "_ranks", lambda documents, n: ranks)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()} == want


def test_sums_have_no_ceiling(spark):
    def count(batch, total):
        total[7] += 3 * 10 ** 9 * len(batch)

    assert summed(spark.range(4).repartition(4), count, 40_000)[[6, 7, 39_999]].tolist() == [0, 12 * 10 ** 9, 0]


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id * 7 % 200 a", "(id * 7 + 7) % 200 b").filter("a != 0 and b != 0 and a != 100 and b != 100")
    got = {r.id: r.component for r in components(links).collect()}
    leader = {i: i for i in range(200)}
    for r in links.collect() * 200:
        leader[r.a] = leader[r.b] = min(leader[r.a], leader[r.b])
    assert all(got.get(i, i) == leader[i] for i in range(200))
