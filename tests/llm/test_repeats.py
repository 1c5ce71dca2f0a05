import hashlib
import random

import pytest

from regiostat.llm import repeats
from tests.llm.odd import odd_documents


def expected(texts: dict, n: int) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        own = (texts[i] or "").encode()
        gone = bytearray(len(own))
        for k in range(len(own) - n + 1):
            if own[k:k + n] in seen:
                gone[k:k + n] = b"\1" * n
            seen.add(own[k:k + n])
        out[i] = (len(own), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(own, gone) if not g))
    return out


def test_against_every_string(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    rng = random.Random(3)
    base = "".join(rng.choice("abcdefgh ") for _ in range(3000))  # made up for the test
    made = [(k, base[a:a + rng.randrange(50, 700)] + rng.choice(["", "x", "é"]) + base[b:b + 300])
            for k, a, b in ((k, rng.randrange(2900), rng.randrange(2900)) for k in range(60))]
    for docs in (spark.createDataFrame(made, "doc_id long, text string").repartition(4), odd_documents(spark), given, given.limit(0)):
        want = expected({r.doc_id: r.text for r in docs.collect()}, 100)
        got = repeats.remove_repeats(docs).collect()
        assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in got} == {
            i: (a, b, c, d) for i, (a, b, c, d) in want.items()}


def test_digest(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in repeats.document_repeats(spark, sf0001).collect():
        assert r.n_removed or r.kept_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


@pytest.mark.parametrize("crowd", [repeats.CROWD, 5])
def test_a_phrase_in_every_document(spark, monkeypatch, crowd):
    """Differing surroundings of one phrase, some of them shared; made up for the test."""
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 50)
    rng = random.Random(8)
    phrase, sides = " the same words stand in each of these texts " * 4, ["".join(rng.choice("abcdefgh ") for _ in range(300)) for _ in range(40)]
    made = [(k, rng.choice(sides)[rng.randrange(200):] + phrase[:rng.randrange(90, 180)] + rng.choice(sides)[:rng.randrange(200)]) for k in range(300)]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(6)
    want = expected(dict(made), 100)
    assert len(repeats.crowded_samples(docs, 100, 5)) > 0
    got = repeats.remove_repeats(docs, crowd=crowd).collect()
    assert {r.doc_id: (sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in got} == {i: (b, d) for i, (_, b, _, d) in want.items()}
