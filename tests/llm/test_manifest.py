from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from regiostat.llm import manifest
from tests.llm.odd import odd_documents

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(r, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))


def tree(leaves: list) -> tuple[str, list]:
    """The root, and for each leaf the digests before and after its path."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, path in enumerate(paths):
            run, own = level[at[k] // 8 * 8:at[k] // 8 * 8 + 8], at[k] % 8
            path.append(("".join(run[:own]), "".join(run[own + 1:])))
            at[k] //= 8
        level = [digest(*level[k:k + 8]) for k in range(0, len(level), 8)]
    return level[0], paths


def expected(docs: list) -> dict:
    langs = sorted({r.lang for r in docs}, key=lambda x: (x is not None, (x or "").encode()))
    parts = []
    for lang in langs:
        rows = sorted((r for r in docs if r.lang == lang), key=lambda r: r.doc_id)
        parts.append((rows, *tree([leaf(r, r.text) for r in rows])))
    root, above = tree([p[1] for p in parts])
    out = {}
    for (rows, subroot, paths), rest in zip(parts, above):
        for r, path in zip(rows, paths):
            changed = r.text and crc32(str(r.doc_id).encode()) % 3 == 0
            folded = leaf(r, r.text.translate(UPPER) if changed else r.text)
            for a, b in path + rest:
                folded = digest(a, folded, b)
            out[r.doc_id] = (leaf(r, r.text), subroot, root, digest(*(a + b for a, b in path + rest)), folded, folded == root)
    return out


def check(spark, docs, folder) -> list:
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = manifest.document_manifest(spark, folder).collect()
    want = expected(docs.collect()) if rows else {}
    assert len(rows) == docs.count() and {r.doc_id: tuple(r)[1:] for r in rows} == want
    return rows


def test_given_documents(spark, sf0001, tmp_path):
    rows = check(spark, spark.read.parquet(f"{sf0001}/documents.parquet").repartition(5), str(tmp_path / "given"))
    assert 0 < sum(r.verified for r in rows) < len(rows)


@pytest.mark.parametrize("lang", ["null", "cast(doc_id as string)", "if(doc_id % 2 = 0, null, if(doc_id % 3 = 0, '', 'é'))"])
def test_odd_documents(spark, tmp_path, lang):
    odd = odd_documents(spark).selectExpr("doc_id", "text", f"cast({lang} as string) lang", "nullif(key, 'zz') source", "if(doc_id = 3, null, 7) n_chars", "1 place", "'' tree", "2 size")
    check(spark, odd, str(tmp_path / "odd"))
    check(spark, odd.limit(1), str(tmp_path / "one"))
    check(spark, odd.limit(0), str(tmp_path / "none"))


def test_many_rounds_and_repeated_rows(spark):
    leaves = [(lang, k, digest(lang, str(k))) for lang, n in (("a", 700), ("b", 9), ("c", 1)) for k in range(n)] + [("b", 3, digest("b", "3"))]
    rows, root = manifest.proofs(spark.createDataFrame(leaves, "tree string, key long, digest string").repartition(7), levels=1)
    found = rows.withColumn("top", manifest.proof_root(F.col("digest"), F.col("path"))).collect()
    tops = [tree([d for x, _, d in sorted(leaves) if x == lang])[0] for lang in "abc"]
    assert len(found) == len(leaves) and {r.top for r in found} == {root} == {tree(tops)[0]} and {r.subroot for r in found} == set(tops)
