import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from regiostat.llm import packing

ODD = [  # made up for the test
    (1, "Plain words, one after another."), (2, None), (3, ""), (4, "a  b   c\n\n d\t e \n"), (5, " lead and trail "),
    (6, "é è ünï 漢字 \U0001f600 it's we'll 12 345"), (7, "x" * 9000), (8, "word " * 6000), (9, "a\n \nb <|endoftext|> c"),
    (10, "\x1c odd\x85 space here"), (10, "\x1c odd\x85 space here"),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, texts, path, window=packing.WINDOW):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], np.uint32)
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == window or at & (at - 1) == 0 and at < window


def test_odd_texts_round_trip(spark, path):
    docs = spark.createDataFrame([(*r, "x") for r in ODD[:-1]], "doc_id long, text string, length string").coalesce(2)
    check(packing.pack(docs, path).collect(), dict(ODD), path)


def test_added_tokens_keep_their_ids(path):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "<|endoftext|><|endoftext|> x", "a <|endoftext| > b"]  # made up for the test
    got = [np.frombuffer(ids, np.uint32).tolist() for ids in packing.ChunkEncoder(path).encode(texts)]
    assert len(got[0]) == 4 and [ids.count(50256) for ids in got] == [1, 1, 2, 0]


def test_repeated_rows_and_empty_table(spark, path):
    docs = spark.createDataFrame(ODD[-2:], "doc_id long, text string")
    assert packing.pack(docs, path).filter("start = 0").count() == 2
    assert packing.pack(docs.limit(0), path).count() == 0


def test_given_documents(spark, path, sf0001):
    rows = packing.pack_documents(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    check(rows, texts, path)
