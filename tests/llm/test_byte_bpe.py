"""Byte-level encoding against the tiktoken library, on texts made up for these tests."""

import hashlib
import os
import random

import pytest
import tiktoken

from recsift.llm import byte_bpe

TEXTS = [None, "", " ", "a", "It's  2027,\n\tdon't <|endoftext|>  ", "é🙂漢字   x ٣٤½", "ab" * 3000 + " " * 500 + "y", "x" * 65, "\x00\x1c\x85﻿", "a", "a"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


def test_ids_and_round_trip_match_the_library(spark, path, library):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string")
    rows = docs.withColumn("found", byte_bpe.encode(docs["text"], spark, path)).withColumn("back", byte_bpe.decode("found", spark, path)).collect()
    assert {r.doc_id: r.found for r in rows} == {k: library.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.back) for r in rows} == {k: (t or "").encode() for k, t in enumerate(TEXTS)}


def test_unknown_ids_and_null_arrays_decode_to_nothing(spark, path):
    rows = spark.createDataFrame([(1, [-1, 64, 10**6]), (2, None), (3, [])], "k int, ids array<int>")
    found = {r.k: bytes(r.b) for r in rows.select("k", byte_bpe.decode("ids", spark, path).alias("b")).collect()}
    assert found == {1: b"a", 2: b"", 3: b""}
    assert rows.limit(0).select(byte_bpe.decode("ids", spark, path)).collect() == []


def test_one_tree_and_many_trees_merge_alike(path, library):
    random.seed(3)
    ranks = byte_bpe.read_ranks(path)
    pieces = ["".join(random.choices("aehinstéß", k=random.randint(1, 60))) for _ in range(400)]
    wanted = [library.encode_ordinary(p) for p in pieces]
    assert [byte_bpe.merge(p.encode(), ranks) for p in pieces] == wanted
    assert [list(memoryview(ids).cast("i")) for ids in byte_bpe.Merger(ranks).encode([p.encode() for p in pieces])] == wanted


def test_document_columns(spark, data_root, path, library):
    tables = os.path.join(data_root, "odd")
    found = {r.doc_id: r for r in byte_bpe.encode_document_bytes(spark, tables).collect()}
    sha = lambda b: hashlib.sha256(b).hexdigest()
    for doc in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = library.encode_ordinary(doc.text or "")
        assert tuple(found[doc.doc_id])[1:] == (len(ids), sha(" ".join(map(str, ids)).encode()), sha((doc.text or "").encode()))
