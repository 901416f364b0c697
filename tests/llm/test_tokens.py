"""Encoding, token files and packing, against direct encoding of every text."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from registrar.llm import jobs, packing
from registrar.llm.encoding import TextEncoder
from registrar.llm.packing import fill_windows, pack_documents
from registrar.llm.token_files import SequenceFile, read_documents, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
# Made-up texts with everything that could make a word depend on its neighbours.
ODD = [None, "", " \n\t", "It's the CAT'S, isn't it?", "été, É!", "ΣΑΣ Σ, İstanbul", "a b c\x1cd",
       "<|endoftext|> a<|startoftext|>b", "x1y22 ½ ²³ №5", "日本語、テスト。", "á, ́b", "ß ẞ ŉ ǅ", "1.5,2;3 $$$ ###a",
       "don't'll '' 's", "\x85 x﻿y", "ª º ÷ × µ ÿ Ÿ", "word " * 30_000, "q" * 40_000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_library(name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    encode = TextEncoder(os.path.join(FOLDER, name))
    assert (encode.words is not None) == name.startswith("word")
    for text in ODD:
        assert encode.encode(text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, sf001, plain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-k, t) for k, t in enumerate(ODD, 1)], docs.schema))
    files = write_token_files(docs, WORDS, end=1)
    found = {r.doc_id: tuple(r)[1:] for r in read_documents(files).collect()}
    start = 0
    for row in sorted(docs.collect()):
        ids = [*plain(row.text), 1]
        assert found.pop(row.doc_id) == (start, len(ids), crc(ids))
        start += len(ids)
    assert not found
    first = min(files.collect(), key=lambda r: r.first_token)
    ids, mask = SequenceFile(f"{first.folder}/tokens-{first.name}").sequence(0)
    assert len(ids) == len(mask) == 2048


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, id int, ids string, route int"
    none = spark.createDataFrame([], schema)
    assert read_documents(write_token_files(none, WORDS, end=1)).count() == 0
    assert pack_documents(none, WORDS, end=2).count() == 0
    rows = [(1, "b", 0, "", 0), (1, "a", 0, "", 0), (1, "a", 0, "", 0), (None, "c", 0, "", 0)]
    docs = spark.createDataFrame(rows, schema)
    assert read_documents(write_token_files(docs, WORDS, end=1)).count() == 4
    assert sum(r.length for r in pack_documents(docs, WORDS, end=2).collect()) == 8


def test_packing_keeps_every_id_once(spark, sf001, plain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-k, t) for k, t in enumerate(ODD, 1)], docs.schema))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, WORDS, end=2).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length > 0
    for doc in docs.collect():
        own = sorted(pieces.pop(doc.doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), dtype="<u4").tolist()
        assert ids == [*plain(doc.text), 2] and own[0].doc_tokens == len(ids)
    assert not pieces
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_neighbours_share_words():
    topics = [np.array([t * 10 + k for k in range(8)] * 2, dtype=np.uint16) for t in (0, 1, 2, 3) * 4]
    idf = np.ones(100)
    for pieces in fill_windows(topics, idf, 16.0, window=64):
        assert len({doc % 4 for doc, _, _ in pieces}) == 1


def test_neighbours_share_any_words_of_long_documents():
    # Only the seed has the rarest words; the last document shares its other ones.
    docs = [np.arange(100, dtype=np.uint16), np.arange(200, 300, dtype=np.uint16), np.arange(40, 140, dtype=np.uint16)]
    idf = np.where(np.arange(300) < 40, 5.0, 1.0)
    assert [doc for doc, _, _ in next(fill_windows(docs, idf, 100.0, window=200))] == [0, 2]


def test_packing_job_reads_checksums_from_the_ids(spark, sf0001, monkeypatch):
    made = []
    monkeypatch.setattr(packing, "pack_documents", lambda *a, **k: made.append(pack_documents(*a, **k)) or made[0])
    found = jobs.pack_documents(spark, sf0001).select("doc_id", "start", "ids_crc32").collect()
    expected = [(r.doc_id, r.start, zlib.crc32(r.ids)) for r in made[0].collect()]
    assert sorted(map(tuple, found)) == sorted(expected)
