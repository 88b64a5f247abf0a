"""Encoding, decoding and packing against the tokenizers library itself."""

import os
import random
import zlib
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from churnlens.llm.encoding import encode_documents
from churnlens.llm.packing import best_two_fit, pack_documents
from churnlens.llm.tokens import WordTable


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_texts():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t ", "\r\n", " ", " ", "　", "\x85", "\x1c", "—", "“q”", "the", "The", "it's", "don't", "12", "3.5",
             "é", "é", "́", "你好", "\U0001f600", "<|endoftext|>", "<|startoftext|>", "!!", "...", "'s", "İ", "﻿", "​"]
    return [None, "", " ", "  \n", "word " * 6000] + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(600)]


def test_ids_and_decoded_texts_match_the_tokenizer(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), list(enumerate(made_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as ids").repartition(4)
    for (_, text), r in zip(rows, encode_documents(docs, path).orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert r.ids == ",".join(map(str, ids)) and r.n_tokens == len(ids), repr(text)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False), repr(text)


def test_pieces_and_places(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), list(enumerate(made_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as piece", "0 as packer").repartition(4)
    got = pack_documents(docs, path).collect()
    pieces = {(r.doc_id, r.piece): r for r in got}
    assert len(pieces) == len(got)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            part, r = ids[k:k + 4096], pieces.pop((doc_id, k // 4096))
            assert (r.start, r.length, r.ids_crc32) == (k, len(part), zlib.crc32(array("I", part).tobytes())), repr(text)
    assert not pieces
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096


def test_words_are_encoded_many_at_a_time():
    class Counting:
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    rng, path = random.Random(5), tokenizer_file("word_bpe_49k.json")
    words = ["".join(rng.choices("aeioubdgklmnrstéß", k=8)) for _ in range(20_000)]
    odd = ["İstanbul", "क़लम", "ΟΔΟΣ", "Å", "don't", "x</w>y", "한국어"]
    texts = [None, "", " \x0b", *(" ".join(words[i:i + 500]) + "." for i in range(0, len(words), 500)), *odd, " ".join(odd)]
    tokenizer, table = Tokenizer.from_file(path), WordTable(path)
    table.tokenizer = Counting()
    for text, ids in zip(texts, table.encode_texts(pa.array(texts)), strict=True):
        assert array("I", ids).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text
    assert table.tokenizer.texts < 1000


def test_two_pieces_replace_the_smallest():
    sequence, _ = best_two_fit(np.array([60, 30, 20, 19]), 100)
    assert sequence.tolist() == [0, 1, 0, 0]
    rng = np.random.default_rng(0)
    lengths = np.minimum(4096, rng.lognormal(6, 1.2, 20_000).astype(int) + 1)
    sequence, _ = best_two_fit(lengths, 4096)
    assert np.bincount(sequence, lengths).max() <= 4096 and sequence.max() + 1 <= -(-lengths.sum() // 4096) + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs).count() == 0 and encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
