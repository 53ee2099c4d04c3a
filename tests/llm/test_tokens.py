"""Token ids against the tokenizers' own libraries, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ohlcflow.llm import byte_bpe, token_files
from tests.llm.helpers import ODD, documents

PARTS = [" ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x85", "a", "B", "é", "ß", "İ", "Σ", "1", "²", "'s", "'S", "'re", "...", "!", "<|endoftext|>", "日本", "é", "😀", "'", "ab", "the", "ſ"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    return byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer(folder):
    return Tokenizer.from_file(f"{folder}/word_bpe_49k.json")


def mixed(n):
    chosen = random.Random(4)
    return ["".join(chosen.choice(PARTS) for _ in range(chosen.randint(0, 12))) for _ in range(n)]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_byte_bpe_ids_equal_the_library(ranks):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = byte_bpe.text_encoder(ranks)
    for text in [*mixed(3000), *(t or "" for t in ODD), "a" * 50_000, "abcdefgh" * 5000]:
        assert unpack(encode(text)) == library.encode_ordinary(text), text[:80]


def test_byte_bpe_round_trip(spark, ranks):
    encoded = byte_bpe.encode_texts(documents(spark, ODD), ranks)
    decoded = encoded.select("doc_id", byte_bpe.decode_tokens(F.col("tokens"), ranks).cast("string").alias("text")).orderBy("doc_id")
    assert [r["text"] for r in decoded.collect()] == [t or "" for t in ODD]
    assert byte_bpe.encode_texts(documents(spark, []), ranks).collect() == []


def test_byte_bpe_encodes_few_rows_at_a_time(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "ROWS_AT_ONCE", 100)
    texts = ["the cat, the dog", "", "dog. cat"] * 80
    encode = byte_bpe.text_encoder(ranks)
    given = [pa.RecordBatch.from_pydict({"doc_id": range(n, n + 120), "text": texts[n:n + 120]}) for n in (0, 120)]
    found = list(byte_bpe.encode_batches(iter(given), encode, keep_text=True))
    assert [batch.num_rows for batch in found] == [100, 20, 100, 20]
    rows = pa.Table.from_batches(found).to_pylist()
    assert [(row["doc_id"], row["ids"], row["text"]) for row in rows] == [(i, encode(text), text) for i, text in enumerate(texts)]
    assert all(np.array(row["tokens"], "<u4").tobytes() == row["ids"] for row in rows)


def test_byte_bpe_of_a_table(spark, ranks, tmp_path):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD, *mixed(50)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = byte_bpe.byte_bpe(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        ids = library.encode_ordinary(text or "")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_word_ids_equal_the_library(tokenizer):
    texts = [*mixed(3000), *(t or "" for t in ODD)]
    for text, ids in zip(texts, token_files.text_encoder(tokenizer)(texts)):
        assert unpack(ids) == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_files_keep_order_and_ids(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    texts = [*ODD, *mixed(200)]
    token_files.write_token_files(documents(spark, texts).repartition(5), f"{tmp_path}/ids", tokenizer)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    found = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    assert [r["ids_crc32"] for r in found] == [zlib.crc32(x) for x in ids]
    assert [r["start"] for r in found] == (np.cumsum([len(x) for x in ids]) - [len(x) for x in ids]).tolist()
    token_files.write_token_files(documents(spark, []), f"{tmp_path}/none", tokenizer)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("ids", [[], [5], [2, 2, 2], [7] * 5000, np.random.default_rng(1).zipf(1.3, 20_000) % 300, [3, 4, 5, 6, 2] * 2000])
def test_grammar_round_trip_and_random_access(ids):
    ids = np.array(ids, np.uint32)
    rules, symbols = token_files.compress(ids, 300)
    assert token_files.expand(rules, symbols, 300).tolist() == ids.tolist()
    block = pd.Series({"vocabulary": 300} | token_files._pack(rules, symbols, 300))
    for start in range(0, len(ids) - 7, 997):
        assert token_files.read_ids(block, start, start + 7).tolist() == ids[start:start + 7].tolist()
    assert len(ids) < 1000 or len(symbols) < len(ids)


@pytest.mark.parametrize("n_symbols", [60_000, 1 << 31])
def test_pairs_are_numbered_in_order(n_symbols):
    left, right = np.random.default_rng(3).choice([0, 7, n_symbols - 1], (2, 500))
    found, number = token_files._numbered(left, right.astype(np.int32), n_symbols)
    pairs, expected = np.unique(left << 32 | right, return_inverse=True)
    assert found.tolist() == pairs.tolist() and number.tolist() == expected.tolist()


def test_no_pair_is_left_twice():
    ids = np.random.default_rng(2).zipf(1.2, 30_000) % 300
    _, symbols = token_files.compress(ids.astype(np.uint32), 300)
    places = {}
    for at, pair in enumerate(zip(symbols.tolist(), symbols[1:].tolist())):
        if pair[0] != token_files.END_ID:
            assert at - places.setdefault(pair, at) < 2
