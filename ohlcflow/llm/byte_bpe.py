"""Byte-level BPE: texts to token ids and back, with the ranks of a published vocabulary.

A text is cut into words by the vocabulary's split pattern.  The bytes of each
distinct word are merged pair by pair, always the pair of lowest rank, and its
ids are then looked up for every further occurrence.  Decoding concatenates the
bytes that the ids stand for.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package

#: The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a Python worker remembers at a time, with the space before them and without.
MAX_KNOWN_WORDS = 800_000
#: Rows that a Python worker encodes at a time. Their ids take more memory than their texts.
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ids by their bytes, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: of all neighbouring parts, the pair of lowest rank is merged first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))  # of the part that starts at i; 0 once merged into another
    before = list(range(-1, n))  # start of the part that ends at i
    pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, i, j = heappop(pairs)
        middle = end[i]
        if not middle or middle == n or end[middle] != j:
            continue
        end[i], end[middle], before[j] = j, 0, i
        if j < n and (rank := ranks.get(word[i:end[j]])) is not None:
            heappush(pairs, (rank, i, end[j]))
        if i and (rank := ranks.get(word[before[i]:j])) is not None:
            heappush(pairs, (rank, before[i], j))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


class _Known(dict):
    """Packed ids of distinct strings, made on first use."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        self[key] = packed = self.make(key)
        return packed


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function from a text to its ids, packed as little-endian unsigned 32-bit integers."""
    split = regex.compile(PATTERN)

    def merged(word: str) -> bytes:
        return np.array(merge_word(word.encode(), ranks), "<u4").tobytes()

    def after_space(part: str) -> bytes:
        first, *rest = split.findall(" " + part)
        # The first word takes the space; if others follow, it is remembered as a part of its own.
        return b"".join([spaced[first[1:]], *[words[word] for word in rest]]) if rest else merged(first)

    words = _Known(merged)
    # The pattern always cuts before a single space between other characters.
    spaced = _Known(after_space)
    cut = re.compile(r"(?<=\S) (?=\S)")

    def encode(text: str) -> bytes:
        first, *rest = cut.split(text)
        return b"".join([*[words[word] for word in split.findall(first)], *[spaced[part] for part in rest]])

    return encode


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: Callable[[str], bytes], keep_text: bool) -> Iterator[pa.RecordBatch]:
    """``doc_id, tokens, ids`` of ``doc_id, text``, with the ``text`` if it is kept, in batches of at most ``ROWS_AT_ONCE`` rows."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            ids = [encoder(text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            texts = [batch.column("text")] if keep_text else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens, pa.array(ids, pa.binary()), *texts],
                                             ["doc_id", "tokens", "ids", "text"][:3 + keep_text])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep_text: bool = False) -> DataFrame:
    """``doc_id``, ``tokens`` (the token ids) and ``ids`` (the same as little-endian unsigned 32-bit integers) of every row.

    ``keep_text`` adds the encoded ``text``.

    Null texts count as empty and have no ids.  Repeated rows are encoded alike
    and all kept; other columns are ignored.
    """
    ship_package()
    # As large as the vocabulary file. A Python worker keeps the value for all its tasks, and with it the words encoded so far.
    kept = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encode" not in kept.value:
            kept.value["encode"] = text_encoder(kept.value["ranks"])
        return encode_batches(batches, kept.value["encode"], keep_text)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, tokens array<int>, ids binary" + ", text string" * keep_text)


def decode_tokens(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The UTF-8 bytes of an array of token ids."""
    pieces = [token.hex() for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(tokens, lambda token: F.get(table, token)), ""))


def byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, and the hashes of its ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_tokens(F.col("tokens"), ranks), 256).alias("decoded_sha256"))
