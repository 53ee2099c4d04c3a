"""Token-id files compressed by a grammar, in document order.

A file holds blocks of consecutive documents.  Within a block, pairs of
neighbouring ids that occur often are replaced by new symbols, again and again,
so that symbols come to stand for longer and longer runs.  A block stores its
rules and, through them, how many ids each symbol expands to; so a reader can
seek to any id without expanding those before it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ohlcflow.functions.shipping import ship_package
from ohlcflow.sources.storage import shared_dir

END_ID = 2
#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1_000_000
#: The first rounds replace pairs that occur at least once in so many symbols.
FIRST_SHARE = 4000
#: Rarer pairs follow when a round shortens the block by less than this share.
LEAST_GAIN = 0.01
MAX_KNOWN_WORDS = 1_000_000
#: Each distinct word of so many texts is looked up once.
TEXTS_AT_ONCE = 3000
BLOCK_SCHEMA = "part int, block int, n_ids long, doc_ids array<long>, n_tokens array<long>, vocabulary int, rules binary, symbols binary"

_HASH_BITS = 18
_HASH_FACTORS = np.array([2654435769, 2246822519], np.uint32)
_MARKS = ".,!?;:|%$&#*"


def _numbered(left: np.ndarray, right: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs in ascending order, each as ``left << 32 | right``, and the number of each place's pair among them."""
    bits, places = int(n_symbols).bit_length(), len(left).bit_length()
    if 2 * bits + places < 64:  # numbers that also hold the place sort much faster than an index of places
        packed = np.sort((left << bits | right) << places | np.arange(len(left)))
        order, pairs = packed & (1 << places) - 1, packed >> places
        pairs = pairs >> bits << 32 | pairs & (1 << bits) - 1
    else:
        pairs = left << 32 | right
        order = np.argsort(pairs)
        pairs = pairs[order]
    is_first = np.diff(pairs, prepend=-1) != 0
    number = np.empty(len(left), np.int64)
    number[order] = np.cumsum(is_first) - 1
    return pairs[is_first], number


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """``rules, symbols``: symbol ``vocabulary + i`` stands for the pair ``rules[i]``.

    Pairs are replaced, frequent ones first, until none occurs twice. No rule
    begins with ``END_ID``, so symbols never reach past a document.
    """
    symbols, rules, n_rules = ids.astype(np.int32), [], 0
    least = max(2, len(symbols) // FIRST_SHARE)
    # How often the pair that begins at each place occurs, at most.  Only pairs with new symbols are
    # counted anew: others can't have become more frequent.
    unknown = len(symbols)
    bounds = np.where(symbols == END_ID, 0, unknown).astype(np.int32)
    while True:
        before = len(symbols)
        at = np.flatnonzero(bounds[:-1] >= least)
        # Counts of hashes are cheap and never too low; only pairs that pass them are sorted.
        hashes = symbols.view(np.uint32)[at] * _HASH_FACTORS[0] + symbols.view(np.uint32)[at + 1] * _HASH_FACTORS[1]
        slots = (hashes >> np.uint32(32 - _HASH_BITS)).astype(np.intp)
        bounds[at] = bound = np.bincount(slots, minlength=1 << _HASH_BITS).astype(np.int32)[slots]
        at = at[bound >= least]
        found, pair = _numbered(symbols[at].astype(np.int64), symbols[at + 1], vocabulary + n_rules)
        # In a run of one id the places of its pair overlap; every second one counts.
        counts = np.ones(len(at), bool)
        same = np.flatnonzero(symbols[at] == symbols[at + 1])
        starts = np.flatnonzero(np.diff(at[same], prepend=-2) != 1)
        counts[same] = (np.arange(len(same)) - np.repeat(starts, np.diff(starts, append=len(same)))) % 2 == 0
        count = np.bincount(pair[counts], minlength=len(found))
        bounds[at] = count[pair]
        counts &= count[pair] >= least
        at, pair = at[counts], pair[counts]
        # Of places that overlap, the one with the most frequent pair is replaced.
        rank = count[pair] * (len(found) + 1) + pair
        apart, rises, wins = np.diff(at) != 1, np.diff(rank) > 0, np.ones(len(at), bool)
        wins[1:] &= apart | rises
        wins[:-1] &= apart | ~rises
        at, pair = at[wins], pair[wins]
        used = np.bincount(pair, minlength=len(found)) >= 2
        at, pair = at[used[pair]], pair[used[pair]]
        if len(at):
            bounds[at - 1] = np.where(symbols[at - 1] == END_ID, 0, unknown)
            bounds[at] = unknown
            symbols[at] = (vocabulary + n_rules - 1 + np.cumsum(used))[pair]
            stays = np.ones(before, bool)
            stays[at + 1] = False
            symbols, bounds = symbols[stays], bounds[stays]
            rules.append(np.stack([found[used] >> 32, found[used] & 0xFFFFFFFF], 1))
            n_rules += len(rules[-1])
        elif least == 2:
            return np.concatenate([np.zeros((0, 2), np.int64), *rules]), symbols.astype(np.int64)
        if before - len(symbols) < LEAST_GAIN * before:
            least = max(2, least // 4)


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    lengths = [1] * vocabulary
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    return np.array(lengths, np.int64)


def _joined_runs(table: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of ``table`` with the numbers ``chosen``, one after the other; run i has ``lengths[i]`` items from ``offsets[i]``."""
    sizes = lengths[chosen]
    ends = np.cumsum(sizes)
    return table[np.repeat(offsets[chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def expand(rules: np.ndarray, symbols: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    runs = np.arange(vocabulary, dtype="<u4").view("V4").tolist()
    for left, right in rules.tolist():
        runs.append(runs[left] + runs[right])
    lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // 4
    return _joined_runs(np.frombuffer(b"".join(runs), "<u4"), np.cumsum(lengths) - lengths, lengths, symbols)


def read_ids(block: pd.Series, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that cover them."""
    rules, symbols = _unpack(block)
    ends = np.cumsum(expansion_lengths(rules, block["vocabulary"])[symbols])
    first, last = np.searchsorted(ends, [start, stop - 1], "right")
    before = int(ends[first - 1]) if first else 0
    return expand(rules, symbols[first:last + 1], block["vocabulary"])[start - before:stop - before]


def _pack(rules: np.ndarray, symbols: np.ndarray, vocabulary: int) -> dict:
    kind = "<u2" if vocabulary + len(rules) <= 1 << 16 else "<u4"
    return {"rules": rules.astype("<u4").tobytes(), "symbols": symbols.astype(kind).tobytes()}


def _unpack(block: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    rules = np.frombuffer(block["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    kind = "<u2" if block["vocabulary"] + len(rules) <= 1 << 16 else "<u4"
    return rules, np.frombuffer(block["symbols"], kind).astype(np.int64)


def text_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, packed as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and encodes the words between it one by
    one, so every distinct word is encoded once.  Closing marks are looked up
    apart from the letters before them, and ASCII letters in lower case, as the
    tokenizer separates and lower-cases them itself.  Words of letters alone are
    encoded many at a time where the vocabulary marks the tokens that end a word.
    """
    suffix = tokenizer.model.end_of_word_suffix
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
    known: dict[str, bytes] = {}
    pieces: dict[str, bytes] = {}

    def encode_pieces(new: list[str]) -> None:
        others = []
        letters = [piece for piece in new if suffix and piece.isalpha()]
        for start in range(0, len(letters), 1000):
            some = letters[start:start + 1000]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(closes[ids]) + 4).tolist()
            if len(ends) == len(some):
                packed = ids.tobytes()
                pieces.update(zip(some, [packed[a:b] for a, b in zip([0, *ends], ends)]))
            else:  # the tokenizer splits one of them further
                others += some
        others += [piece for piece in new if not (suffix and piece.isalpha())]
        found = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        pieces.update(zip(others, [array("I", piece.ids).tobytes() for piece in found]))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
            pieces.clear()
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(known.get, distinct))
        words = [word for word, ids in zip(distinct, packed) if ids is None]
        stems = [stem if (stem := word.rstrip(_MARKS))[-1:].lower()[-1:].isalnum() else word for word in words]
        marks = [word[len(stem):] if len(stem) < len(word) else "" for word, stem in zip(words, stems)]
        stems = [stem.lower() if stem.isascii() else stem for stem in stems]
        encode_pieces(list(set(stems).union(marks).difference(pieces)))
        known.update(zip(words, [pieces[stem] + pieces[mark] if mark else pieces[stem] for stem, mark in zip(stems, marks)]))

        if words:
            packed = [known[word] if ids is None else ids for word, ids in zip(distinct, packed)]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        at = coded.indices.to_numpy()
        ids = _joined_runs(np.frombuffer(b"".join(packed), "<u4"), np.cumsum(sizes) - sizes, sizes, at).tobytes()
        word_ends = np.concatenate([[0], np.cumsum(sizes[at])])
        ends = (4 * word_ends[split.offsets.to_numpy()]).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: Tokenizer) -> None:
    """Write the ids of ``docs`` (``doc_id, text``) to ``path``, in ascending id order, each document closed by ``END_ID``.

    Null texts count as empty.  Repeated rows are all kept, side by side.  Rows
    without an id have no place in the order and are left out.
    """
    ship_package()
    # As large as the vocabulary file. A Python worker keeps the value for all its tasks, and with it the encoder and the words encoded so far.
    kept = docs.sparkSession.sparkContext.broadcast({"model": tokenizer.to_str()})
    vocabulary = max(tokenizer.get_vocab_size(), END_ID + 1)

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encode" not in kept.value:
            kept.value["encode"] = text_encoder(Tokenizer.from_str(kept.value["model"]))
        encode = kept.value["encode"]
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids: list = []
        held: list[bytes] = []

        def block(number: int) -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            rules, symbols = compress(ids, vocabulary)
            return pd.DataFrame([{
                "part": part, "block": number, "n_ids": len(ids), "doc_ids": doc_ids,
                "n_tokens": [len(x) // 4 for x in held], "vocabulary": vocabulary} | _pack(rules, symbols, vocabulary)])

        size = number = 0
        for frame in frames:
            part = int(frame["part"].iloc[0]) if len(frame) else -1
            texts = frame["text"].tolist()
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                stop = start + TEXTS_AT_ONCE
                for doc_id, ids in zip(frame["doc_id"].iloc[start:stop].tolist(), encode(texts[start:stop])):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(held[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield block(number)
                        doc_ids, held, size, number = [], [], 0, number + 1
        if held:
            yield block(number)

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    ship_package()
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    # One row per written part: as many as shuffle partitions, whatever the data.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = (Window.unboundedPreceding, -1)
    earlier_parts = F.sum("ids").over(Window.orderBy("part").rowsBetween(*before))
    earlier_blocks = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before))
    starts = (
        sizes.withColumn("in_part", F.coalesce(earlier_blocks, F.lit(0)))
        .join(parts.select("part", F.coalesce(earlier_parts, F.lit(0)).alias("part_start")), "part")
        .select("part", "block", (F.col("part_start") + F.col("in_part")).alias("block_start"))
    )

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, block in frame.iterrows():
                rules, symbols = _unpack(block)
                ids = expand(rules, symbols, block["vocabulary"]).astype("<u4")
                ends = np.cumsum(block["n_tokens"])
                starts = ends - block["n_tokens"]
                yield pd.DataFrame({
                    "part": block["part"], "block": block["block"], "doc_id": block["doc_ids"],
                    "at": starts, "n_tokens": block["n_tokens"],
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]})

    read = blocks.mapInPandas(documents, "part int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return (read.join(starts, ["part", "block"])
            .select("doc_id", (F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files and read back where each document lies."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = f"{shared_dir(spark)}/ohlcflow/token-files/{uuid.uuid4().hex[:12]}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path)
