"""Collocations: phrases whose words occur together more often than apart.

All parts of a frequent phrase are frequent.  So a first pass over the texts
counts words, the next two count hashes of pairs and triples with frequent parts
only, and the last one counts the phrases that may still be frequent.  Its tasks
count in a shallow trie of word numbers with hash tables as leaves, and hand
whole subtrees on as sorted runs when it grows too large; Spark merges the runs.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.llm.staging import staged

LEAST = 30
TOP = 2000
#: A phrase goes if a longer one covers so many percent of its occurrences.
COVERED = 80
#: Entries of a hash table from which it is split by the next word.
BURST = 4096
#: Phrases and distinct words that a task holds at a time.
MAX_PHRASES = 300_000
MAX_WORDS = 300_000
#: Hashes of phrases that a task sorts and counts at a time.
MAX_KEYS = 2_000_000
#: Bytes of text that a task looks through at a time, at least one text.
CHUNK = 2_000_000
#: Frequent phrases are marked in a table of so many bits, by their hash. A phrase that meets another's mark is only counted in vain.
MARK_BITS = 26

_END = b"."
_TABLE = bytes(b"."[0] if chr(i) in ".,;:!?\n\x0b\x0c\r" else 32 if i == 9 else i + 32 if 65 <= i <= 90 else i for i in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case, and ``_END`` between its pieces."""
    return text.translate(_TABLE).replace(_END, b" . ").split()


def keys_of(hashes: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, from arrays with the hashes of their first words, second words and so on."""
    keys = np.zeros(len(hashes[0]), np.uint64)
    for word in hashes:
        keys = (keys + word) * _ODD
    return keys


def in_marks(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (marks[slot >> 6] >> (slot & 63) & 1).astype(bool)


def word_hash(lang: str, word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode() + b" " + word, digest_size=8).digest(), "little")


class PhraseTrie:
    """Counts of phrases, given as tuples of word numbers."""

    def __init__(self) -> None:
        self.tables: dict[tuple, dict[tuple, int]] = {}  # by the phrases' first word, or first two if that table was split
        self.split: set[int] = set()
        self.size = 0

    def add(self, phrases: Iterable[tuple[tuple, int]]) -> None:
        for phrase, n in phrases:
            depth = 2 if phrase[0] in self.split else 1
            table = self.tables.setdefault(phrase[:depth], {})
            rest = phrase[depth:]
            if rest in table:
                table[rest] += n
                continue
            table[rest] = n
            self.size += 1
            if depth == 1 and len(table) > BURST:
                self.split.add(phrase[0])
                for rest, count in self.tables.pop(phrase[:1]).items():
                    self.tables.setdefault((phrase[0], rest[0]), {})[rest[1:]] = count

    def spill(self, keep: int = 0) -> Iterator[tuple[tuple, int]]:
        """Take out the largest subtrees until ``keep`` phrases are left, each in the order of its phrases."""
        for prefix in sorted(self.tables, key=lambda prefix: -len(self.tables[prefix])):
            if self.size <= keep:
                break
            table = self.tables.pop(prefix)
            self.size -= len(table)
            yield from ((prefix + rest, table[rest]) for rest in sorted(table))


class _Words(dict):
    """Numbers of the words of one language, from 1; ``_END`` has the number 0."""

    def __init__(self, lang: str, words: list[bytes], hashes: list[int]):
        super().__init__({_END: 0})
        self.lang, self.words, self.hashes = lang, words, hashes

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(word_hash(self.lang, word))
        return number


class Numbered:
    """Texts as arrays of word numbers.  Numbers differ between languages."""

    def __init__(self) -> None:
        self.words, self.hashes, self.by_lang = [_END], [0], {}

    def read(self, lang: str, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words and their hashes."""
        numbers = self.by_lang.setdefault(lang, _Words(lang, self.words, self.hashes))
        ids = np.fromiter(map(numbers.__getitem__, split_words(text)), np.int64)
        return ids, np.array(self.hashes, np.uint64)[ids]


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    """``lang, text`` of all rows, with texts of a language joined up to ``CHUNK`` bytes."""
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text.encode())
                size += len(held[-1])
                if size >= CHUNK:
                    yield lang, _END.join(held)
                    held, size = [], 0
            yield lang, _END.join(held)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, phrase, n`` for every word of ``texts`` (``lang, text``)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter[bytes]] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for lang, words in found.items():
                del words[_END]
                if words:
                    yield pd.DataFrame({"lang": lang, "phrase": [word.decode() for word in words], "n": list(words.values())})
            found.clear()

        for lang, text in _chunks(frames):
            found.setdefault(lang, Counter()).update(split_words(text))
            if sum(map(len, found.values())) > MAX_WORDS:
                yield from counted()
        yield from counted()

    return texts.mapInPandas(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def hash_words(words: DataFrame) -> DataFrame:
    """The ``key`` of every word (``lang, phrase``)."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes = np.array([word_hash(lang, word.encode()) for lang, word in zip(frame["lang"], frame["phrase"])], np.uint64)
            yield pd.DataFrame({"key": keys_of([hashes]).view(np.int64)})

    return words.mapInPandas(place, "key long")


def mark(keys: DataFrame) -> np.ndarray:
    """A table of bits in which the places of all ``key`` are set; its size doesn't depend on their number."""
    slot = F.shiftrightunsigned("key", 64 - MARK_BITS)
    cells = (keys.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    table = np.zeros(1 << MARK_BITS - 6, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table


def phrases_in(marks: np.ndarray, ids: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Whether a phrase of ``size`` words that ``marks`` holds begins at each place."""
    n = max(0, len(ids) - size + 1)
    within = np.logical_and.reduce([ids[i:n + i] > 0 for i in range(size)])
    return in_marks(marks, keys_of([hashes[i:n + i] for i in range(size)])) & within


def count_keys(texts: DataFrame, size: int, marks: np.ndarray) -> DataFrame:
    """``key, n`` for phrases of ``size`` words whose parts of one word less are in ``marks``. Phrases with equal hashes are counted together."""
    marked = texts.sparkSession.sparkContext.broadcast(marks)  # of fixed size

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbered, held = Numbered(), [np.zeros(0, np.uint64)]

        def counted() -> Iterator[pd.DataFrame]:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            if len(keys):
                yield pd.DataFrame({"key": keys.view(np.int64), "n": n})
            held.clear()

        for lang, text in _chunks(frames):
            if len(numbered.words) > MAX_WORDS:
                numbered = Numbered()
            ids, hashes = numbered.read(lang, text)
            fits = phrases_in(marked.value, ids, hashes, size - 1)
            at = np.flatnonzero(fits[:-1] & fits[1:])
            held.append(keys_of([hashes[at + i] for i in range(size)]))
            if sum(map(len, held)) > MAX_KEYS:
                yield from counted()
        if held:
            yield from counted()

    return texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """``lang, phrase, n`` for the pairs and triples of words in ``marks``, and for phrases of four words with both triples there."""
    marked = texts.sparkSession.sparkContext.broadcast(marks)  # of fixed size

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbered, tries = Numbered(), {}

        def runs(keep: int) -> Iterator[pd.DataFrame]:
            for lang, trie in tries.items():
                rows = [(lang, b" ".join([numbered.words[i] for i in phrase]).decode(), n) for phrase, n in trie.spill(keep)]
                if rows:
                    yield pd.DataFrame(rows, columns=["lang", "phrase", "n"])

        for lang, text in _chunks(frames):
            if len(numbered.words) > MAX_WORDS:
                yield from runs(0)
                numbered, tries = Numbered(), {}
            ids, hashes = numbered.read(lang, text)
            pairs, triples = (phrases_in(marked.value, ids, hashes, size) for size in (2, 3))
            trie = tries.setdefault(lang, PhraseTrie())
            for size, fits in ((2, pairs), (3, triples), (4, triples[:-1] & triples[1:])):
                at = np.flatnonzero(fits)
                trie.add(Counter(zip(*[ids[at + i].tolist() for i in range(size)])).items())
            if sum(trie.size for trie in tries.values()) > MAX_PHRASES:
                yield from runs(MAX_PHRASES // 2 // len(tries))
        yield from runs(0)

    return texts.mapInPandas(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def find_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Candidates are phrases of two to four words that occur ``least`` times
    (``a``) within pieces between punctuation marks.  Of all ways to cut a
    candidate in two, the one counts for which ``score``, two million times
    ``a`` over the occurrences of both parts (``l + r``), is lowest.  Phrases
    that a longer candidate mostly covers are left out.  ``n`` counts all words
    of the language.  Null and empty texts have no words, a null or missing
    ``lang`` is ``und``, repeated rows count each time, other columns are ignored.
    """
    ship_package()
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")) if "lang" in docs.columns else F.lit("und")
    texts = docs.select(lang.alias("lang"), "text").where("text IS NOT NULL")
    words = staged(count_words(texts), "collocation-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    pairs = staged(count_keys(texts, 2, mark(hash_words(frequent))).where(F.col("n") >= least), "collocation-pairs")
    triples = count_keys(texts, 3, mark(pairs)).where(F.col("n") >= least)
    phrases = staged(count_phrases(texts, mark(pairs.union(triples))).where(F.col("n") >= least), "collocation-phrases")
    candidates = phrases.withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
    counts = frequent.union(phrases)

    # Where a candidate's first k words end, its rest begins.
    joined = lambda start, size: f"array_join(slice(words, {start}, {size}), ' ')"
    cuts = (
        candidates.select("lang", "phrase", "a", F.expr(f"""explode(transform(sequence(1, size(words) - 1), k -> struct(
            k, {joined(1, 'k')} AS first, {joined('k + 1', 'size(words) - k')} AS rest)))""").alias("cut")).select("lang", "phrase", "a", "cut.*")
        .join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (l + r)")))
    scored = cuts.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = (
        candidates.where("size(words) > 2").select("lang", "a", F.expr(f"""explode(flatten(transform(sequence(2, size(words) - 1), length ->
            transform(sequence(1, size(words) - length + 1), start -> {joined('start', 'length')}))))""").alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language among all documents."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
