"""Secret scan: fixed patterns, and an inferred grammar for credentials that no pattern names.

The values found by the fixed patterns are labelled credentials.  Their formats
(strings of character classes) form a prefix tree, whose states are merged while
their continuations are statistically compatible.  The result is a probabilistic
automaton.  It scores every credential-like string of the corpus, those found by
the patterns included, and others as likely as the labelled ones are added.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.llm.spans import apart, count_of, listed, span
from ohlcflow.llm.staging import staged

KINDS = ["assign", "access", "hex", "format"]
#: The automaton is fitted on so many distinct formats at most, chosen by their hash.
MAX_LABELLED = 2000
#: Longer formats are scored, but not learned from.
MAX_LEARNED_CHARS = 256
#: Confidence of the test that keeps two states apart.
ALPHA = 0.05
#: Share of labelled formats that the likelihood threshold admits.
ADMITTED = 0.9
UNSEEN = 1e-4

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=@-])")
_CLASSES = str.maketrans(
    {c: "0" for c in "0123456789"} | {c: "f" for c in "abcdef"} | {c: "z" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def find_patterns(text: str) -> tuple[list[dict[str, int]], list[str]]:
    """The spans of the fixed patterns, and the format of the value in each."""
    found, formats = [], []
    lower = text.lower()
    for match in _ASSIGN.finditer(text) if any(word in lower for word in _KEYWORDS) else ():
        if len(match[2]) >= 6:
            found.append(span(match.start(), 0, match.end()))
            formats.append(match[2].translate(_CLASSES))
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for match in pattern.finditer(text):
            found.append(span(match.start(), kind, match.end()))
            formats.append(match[0].translate(_CLASSES))
    return found, formats


def find_candidates(text: str, found: list[dict[str, int]]) -> tuple[list[dict[str, int]], list[str]]:
    """Other strings of 16 or more credential characters with a letter and a digit, and their formats."""
    others = apart([span(m.start(), 3, m.end()) for m in _CANDIDATE.finditer(text)
                    if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])], found)
    return others, [text[s["start"]:s["end"]].translate(_CLASSES) for s in others]


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states of their prefix tree."""

    def __init__(self, strings: list[str], alpha: float = ALPHA):
        self.visits, self.ends, self.next, self.counts = [0], [0], [{}], [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for string in strings:
            state = 0
            self.visits[0] += 1
            for symbol in string:
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.visits)
                    self.visits.append(0)
                    self.ends.append(0)
                    self.next.append({})
                    self.counts.append({})
                state = self.next[state][symbol]
                self.visits[state] += 1
            self.ends[state] += 1
        settled = [0]
        waiting = [(0, symbol) for symbol in sorted(self.next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.next[parent][symbol]
            if state in settled:
                continue
            into = next((s for s in settled if self._compatible(s, state)), None)
            if into is None:
                settled.append(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = into
                self._merge(into, state)
                known = set(waiting)
                waiting += [(s, x) for s in settled for x in sorted(self.next[s])
                            if self.next[s][x] not in settled and (s, x) not in known]

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            apart = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > apart:
                return False
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > apart:
                    return False
                if symbol in self.next[a] and symbol in self.next[b] and self.next[a][symbol] != self.next[b][symbol]:
                    if a != self.next[a][symbol]:
                        pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _merge(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.visits[into] += self.visits[state]
            self.ends[into] += self.ends[state]
            for symbol, n in self.counts[state].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + n
                target = self.next[state][symbol]
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], target))
                else:
                    self.next[into][symbol] = target

    def score(self, string: str) -> float:
        """Mean log-likelihood of a symbol of ``string``; unseen continuations get a small probability."""
        state, total = 0, 0.0
        for symbol in string:
            n = self.counts[state].get(symbol, 0)
            total += math.log(n / self.visits[state] if n else UNSEEN)
            state = self.next[state].get(symbol, 0)
        return total / max(1, len(string))


def scan_secrets(docs: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, base, spans, likelihoods`` per row.

    ``base`` is what the fixed patterns find, ``spans`` that and the strings that
    the automaton adds, both by start.  ``likelihoods`` has the automaton's mean
    log-likelihood of a character for each of ``spans``: a low one marks a value
    unlike the other credentials, such as a placeholder.  Null and empty texts
    have no spans.  Repeated rows give equal rows.  Values never leave the scan,
    only their formats do.
    """
    ship_package()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                base, formats = find_patterns(text)
                others, other_formats = find_candidates(text, base)
                strings = [s | {"format": f} for s, f in zip([*base, *others], [*formats, *other_formats])]
                rows.append(sorted(strings, key=lambda s: (s["start"], s["kind"])))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "strings": rows})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
            scan, f"doc_id {id_type}, strings array<struct<start:int,kind:int,end:int,format:string>>"), "secret-candidates")
    labelled = (scanned.select(F.inline("strings")).where((F.col("kind") < 3) & (F.length("format") <= MAX_LEARNED_CHARS))
                .select("format").distinct().orderBy(F.xxhash64("format"), "format").limit(max_labelled))
    automaton = Automaton(formats := [row["format"] for row in labelled.collect()])
    scores = sorted(map(automaton.score, formats))
    threshold = scores[int(len(scores) * (1 - ADMITTED))] if scores else math.inf

    @F.pandas_udf("array<double>")
    def score(formats: pd.Series) -> pd.Series:
        return formats.map(lambda formats: [automaton.score(f) for f in formats])

    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    scored = F.transform("strings", lambda s, i: F.struct(place(s).alias("span"), F.get("scores", i).alias("score")))
    is_secret = lambda s: (s["span"]["kind"] < 3) | (s["score"] >= threshold)
    found = scanned.withColumn("scores", score(F.col("strings.format"))).select("doc_id", F.filter(scored, is_secret).alias("found"))
    return found.select("doc_id", F.filter("found.span", lambda s: s["kind"] < 3).alias("base"), F.col("found.span").alias("spans"),
                        F.col("found.score").alias("likelihoods"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, and how likely the format of each is among them."""
    base = F.col("base")
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", *[count_of(base, i).alias(f"n_{name}") for i, name in enumerate(KINDS[:3])],
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed(F.col("spans"), KINDS).alias("spans"), "likelihoods")
