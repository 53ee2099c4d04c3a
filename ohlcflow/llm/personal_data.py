"""Personal data by weak supervision.

Fixed patterns find e-mail and IP addresses, payment cards and international
phone numbers.  Further number-like strings are candidates, on which three
labelers vote or abstain: one by the number's format, one by a gazetteer of
calling codes, one by cue words before it.  Expectation-maximisation over the
counts of all vote patterns estimates how reliable each labeler is, and a span
classifier is fitted to the resulting probabilities.  It decides on every
candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.llm.spans import SPANS, apart, count_of, listed, span
from ohlcflow.llm.staging import staged

KINDS = ["email", "ip", "card", "phone", "number"]
CONTEXT_CHARS = 40
#: Features of a candidate: the three votes (-1: abstains), digits (up to 20), groups of digits (up to 6).
FEATURES = ["by_format", "by_code", "by_context", "digits", "groups"]

#: All assigned international calling codes, those of satellite and other worldwide services included.
CALLING_CODES = ("1 7 20 211 212 213 216 218 220 221 222 223 224 225 226 227 228 229 230 231 232 233 234 235 236 237 238 239 240 241 242 243 244 "
                 "245 246 247 248 249 250 251 252 253 254 255 256 257 258 260 261 262 263 264 265 266 267 268 269 27 290 291 297 298 299 "
                 "30 31 32 33 34 350 351 352 353 354 355 356 357 358 359 36 370 371 372 373 374 375 376 377 378 379 380 381 382 383 385 386 387 389 39 "
                 "40 41 420 421 423 43 44 45 46 47 48 49 500 501 502 503 504 505 506 507 508 509 51 52 53 54 55 56 57 58 "
                 "590 591 592 593 594 595 596 597 598 599 60 61 62 63 64 65 66 670 672 673 674 675 676 677 678 679 680 681 682 683 685 686 687 688 "
                 "689 690 691 692 800 808 81 82 84 850 852 853 855 856 86 870 878 880 881 882 883 886 888 90 91 92 93 94 95 "
                 "960 961 962 963 964 965 966 967 968 970 971 972 973 974 975 976 977 979 98 992 993 994 995 996 998").split()
PERSONAL_CUES = "phone tel telephone telefon téléphone teléfono mobile handy call fax contact card visa account iban ssn passport".split()
OTHER_CUES = "version page isbn issn issue order invoice license section chapter id no build release".split()

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<![0-9A-Za-z])(?:\+|\()?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?![0-9A-Za-z])")
_DIGIT = re.compile("[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """E-mail addresses, each from the first character that can belong to it."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        free = match.end() if match else at + 1
        if match:
            found.append((start, free))
        at = text.find("@", free)
    return found


def find_patterns(text: str) -> list[dict[str, int]]:
    """The spans of the fixed patterns."""
    found = [span(start, 0, end) for start, end in find_emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(span(m.start(), 3, m.end()))
    return found


def label(text: str, start: int, end: int) -> dict[str, int]:
    """The features of the number at ``start`` to ``end``; votes are 1 for personal, 0 for not, -1 to abstain."""
    number = text[start:end]
    digits, groups = _digits(number), re.findall("[0-9]+", number)
    if len(groups) == 1:
        by_format = int(luhn(digits)) if 12 <= len(digits) <= 19 else -1
    else:
        by_format = int(7 <= len(digits) <= 19 and all(2 <= len(group) <= 5 for group in groups[1:]))
    abroad = digits if number[0] == "+" else digits[2:] if digits.startswith("00") else ""
    by_code = int(any(abroad.startswith(code) for code in CALLING_CODES)) if abroad else -1
    cues = re.findall(r"[^\W\d_]+", text[max(0, start - CONTEXT_CHARS):start].lower())
    cue = next((word for word in reversed(cues) if word in PERSONAL_CUES or word in OTHER_CUES), None)
    by_context = -1 if cue is None else int(cue in PERSONAL_CUES)
    return dict(zip(FEATURES, (by_format, by_code, by_context, min(20, len(digits)), min(6, len(groups)))))


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that the spans of each vote pattern are personal data, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` how
    many spans have the pattern.  Labelers start out right four times in five.
    """
    right = np.full((2, votes.shape[1]), 0.8)  # for other and for personal spans
    prior = 0.5
    for _ in range(rounds):
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for j in range(votes.shape[1]):
            odds += np.where(votes[:, j] == 1, np.log(right[1, j] / (1 - right[0, j])),
                             np.where(votes[:, j] == 0, np.log((1 - right[1, j]) / right[0, j]), 0.0))
        personal = 1 / (1 + np.exp(-odds))
        prior = float(np.clip((counts * personal).sum() / counts.sum(), 0.01, 0.99))
        for j in range(votes.shape[1]):
            for truth, share in ((0, 1 - personal), (1, personal)):
                weight = counts * share * (votes[:, j] >= 0)
                agreed = (weight * (votes[:, j] == truth)).sum()
                # Ten votes of a labeler that is right four times in five keep rare ones in place.
                right[truth, j] = (agreed + 8) / (weight.sum() + 10)
    return personal


def _design(features: np.ndarray) -> np.ndarray:
    votes = [features[:, j] == vote for j in range(3) for vote in (0, 1)]
    return np.column_stack([np.ones(len(features)), *votes, features[:, 3] / 20, features[:, 4] / 6]).astype(float)


def fit_classifier(features: np.ndarray, personal: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method with a small ridge."""
    x, share = _design(features), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (personal - p)) - 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` per row: what the fixed patterns find, and that with the numbers the classifier adds.

    Null and empty texts have no spans.  Repeated rows give equal rows.
    """
    ship_package()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bases, seen = [], []
            for text in frame["text"]:
                base = find_patterns(text)
                numbers = [span(m.start(), 4, m.end()) for m in _CANDIDATE.finditer(text)] if _DIGIT.search(text) else []
                numbers = apart(numbers, base)
                bases.append(base)
                seen.append([s | label(text, s["start"], s["end"]) for s in [*numbers, *(b for b in base if b["kind"] >= 2)]])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "base": bases, "seen": seen})

    columns = ",".join(f"{name}:int" for name in ["start", "kind", "end", *FEATURES])
    scanned = staged(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
            scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {SPANS}, seen array<struct<{columns}>>"),
        "personal-candidates")
    # As many rows as there are combinations of features: 3 * 3 * 3 * 20 * 6 at most.
    combinations = scanned.select(F.inline("seen")).groupBy(*FEATURES).agg(F.count("*").alias("n")).orderBy(*FEATURES).collect()
    if not combinations:
        return scanned.select("doc_id", "base", F.col("base").alias("spans"))
    table = np.array([list(row) for row in combinations], float)
    features, counts = table[:, :5], table[:, 5]
    patterns, pattern = np.unique(features[:, :3], axis=0, return_inverse=True)
    personal = estimate_reliability(patterns, np.bincount(pattern.ravel(), counts))[pattern.ravel()]
    weights = fit_classifier(features, personal, counts).tolist()

    def is_personal(s):
        votes = [(s[name] == vote).cast("double") for name in FEATURES[:3] for vote in (0, 1)]
        terms = [F.lit(1.0), *votes, s["digits"] / 20, s["groups"] / 6]
        return sum(w * term for w, term in zip(weights, terms)) > 0

    added = F.transform(F.filter("seen", lambda s: (s["kind"] == 4) & is_personal(s)),
                        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return scanned.select("doc_id", "base", F.concat("base", added).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    base = F.col("base")
    return scan_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", *[count_of(base, i).alias(f"n_{name}") for i, name in enumerate(KINDS[:4])],
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed(F.col("spans"), KINDS).alias("spans"))
