"""Small corpora for the tests. All texts, credentials, addresses and numbers in these tests are made up."""

from __future__ import annotations

import random
import re

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
SCHEMA = "doc_id long, text string, bits string, n_lines string, score string, size string"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def documents(spark, texts, first_id=0):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(first_id + i, text, "b", "l", "s", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(n, seed):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice(["ka", "lo", "mi", "ter", "Sun", "é", "x"]) for _ in range(chosen.randint(1, 4))) for _ in range(n))


#: Null, empty, blank, short, odd white space, letters outside ASCII, a long text and repeated texts.
ODD = [None, "", " \n\t ", "one", "One two  THREE\x0bfour", "Éa İb ſc straße 日本語 😀", "a\n\nA \n b", prose(30_000, 1), "same text here", "same text here"]
