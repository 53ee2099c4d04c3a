"""Spelling variants: words that one code point inserted, deleted or replaced turns into a much commoner word.

Two words one edit apart share their first half or their last half.  Words are
therefore gathered by either half, together with words that are one code point
longer, and each group is a sorted list (of reversed words for last halves).
Every word is compared with its list by dynamic programming in a band of three
cells.  Neighbours in the list share a prefix, so their common rows are computed
once, and all entries whose shared prefix already exceeds one edit are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.llm.staging import staged

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word's form occurs at least so many times as often.
COMMONER = 10
#: Distinct words that a task counts before it hands them on.
MAX_COUNTED = 500_000
#: Entries of a list that one task compares with; longer lists are split.
MAX_LIST = 20_000
#: Cells of sorted words that are compared at a time, at least one list.
MAX_CELLS = 4_000_000

_FAR = 2  # stands for all distances over one


def _band_table() -> tuple[np.ndarray, np.ndarray]:
    """The next row for each row of three cells and each set of matches, and the least cell of each row.

    Row ``r`` holds the distances between ``r`` code points of an entry and
    ``r - 1``, ``r`` and ``r + 1`` of the word.
    """
    following = np.zeros((27, 8), np.uint8)
    for row, match in product(range(27), range(8)):
        a, b, c = row // 9, row // 3 % 3, row % 3
        first = min(a + 1 - (match & 1), b + 1, _FAR)
        second = min(b + 1 - (match >> 1 & 1), first + 1, c + 1, _FAR)
        third = min(c + 1 - (match >> 2), second + 1, _FAR)
        following[row, match] = 9 * first + 3 * second + third
    return following, np.array([min(row // 9, row // 3 % 3, row % 3) for row in range(27)])


_NEXT_ROW, _LEAST = _band_table()
_FIRST_ROW = 9 * _FAR + 1  # no code point of either: distances _, 0 and 1


def near_pairs(entries: list[str], lists: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``asking entry, other entry`` of one list that are exactly one edit apart.

    ``entries`` are distinct within their list and sorted by ``lists``, then by
    code points.  Only entries that ``asks`` marks look for others, which must
    be as long or one code point longer.
    """
    n = len(entries)
    lengths = np.fromiter(map(len, entries), np.int64, n)
    width = int(lengths.max(initial=1)) + 2
    letters = np.zeros((n, width), np.uint32)  # a zero follows the last code point
    letters[np.repeat(np.arange(n), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.frombuffer(
        "".join(entries).encode("utf-32-le", "surrogatepass"), "<u4")
    # What an entry shares with the one before; its further prefixes are new steps of the scan.
    shared = np.zeros(n, np.int64)
    same = (letters[1:] == letters[:-1]) & (letters[1:] > 0)
    shared[1:] = np.where(lists[1:] == lists[:-1], np.argmin(np.pad(same, ((0, 0), (0, 1))), axis=1), 0)
    new = lengths - shared
    first_step = np.cumsum(new) - new
    n_steps = int(new.sum())
    entry = np.repeat(np.arange(n), new)
    depth = np.arange(n_steps) - first_step[entry] + shared[entry]
    letter = letters[entry, depth]
    # Where the scan goes on if a prefix is too far: at the next entry without that prefix.
    skip = np.empty(n_steps, np.int64)
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(width))
    for d in range(width - 1):
        steps = by_depth[bounds[d]:bounds[d + 1]]
        if len(steps):
            others = np.append(np.flatnonzero(shared <= d), n)
            skip[steps] = np.append(first_step, n_steps)[others[np.searchsorted(others, entry[steps], "right")]]
    list_end = np.append(first_step, n_steps)[np.searchsorted(lists, lists, "right")]

    word = np.flatnonzero(asks)
    step = first_step[np.searchsorted(lists, lists[word])]
    end = list_end[word]
    rows = np.full((len(word), width), _FIRST_ROW, np.uint8)
    padded = np.pad(letters, ((0, 0), (1, 1)))
    at = np.arange(len(word))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(at):
        d, x, w = depth[step], letter[step], word[at]
        match = (padded[w, d] == x) + 2 * (padded[w, d + 1] == x) + 4 * (padded[w, d + 2] == x)
        row = _NEXT_ROW[rows[at, d], match]
        rows[at, d + 1] = row
        other = entry[step]
        whole = d + 1 == lengths[other]
        apart = np.where(lengths[other] == lengths[w], row // 3 % 3, np.where(lengths[other] == lengths[w] + 1, row // 9, _FAR))
        near = whole & (apart == 1)
        found.append((w[near], other[near]))
        step = np.where(_LEAST[row] < _FAR, step + 1, skip[step])
        going = step < end[at]
        at, step = at[going], step[going]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, n`` for all pairs of distinct ``words`` (``word, n``) one edit apart, both ways round; ``n`` belongs to ``near``."""
    ship_package()
    # A list is named by the length of its shorter words, the side and the half that they share.
    posts = F.array(*[F.struct(F.lit(side).alias("side"), (F.length("word") - longer).alias("length")) for side in (0, 1) for longer in (0, 1)])
    half = F.when(F.col("post.side") == 0, F.floor(F.col("post.length") / 2)).otherwise(F.ceil(F.col("post.length") / 2)).cast("int")
    text = F.when(F.col("post.side") == 0, F.col("word")).otherwise(F.reverse("word"))
    key = ["side", "length", "start"]
    posted = (words.select("word", "n", F.explode(posts).alias("post")).select("word", "n", "post.*", half.alias("half"), text.alias("text"))
              .select("word", "n", "side", "length", F.expr("substring(text, 1, half)").alias("start"), F.expr("substring(text, half + 1)").alias("entry")))
    # Of a long list, each part is compared with each part, in a task of its own.
    long = posted.groupBy(*key).count().where(F.col("count") > MAX_LIST).select(*key, F.ceil(F.col("count") / MAX_LIST).cast("int").alias("parts"))
    cells = F.expr("""array_distinct(concat(
        transform(sequence(0, parts - 1), i -> struct(i AS asking, part AS listed)),
        if(length(word) = length, transform(sequence(0, parts - 1), j -> struct(part AS asking, j AS listed)), array())))""")
    n_tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        posted.join(long, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int")).withColumn("cell", F.explode(cells))
        .select(*key, "cell.*", "word", "n", "entry",
                ((F.length("word") == F.col("length")) & (F.col("cell.asking") == F.col("part"))).alias("asks"),
                (F.col("cell.listed") == F.col("part")).alias("is_listed"))
        .repartition(n_tasks, *key, "asking", "listed").sortWithinPartitions(*key, "asking", "listed", "entry"))

    def compare(lists: pd.DataFrame) -> pd.DataFrame:
        number = (lists[[*key, "asking", "listed"]] != lists[[*key, "asking", "listed"]].shift()).any(axis=1).cumsum().to_numpy()
        left, right = near_pairs(lists["entry"].tolist(), number, lists["asks"].to_numpy())
        word, n = lists["word"].to_numpy(), lists["n"].to_numpy()
        fits = lists["is_listed"].to_numpy()[right]
        # Pairs that share both halves are found on both sides; those of the last halves go.
        halves = (lists["length"] // 2 * lists["side"]).to_numpy()[left]
        fits &= np.fromiter((not half or a[:half] != b[:half] for a, b, half in zip(word[left], word[right], halves)), bool, len(left))
        left, right = left[fits], right[fits]
        longer = np.fromiter(map(len, word[right]), np.int64, len(right)) > lists["length"].to_numpy()[left]  # these didn't ask themselves
        a, b = np.concatenate([left, right[longer]]), np.concatenate([right, left[longer]])
        return pd.DataFrame({"word": word[a], "near": word[b], "n": n[b]})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        cells = 0
        for frame in frames:
            if not len(frame):
                continue
            held.append(frame)
            cells += int(frame["entry"].str.len().sum())
            if cells < MAX_CELLS:
                continue
            held = [pd.concat(held, ignore_index=True)]
            last = (held[0][[*key, "asking", "listed"]] == held[0][[*key, "asking", "listed"]].iloc[-1]).all(axis=1).to_numpy()
            if not last.all():
                yield compare(held[0][~last].reset_index(drop=True))
                held = [held[0][last]]
            cells = int(held[0]["entry"].str.len().sum())
        if held:
            yield compare(pd.concat(held, ignore_index=True))

    return dealt.mapInPandas(search, "word string, near string, n long")


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n``: how often each word of Latin letters occurs in all ``docs``, A-Z in lower case."""
    ship_package()
    run = re.compile(f"[A-Za-z\u00C0-\u00FF]{{{min_length},}}")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(run.findall(text.encode().lower().decode()))  # bytes have no letters but A-Z
                if len(found) > MAX_COUNTED:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counted = docs.where("text IS NOT NULL").select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def group_spellings(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, commoner: int = COMMONER) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``docs`` that has ``min_length`` letters and occurs ``min_count`` times.

    ``form`` is the commonest word one edit away, of equally common ones the
    first in code-point order, if it occurs ``commoner`` times as often as the
    word; else null.  ``root`` is where the forms lead from word to word, or the
    word itself.  ``n_near`` counts all words one edit away.  Null and empty
    texts have no words, repeated rows count each time, other columns are
    ignored.
    """
    words = staged(count_words(docs, min_length).where(F.col("n") >= min_count), "spelling-words")
    near = near_words(words).select("word", F.lit(None).cast("long").alias("n"), F.lit(1).alias("is_near"), F.struct((-F.col("n")).alias("n"), F.col("near").alias("word")).alias("best"))
    own = words.select("word", "n", F.lit(0).alias("is_near"), F.lit(None).cast("struct<n:bigint,word:string>").alias("best"))
    grouped = own.union(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("is_near").alias("n_near"), F.min("best").alias("best"))
    has_form = -F.col("best.n") >= commoner * F.col("n")
    spelled = staged(grouped.select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", "n_near", F.when(has_form, -F.col("best.n")).alias("form_n")), "spelling-forms")
    # Each form is ``commoner`` times as common, so paths are short; every pass doubles the steps taken.
    roots = spelled.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
    return (spelled.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
