"""Toxic passages, found where words of toxic documents gather.

Every word weighs as much as the logarithm of how much likelier it is in toxic
documents than in others, by counts with a Dirichlet prior.  A passage is a run
of words that no extension or cut makes heavier.  Clean documents show how heavy
passages get by chance, which grows with the length of a text.  Passages beyond
that are significant, and their excess weight gives the document's probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.llm.staging import staged

#: Documents of each kind that the prior adds to the count of every word.
PRIOR = 0.5
#: Root of the likelihood ratio from which a word tells the kinds apart and has a weight of its own; all other words share one.
TELLING = 4.5
#: The model holds so many words at most, the most telling ones.
MAX_WORDS = 50_000
#: A passage is significant if a clean text of that length has so many as heavy ones, or fewer, by chance.
CHANCE = 0.05

_WORD = re.compile(r"[^\W\d_]+")
_PASSAGES = "array<struct<start:int,end:int,weight:double>>"


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def heaviest_passages(at: list[int], weights: list[float], between: float) -> list[tuple[int, int, float]]:
    """All maximal runs ``start, end, weight`` of a text (ends exclusive), by one scan over its telling words.

    The words at the places ``at`` have ``weights``, all others weigh
    ``between``, which isn't positive.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # start, end, total before and after, the nearest earlier run of a lower total before
    total, last = 0.0, -1
    for place, weight in zip(at, weights):
        total += between * (place - last - 1)
        start, before, total, last = place, total, total + weight, place
        if weight <= 0:
            continue
        while True:
            lower = len(runs) - 1
            while lower >= 0 and runs[lower][2] >= before:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][3] >= total:
                break
            start, before = runs[lower][0], runs[lower][2]
            del runs[lower:]
        runs.append((start, place + 1, before, total, lower))
    return [(start, end, after - before) for start, end, before, after, _ in runs]


def word_weights(texts: DataFrame, known: DataFrame) -> tuple[dict[str, float], float]:
    """The weights of telling words, and that of every other word, from all ``texts`` (``doc_id, text``) in ``known`` (``doc_id, toxic``).

    Copies of a text count once, and so do repeated words of a text.
    """
    ship_package()
    # Copies are told by hashes, so that texts are dealt out once.
    copies = texts.select("doc_id", F.xxhash64("text").alias("hash"), F.length("text").alias("length")).join(known, "doc_id")
    labelled = texts.hint("merge").join(copies.groupBy("hash", "length", "toxic").agg(F.min("doc_id").alias("doc_id")), "doc_id")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for toxic, texts in frame.groupby("toxic")["text"]:
                found = Counter(word for text in texts for word in set(words_of(text)))
                yield pd.DataFrame({"word": list(found), "toxic": toxic, "n": list(found.values())})

    of = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0)).cast("double")
    counts = staged(
        labelled.select("text", "toxic").mapInPandas(count, "word string, toxic boolean, n long")
        .groupBy("word").agg(of(True).alias("bad"), of(False).alias("good")), "toxic-words")
    bad, good = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return {}, 0.0
    weight = F.log((F.col("bad") + PRIOR) / bad) - F.log((F.col("good") + PRIOR) / good)
    part = lambda n, share: F.when(n > 0, n * F.log(n / (F.col("bad") + F.col("good")) / share)).otherwise(0)
    ratio = 2 * (part(F.col("bad"), bad / (bad + good)) + part(F.col("good"), good / (bad + good)))
    telling = (counts.withColumn("weight", weight).withColumn("sureness", ratio).where(F.col("sureness") >= TELLING ** 2)
               .orderBy(F.desc("sureness"), "word").limit(MAX_WORDS).toPandas())
    others = math.log((bad - telling["bad"].sum() + 1) / (bad + 1)) - math.log((good - telling["good"].sum() + 1) / (good + 1))
    return dict(zip(telling["word"], telling["weight"])), min(0.0, others)


def find_passages(docs: DataFrame, weights: dict[str, float], others: float) -> DataFrame:
    """``doc_id, n_words, passages`` of every row, with the places of words in ``start`` and ``end``."""
    ship_package()
    known = docs.sparkSession.sparkContext.broadcast(weights)  # MAX_WORDS entries at most

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight_of = known.value
        for frame in frames:
            sizes, passages = [], []
            for text in frame["text"]:
                words = words_of(text)
                at = [i for i, word in enumerate(words) if word in weight_of]
                runs = heaviest_passages(at, [weight_of[words[i]] for i in at], others)
                sizes.append(len(words))
                passages.append([{"start": start, "end": end, "weight": weight} for start, end, weight in runs])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": sizes, "passages": passages})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(find, f"doc_id {id_type}, n_words long, passages {_PASSAGES}"))


def fit_probability(excess: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """``constant, slope`` of the log-odds of toxicity by excess weight, where ``n`` documents stand behind each row."""
    x = np.column_stack([np.ones(len(excess)), excess])
    fitted = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1.0])
        step = np.linalg.solve(curve, x.T @ (n * (toxic - p)) - np.array([1e-3, 1.0]) * fitted)
        fitted += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(fitted[0]), float(max(0.0, fitted[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, passages`` of every row of ``docs``: the probability of being toxic, and the significant passages.

    ``labels`` (``doc_id, toxic``) names the documents to learn from; all of
    them are used.  One that is labelled twice counts as toxic if either label
    says so.  Null texts count as empty; texts without words are scored like
    other texts without passages.  Repeated rows are all kept and scored alike.
    Without both toxic and clean labelled documents there is nothing to learn:
    no passages, and every score is 0.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg((F.max(F.col("toxic").cast("int")) == 1).alias("toxic")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights, others = word_weights(texts, known)
    found = staged(find_passages(docs, weights, others), "toxic-passages")
    heaviest = F.coalesce(F.array_max("passages.weight"), F.lit(0.0))
    clean = found.join(known.where("NOT toxic"), "doc_id").where("n_words > 0")
    # Maxima of random runs follow a Gumbel distribution of scale 1, as weights are log-likelihood ratios; this is its most likely rate per word.
    rate = clean.agg(F.count("*") / F.sum(F.col("n_words") * F.exp(-heaviest))).first()[0]
    if not weights or not rate:
        return found.select("doc_id", F.lit(0.0).alias("score"), "passages")
    expected = lambda passage: F.log(F.greatest(F.col("n_words"), F.lit(1)) * rate) - passage["weight"]
    significant = F.filter("passages", lambda passage: expected(passage) <= math.log(CHANCE))
    excess = F.aggregate(significant, F.lit(0.0), lambda total, passage: total - expected(passage))
    found = found.select("doc_id", significant.alias("passages"), F.least(excess, F.lit(40.0)).alias("excess"))
    step = F.round(F.col("excess") * 4) / 4  # 161 steps at most
    seen = found.join(known, "doc_id").groupBy(step.alias("excess"), "toxic").count().toPandas()
    constant, slope = fit_probability(seen["excess"].to_numpy(), seen["toxic"].to_numpy(float), seen["count"].to_numpy(float))
    return found.select("doc_id", (1 / (1 + F.exp(-(constant + slope * F.col("excess"))))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of the documents.

    The others are held out to measure the result.  ``predicted`` is 1 from a
    score of 0.5.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    return score_toxicity(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"))
