"""Document quality by co-training.

Two classifiers look at a document from different sides: one at its text, one at
its metadata.  Both start from the labelled documents.  In each round, each one
labels the unlabelled documents that it is sure about, and the other learns from
them.  At last both are calibrated and combined on labelled documents that were
held out, and score the whole corpus.  All documents take part, and all fitting is
done where their features lie: only weights reach the Spark driver.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.llm.staging import staged, unused

#: One labelled document in so many is held out to combine the classifiers.
HELD_OUT = 4
RIDGE = 1e-4
#: Words whose presence is a feature: those that tell the labels apart best.
TELLING_WORDS = 150
ROUNDS = 3
#: Probability from which a classifier is sure.
SURE = 0.98
METADATA_SLOTS = 64
SYMBOLS = "|%$#&*!.,\n"

_WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str, telling: list[str]) -> list[float]:
    """Style of the whole text and the presence of each telling word."""
    words = _WORD.findall(text)
    distinct = set(words)
    n, chars = max(1, len(words)), max(1, len(text))
    upper = sum(map(str.isupper, words))
    repeated = sum(map(str.__eq__, words, words[1:]))
    found = {word.lower() for word in distinct}
    return [
        np.log1p(len(words)) / 10, sum(map(len, words)) / n / 10, len(distinct) / n, upper / n, repeated / n,
        float(upper > 5 + n / 50), float(repeated > 5 + n / 50),
        *[min(1.0, text.count(symbol) / n) for symbol in SYMBOLS], sum(map(len, words)) / chars,
        *[float(word in found) for word in telling],
    ]


def metadata_features(lang: str | None, source: str | None, n_chars: float | None) -> list[float]:
    """Language and source by hashed slots, and the recorded length."""
    slots = [0.0] * METADATA_SLOTS
    for name, value in (("lang", lang), ("source", source)):
        slots[zlib.crc32(f"{name}={value}".encode()) % METADATA_SLOTS] = 1.0
    return [np.log1p(max(0.0, n_chars or 0.0)) / 10, *slots]


def _margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-odds of each row; the first weight is the constant."""
    return np.clip(weights[0] + x @ weights[1:], -30, 30)


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_margins(x, weights)))


def _combined(views: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.clip(_margins(x, w), -10, 10) for x, w in zip(views, weights)])


def _fit(rows: DataFrame, features: str | Column, label: Column) -> np.ndarray:
    """Weights of a logistic regression over the rows with a label, constant first."""
    data = rows.select(array_to_vector(features).alias("features"), label.alias("label"))
    model = LogisticRegression(maxIter=25, regParam=RIDGE, family="binomial").fit(data.where("label IS NOT NULL"))
    return np.array([model.intercept, *model.coefficients.toArray()])


def _taught_by(history: list[np.ndarray], view: str) -> Column:
    """The label that one classifier gives a document in the first round in which it is sure; null if in none."""
    @F.pandas_udf("double")
    def label(features: pd.Series) -> pd.Series:
        labels = np.full(len(features), np.nan)
        for weights in history if len(features) else ():
            p = _probability(np.vstack(features), weights)
            labels = np.where(np.isnan(labels) & ((p >= SURE) | (p <= 1 - SURE)), p >= 0.5, labels)
        return pd.Series(labels).astype(object).where(~np.isnan(labels), None)

    return label(view)


def co_train(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """``weights of each view, weights of their combination``.

    ``rows`` have the features ``text`` and ``metadata``, and ``good``: 1, 0, or
    null for unlabelled ones.  Labelled rows with ``teaches`` train the views, those
    with ``calibrates`` combine them.
    """
    views = ["text", "metadata"]
    own = F.when(F.col("teaches"), F.col("good"))
    history: list[list[np.ndarray]] = [[], []]
    for _ in range(ROUNDS + 1):
        taught = [F.when(F.col("good").isNull(), _taught_by(history[1 - i], views[1 - i])) if history[1 - i] else F.lit(None) for i in range(2)]
        for i, weights in enumerate([_fit(rows, view, F.coalesce(own, label)) for view, label in zip(views, taught)]):
            history[i].append(weights)
    weights = [past[-1] for past in history]

    @F.pandas_udf("array<double>")
    def combined(text: pd.Series, metadata: pd.Series) -> pd.Series:
        return pd.Series(list(_combined([np.vstack(text), np.vstack(metadata)], weights)) if len(text) else [])

    return weights, _fit(rows.where("calibrates"), combined(*views), F.col("good"))


def _telling_words(labelled: DataFrame) -> list[str]:
    """The words whose documents differ most from the others in their labels."""
    bad = F.sum(1 - F.col("good"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0)))
    share = labelled.agg(F.avg(1 - F.col("good"))).first()[0]
    expected = F.col("n") * share
    return [row["word"] for row in (
        labelled.select("good", F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"), bad.alias("bad"))
        .where("n >= 10").orderBy(F.desc(F.abs(F.col("bad") - expected) / F.sqrt(expected)), "word").limit(TELLING_WORDS).collect())]


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``text_score, metadata_score, score`` and ``keep``.

    A document is good if it is labelled of quality 1 and not toxic; ``score``
    is the probability of that, and documents from 0.5 are kept.  Missing
    columns ``lang``, ``source`` and ``n_chars`` and nulls count as unknown,
    null texts as empty.  Repeated rows get equal scores.  Without labels of
    both kinds there is nothing to learn: scores are null and all rows are kept.
    Columns of the input with the new names are replaced.
    """
    ship_package()
    new = "text_score double, metadata_score double, score double, keep boolean"
    docs = docs.drop("text_score", "metadata_score", "score", "keep")
    have = lambda name, kind: F.col(name).cast(kind) if name in docs.columns else F.lit(None).cast(kind)
    inputs = [F.coalesce("text", F.lit("")).alias("text"), have("lang", "string").alias("lang"), have("source", "string").alias("source"),
              have("n_chars", "double").alias("n_chars")]
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min(good.cast("double")).alias("good"))
    # A label takes a few bytes, a text thousands: broadcasting the labels spares the texts a shuffle.
    labelled = staged(docs.select("doc_id", *inputs[:1]).join(F.broadcast(known), "doc_id"), "labelled-documents")
    # Whether there are good and bad documents among the labelled ones, and among those held out and not.
    is_held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    kinds = {(row["held"], row["good"]) for row in labelled.select(is_held.alias("held"), "good").distinct().collect()}
    if len({good for _, good in kinds}) < 2:
        return docs.select("*", *[F.lit(None).cast("double").alias(n) for n in ("text_score", "metadata_score", "score")], F.lit(True).alias("keep"))
    telling = _telling_words(labelled)
    n_features = len(text_features("", telling))

    def features(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> list[np.ndarray]:
        # Texts leave Arrow one by one, so a Python worker never holds a second copy of a whole batch.
        of_texts = np.fromiter((text_features(t.as_py(), telling) for t in text), np.dtype((float, n_features)), len(text))
        rows = zip(lang.to_pylist(), source.to_pylist(), n_chars.to_pylist())
        return [of_texts, np.fromiter((metadata_features(*row) for row in rows), np.dtype((float, METADATA_SLOTS + 1)), len(text))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, *columns = batch.columns
            lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], np.int32), x.astype(np.float32).ravel())
                     for x in features(*columns)]
            yield pa.RecordBatch.from_arrays([doc_id, *lists], ["doc_id", "text", "metadata"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", *inputs).mapInArrow(measure, f"doc_id {id_type}, text array<float>, metadata array<float>")
    too_few = F.lit(len(kinds) < 4)  # to hold any out
    measured = staged(measured.join(F.broadcast(known), "doc_id", "left").select(
        "text", "metadata", "good", (too_few | ~is_held).alias("teaches"), (too_few | is_held).alias("calibrates")), "quality-features")
    weights, combination = co_train(measured)

    @F.arrow_udf(new)
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        views = features(text, lang, source, n_chars)
        total = _probability(_combined(views, weights), combination)
        scores = [_probability(x, w) for x, w in zip(views, weights)]
        return pa.StructArray.from_arrays([pa.array(x) for x in (*scores, total, total >= 0.5)], ["text_score", "metadata_score", "score", "keep"])

    scores = unused("_scores", docs.columns)
    return docs.withColumn(scores, score(*inputs)).select(*docs.columns, f"{scores}.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality scores and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, labels).select("doc_id", "text_score", "metadata_score", "score", "keep")
