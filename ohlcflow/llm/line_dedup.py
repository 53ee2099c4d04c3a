"""Removal of lines that many documents share, from a growing index of line hashes.

The index is a set of sorted runs on levels.  A new batch of documents is
anti-joined with the lines already known to be common, and what is left becomes
a run of its own on the lowest level.  Once a level holds ``FANOUT`` runs they
are merged into one run of the next level, so a line is rewritten only a
logarithmic number of times however many batches arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.llm.staging import staged, unused
from ohlcflow.llm.text import lower_ascii

MIN_DOCS = 10
BATCHES = 4
FANOUT = 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    """Hash of the line without outer ASCII white space and with A-Z lower-cased; null for a blank line."""
    key = F.btrim(lower_ascii(line), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(key != "", F.unhex(F.md5(key)))


def _distinct_hashes(text: Column) -> Column:
    return F.array_distinct(F.array_compact(F.transform(_lines(text), _line_hash)))


class LineRuns:
    """Levelled sorted runs of ``line, n_docs``: how many documents of past batches hold each line."""

    def __init__(self, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, counts: DataFrame) -> None:
        """Add a batch's ``line, n_docs``; lines that a run already shows to be common aren't stored again."""
        for run in self._runs():
            counts = counts.join(run.where(F.col("n_docs") >= self.min_docs), "line", "left_anti")
        self._put(counts, 0)

    def common(self) -> DataFrame:
        """The lines found in at least ``min_docs`` documents of all batches."""
        return self._merged(self._runs()).where(F.col("n_docs") >= self.min_docs).select("line")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        held = self.levels[level]
        if len(held) + 1 < self.fanout:
            held.append(staged(run.repartition("line").sortWithinPartitions("line"), f"line-run-{level}"))
        else:
            self.levels[level] = []
            self._put(self._merged([*held, run]), level + 1)


def common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Hashes (``line``) of the lines found in at least ``min_docs`` documents of ``docs``.

    The documents are dealt into ``batches`` by a hash of their id, counted in
    one pass and added to the index one batch after the other.
    """
    counts = staged(
        docs.select(F.pmod(F.hash("doc_id"), F.lit(batches)).alias("batch"), F.explode(_distinct_hashes(F.col("text"))).alias("line"))
        .groupBy("batch", "line").agg(F.count("*").alias("n_docs")), "line-counts")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(counts.where(F.col("batch") == batch).select("line", "n_docs"))
    return staged(runs.common(), "common-lines")


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """``docs`` with all common lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without outer ASCII white space and with A-Z
    lower-cased.  Blank lines are never common.  Null and empty texts are one
    empty line; a text that loses all its lines becomes empty.  Every row is
    kept, repeated ones too, and each row counts as a document.  Columns
    ``n_lines`` and ``n_dropped`` of the input are replaced.
    """
    common = common_lines(docs, min_docs, batches)
    found_in, shared, left = (unused(name, docs.columns) for name in ("_found_in", "_shared", "_left"))
    found = (
        docs.select("doc_id", F.explode(_distinct_hashes(F.col("text"))).alias("line"))
        .join(common, "line").groupBy(F.col("doc_id").alias(found_in)).agg(F.collect_set("line").alias(shared))
    )
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(shared, _line_hash(line)), F.lit(False)))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(found_in)), "left")
    return (
        joined.withColumn(left, F.when(F.col(shared).isNotNull(), kept))
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size(left), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col(left).isNotNull(), F.array_join(left, "\n")).otherwise(F.coalesce("text", F.lit(""))))
        .drop(found_in, shared, left)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its lines are found in ten documents or more, and the hash of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
