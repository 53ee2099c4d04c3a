"""From raw documents to clean, tokenised ones, in stages that each write a table.

Every stage works on all documents that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality
from ohlcflow.llm.staging import staged, unused


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.score_quality(docs, labels).where("keep").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share.

    A text made up of such lines, like one with ten exact copies, would vanish
    from the corpus.  Of each such text the document with the smallest id stays
    as it is, and the others go.
    """
    whole, is_lost, key = (unused(name, docs.columns) for name in ("_whole", "_lost", "_key"))
    cut = line_dedup.drop_common_lines(docs.withColumn(whole, F.col("text")))
    lost = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) == "")
    text = F.when(F.col(is_lost), F.col(whole)).otherwise(F.col("text"))
    cut = staged(
        cut.withColumn(is_lost, lost).withColumn("text", text)
        .select(*docs.columns, is_lost, F.when(F.col(is_lost), F.sha2(whole, 256)).alias(key)), "cut-documents")
    lost = cut.where(F.col(is_lost))
    first = lost.groupBy(F.col(key).alias("first_key")).agg(F.min("doc_id").alias("first_id")).alias("first")
    is_first = (F.col(key) == F.col("first.first_key")) & F.col("lost.doc_id").eqNullSafe(F.col("first.first_id"))
    kept = cut.where(~F.col(is_lost)).union(lost.alias("lost").join(first, is_first, "left_semi"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, benchmark).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` and whether the ids decode to the document's text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(docs, ranks, keep_text=True)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids",
        (byte_bpe.decode_tokens(F.col("tokens"), ranks) == F.encode("text", "UTF-8")).alias("is_exact"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
