"""Benchmark decontamination: documents that repeat passages of test items.

The test items' windows of 13 words form a broadcast hash set.  A window that
occurs in a document covers one whole group of 7 words, when the document is
cut into groups from its start.  So a first pass looks up these groups among
the items' runs of 7 words, and only documents with a match have all their
windows looked up and verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.llm.staging import staged
from ohlcflow.llm.text import lower_ascii, shingles, space_joined

WINDOW_WORDS = 13
MAX_BROADCAST_ROWS = 500_000
#: A document is contaminated from one hit word in so many.
WORDS_PER_HIT = 20

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


def _words(text: Column) -> Column:
    return space_joined(lower_ascii(text), _SEPARATORS)


def _n_words(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)


def _small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows; beyond, Spark shuffles the join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words, n_hit, items, contaminated``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words
    of a benchmark item, or of a whole item that has fewer.  ``items`` lists
    the ids of the items with occurring windows, as sorted strings.  A document
    is contaminated if at least one word in 20 is hit.

    Words are runs of ASCII letters and digits and of any characters outside
    ASCII; A-Z are lower-cased.  Null and wordless texts have no words and no
    hits.  Equal rows of ``docs`` give one row.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where("words <> ''")
    windows = staged(
        items.select("item_id", F.explode(shingles(F.col("words"), window)).alias("gram"))
        .groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
        .withColumn("n", _n_words(F.col("gram"))), "benchmark-windows")
    lengths = sorted(row["n"] for row in windows.select("n").distinct().collect())  # at most `window` values
    group = (lengths[0] + 1) // 2 if lengths else 1
    starts = windows.select(F.explode(shingles(F.col("gram"), group)).alias("start")).select(F.xxhash64("start").alias("start")).distinct()

    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    groups = F.regexp_extract_all("words", F.lit(rf"[^ ]++(?: [^ ]++){{{group - 1}}}"), F.lit(0))
    scanned = staged(
        words.select("doc_id", "words", _n_words(F.col("words")).cast("long").alias("n_words"))
        .select("doc_id", "n_words", F.explode_outer(groups).alias("group"))
        .withColumn("start", F.xxhash64("group"))
        .join(_small(starts.withColumn("found", F.lit(True))), "start", "left")
        .groupBy("doc_id", "n_words").agg(F.coalesce(F.max("found"), F.lit(False)).alias("suspect")), "scanned-documents")

    suspects = words.join(_small(scanned.where("suspect").select("doc_id")), "doc_id", "left_semi")
    grams = [F.transform(shingles(F.col("words"), n), lambda gram, at: F.struct(at.alias("at"), gram.alias("gram"))) for n in lengths]
    nothing = F.array().cast("array<struct<at:int,gram:string>>")
    hits = (
        suspects.select("doc_id", F.inline(F.concat(nothing, *grams)))
        .join(_small(windows), "gram")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("at", (F.col("at") + F.col("n")).alias("end")))).alias("spans"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"))
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["at"], so_far["end"]))).alias("words"),
            F.greatest(so_far["end"], span["end"]).alias("end")),
        lambda last: last["words"].cast("long"))
    n_hit = F.coalesce(covered, F.lit(0).cast("long"))
    return (
        scanned.join(hits, "doc_id", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, unchanged; rows without an id are kept."""
    found = benchmark_hits(docs, benchmark, window).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that contaminates it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
