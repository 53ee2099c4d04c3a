"""SimHash document fingerprints and the search for all fingerprints within a Hamming radius.

Every term of a text votes with its weight on each bit of the fingerprint: for
1 where the term's hash has the bit set, for 0 elsewhere.  Texts that share
most of their weight get fingerprints that differ in few bits.

The search cuts fingerprints into blocks.  Two fingerprints within the radius
agree in all but ``radius`` blocks, so for some choice of intact blocks they
are equal there: one table per choice, keyed by the bits of the chosen blocks,
finds every match by equality, and the candidates are then verified.  For a
wide radius, blocks with a few flipped bits count as intact too, and queries
look up every such flip.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations, product

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.llm.staging import staged
from ohlcflow.llm.text import lower_ascii, shingles, space_joined

TERM_WORDS = 2
MAX_TERM_WEIGHT = 31
RADIUS = 3
BLOCKS = 5
#: Most texts that share four fifths of their five-word runs have fingerprints within this many bits.
NEAR_BITS = 15
#: 15 bits can flip two or more in at most 7 of 8 blocks.
NEAR_BLOCKS = 8
NEAR_FLIPS = 1
DOCS_PER_RANGE = 200
MAX_RANGES = 16384

_HALVES = 0x0000000100000001


def bit_votes(hash_bits: Column, prefix: str, weight: Column | None = None) -> list[Column]:
    """32 sums that count, per group, the weight of hashes with each of 64 bits set.

    Each sum carries two counters of 32 bits: bit i below, bit i + 32 above.
    """
    votes = []
    for i in range(32):
        pair = F.shiftrightunsigned(hash_bits, i).bitwiseAND(F.lit(_HALVES))
        votes.append(F.sum(pair if weight is None else pair * weight).alias(f"{prefix}{i}"))
    return votes


def majority_bits(prefix: str, total: Column) -> Column:
    """The 64-bit fingerprint from the sums of ``bit_votes``: bits with over half of ``total``."""
    bits = []
    for i in range(32):
        low = F.col(f"{prefix}{i}").bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(F.col(f"{prefix}{i}"), 32)
        top = (1 << (i + 32)) if i < 31 else -(1 << 63)
        bits += [F.when(low * 2 > total, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")),
                 F.when(high * 2 > total, F.lit(top).cast("long")).otherwise(F.lit(0).cast("long"))]
    return reduce(Column.bitwiseOR, bits)


def hex16(bits: Column) -> Column:
    """A 64-bit value as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """128-bit fingerprints (columns ``hi`` and ``lo``) of column ``text``, one row per distinct ``keys``.

    Terms are pairs of neighbouring words, A-Z lower-cased, weighted by their
    length up to 31 characters: long words say more about a text than "of the".
    A null or wordless text has the fingerprint 0.  Repeated rows give one row.
    """
    term = F.explode_outer(shingles(space_joined(lower_ascii(F.col("text"))), TERM_WORDS))
    terms = (
        texts.select(*keys, term.alias("term"))
        .withColumn("hi", F.when(F.col("term").isNotNull(), F.xxhash64("term")))
        .withColumn("lo", F.when(F.col("term").isNotNull(), F.xxhash64("hi")))
        .withColumn("weight", F.least(F.length("term"), F.lit(MAX_TERM_WEIGHT)).cast("long"))
    )
    weight = F.col("weight")
    votes = terms.groupBy(*keys).agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("total"),
        *bit_votes(F.col("hi"), "h", weight), *bit_votes(F.col("lo"), "l", weight),
    )
    return votes.select(*keys, majority_bits("h", F.col("total")).alias("hi"),
                        majority_bits("l", F.col("total")).alias("lo"))


def bit_distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(distance: Column) -> Column:
    """The cosine similarity that a bit distance of 128-bit fingerprints stands for, 0 at least."""
    return F.greatest(F.lit(0.0), F.cos(distance * F.lit(3.141592653589793 / 128)))


def _literals(bits: int) -> tuple[Column, Column]:
    """A literal of 128 bits as two signed ones of 64."""
    return tuple(F.lit(half - 2**64 if half >= 2**63 else half).cast("long") for half in (bits >> 64, bits & (2**64 - 1)))


def _block_bits(blocks: int) -> list[range]:
    edges = [128 * i // blocks for i in range(blocks + 1)]
    return [range(*edge) for edge in zip(edges, edges[1:])]


def _mask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _block_tables(fingerprints: DataFrame, intact: int, blocks: int, flips: int = 0) -> DataFrame:
    """One row per fingerprint, choice of ``intact`` blocks and way to flip up to ``flips`` bits in each of them.

    ``passed`` has a bit for each block left out before the last chosen one.
    """
    bits, keys = _block_bits(blocks), []
    for i, chosen in enumerate(combinations(range(blocks), intact)):
        hi, lo = _literals(sum(_mask(bits[block]) for block in chosen))
        passed = _mask(set(range(chosen[-1])) - set(chosen))
        ways = [[_mask(flipped) for n in range(flips + 1) for flipped in combinations(bits[block], n)] for block in chosen]
        for way in product(*ways):
            flip_hi, flip_lo = _literals(sum(way))
            keys.append(F.struct(F.lit(i).alias("choice"), F.lit(passed).cast("long").alias("passed"),
                                 F.col("hi").bitwiseAND(hi).bitwiseXOR(flip_hi).alias("block_hi"),
                                 F.col("lo").bitwiseAND(lo).bitwiseXOR(flip_lo).alias("block_lo")))
    return fingerprints.select("*", F.inline(F.array(*keys)))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS,
                  blocks: int = BLOCKS, flips: int = 0) -> DataFrame:
    """All distinct fingerprints at most ``radius`` bits from each distinct query fingerprint.

    Both inputs have columns ``hi`` and ``lo``.  Blocks with up to ``flips``
    flipped bits count as intact; ``blocks`` must exceed ``radius`` divided by
    ``flips + 1``.  More blocks make more tables with longer keys.  Returns
    ``query_hi, query_lo, hi, lo, distance``; a fingerprint matches itself.
    Rows with a null in a fingerprint match nothing.
    """
    intact = blocks - radius // (flips + 1)
    if intact < 1:
        raise ValueError("blocks must exceed radius / (flips + 1)")
    keys = ["choice", "block_hi", "block_lo"]
    left = (_block_tables(queries.select("hi", "lo").distinct(), intact, blocks, flips)
            .withColumnsRenamed({"hi": "query_hi", "lo": "query_lo"}))
    right = _block_tables(fingerprints.select("hi", "lo").distinct(), intact, blocks).drop("passed")
    query, found = (F.col("query_hi"), F.col("query_lo")), (F.col("hi"), F.col("lo"))
    # A pair meets once for every choice of its intact blocks; only the choice of the first ones counts.
    is_intact = [
        F.when(bit_distance(*[tuple(map(Column.bitwiseAND, side, _literals(_mask(bits)))) for side in (query, found)]) <= flips, 1 << block).otherwise(0)
        for block, bits in enumerate(_block_bits(blocks))]
    is_first = reduce(Column.bitwiseOR, is_intact).cast("long").bitwiseAND(F.col("passed")) == 0
    distance = bit_distance(query, found)
    # Spark takes the tables for as small as the fingerprints and might broadcast them, though they have many times the rows.
    return left.join(right.hint("merge"), keys).where((distance <= radius) & is_first).select(*query, *found, distance.alias("distance"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_id`` and ``next_text``: the following document by ascending ``doc_id``; the first follows the last.

    ``docs`` has ``doc_id, text``.  Documents are dealt into ranges of ids;
    each range also gets a copy of the first document after it, so no task
    sorts more than one range.  Rows without an id have no place in the order
    and are left out.  The result is partitioned by its column ``range``.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    ids = docs.select(F.col("doc_id").cast("double").alias("position"))
    ranges = max(1, min(MAX_RANGES, ids.count() // DOCS_PER_RANGE))
    cuts = ids.approxQuantile("position", [i / ranges for i in range(1, ranges)], 1 / (8 * ranges)) if ranges > 1 else []
    dealer = Bucketizer(splits=[float("-inf"), *sorted(set(cuts or [0.0])), float("inf")],
                        inputCol="position", outputCol="range")
    dealt = dealer.transform(docs.withColumn("position", F.col("doc_id").cast("double"))).drop("position")

    # At most MAX_RANGES rows come to the driver: the first id of each range.
    firsts = sorted(dealt.groupBy("range").agg(F.min("doc_id")).collect())
    guests = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    guests = docs.sparkSession.createDataFrame(guests, "first_id long, host double")
    places = F.array(F.struct("range", F.lit(False).alias("guest")),
                     F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")))
    placed = (
        dealt.join(F.broadcast(guests), F.col("doc_id") == F.col("first_id"), "left")
        .select("doc_id", "text", F.inline(F.filter(places, lambda p: p["range"].isNotNull())))
    )
    order = Window.partitionBy("range").orderBy("guest", "doc_id")
    return (placed.withColumn("next_id", F.lead("doc_id").over(order))
            .withColumn("next_text", F.lead("text").over(order))
            .where(~F.col("guest")).drop("guest"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when half of a text is replaced.

    The edited text of a document ends, in its last half, with the start of
    the next document.  ``near_edited`` and ``near_next`` compare the
    document's fingerprint with those of its edited text and of the next
    document (0: unrelated, 1: equal).  ``n_near``, for documents whose id is
    divisible by 50, counts all documents whose fingerprint is within 15 bits,
    itself included.  Null texts count as empty.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    n_chars = F.length(text)
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n_chars - half), F.substring(following, F.lit(1), half))
    versions = (
        with_next_text(docs.select("doc_id", "text"))
        .select("range", "doc_id", "next_id", n_chars.cast("long").alias("n_chars"), text.alias("text"), edited.alias("edited"))
        .withColumn("edited_sha256", F.sha2("edited", 256))
        .select("range", "doc_id", "next_id", "n_chars", "edited_sha256",
                F.inline(F.array(F.struct(F.lit(False).alias("is_edited"), "text"),
                                 F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    )
    # Grouping by "range" too keeps all of this in the tasks that hold the texts.
    row = ["range", "doc_id", "next_id", "n_chars", "edited_sha256"]
    of = lambda name, is_edited: F.max(F.when(F.col("is_edited") == is_edited, F.col(name)))
    prints = (
        fingerprint_texts(versions, [*row, "is_edited"]).groupBy(*row)
        .agg(of("hi", False).alias("hi"), of("lo", False).alias("lo"),
             of("hi", True).alias("edited_hi"), of("lo", True).alias("edited_lo"))
    )
    prints = staged(prints.drop("range"), "fingerprints")

    copies = prints.groupBy("hi", "lo").agg(F.count("*").alias("copies"))
    queries = prints.where(F.col("doc_id") % 50 == 0)
    near = (within_radius(queries, prints, NEAR_BITS, NEAR_BLOCKS, NEAR_FLIPS).join(copies, ["hi", "lo"])
            .groupBy(F.col("query_hi").alias("hi"), F.col("query_lo").alias("lo")).agg(F.sum("copies").alias("n_near")))
    near = queries.select("doc_id", "hi", "lo").join(near, ["hi", "lo"]).select("doc_id", "n_near")

    following = prints.select(F.col("doc_id").alias("next_id"), F.col("hi").alias("next_hi"), F.col("lo").alias("next_lo"))
    own = (F.col("hi"), F.col("lo"))
    return (
        prints.join(following, "next_id").join(near, "doc_id", "left")
        .select(
            "doc_id", "n_chars", "edited_sha256",
            F.concat(hex16(F.col("hi")), hex16(F.col("lo"))).alias("fingerprint"),
            F.concat(hex16(F.col("edited_hi")), hex16(F.col("edited_lo"))).alias("edited_fingerprint"),
            likeness(bit_distance(own, (F.col("edited_hi"), F.col("edited_lo")))).alias("near_edited"),
            likeness(bit_distance(own, (F.col("next_hi"), F.col("next_lo")))).alias("near_next"),
            "n_near",
        )
    )
