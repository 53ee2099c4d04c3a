"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of
their 8 bytes, position by position.  The index therefore posts each distinct
fingerprint under sets of four positional bytes, chosen so that every such pair
meets in a posting list.  In a list, the shared bytes of each pair are tallied,
pairs below the guaranteed minimum are dropped, and the others are verified by
their bit distance.  A list returns no pairs but a spanning forest of its links,
so a large group of near copies stays linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package
from ohlcflow.llm.fingerprints import bit_votes, hex16, majority_bits
from ohlcflow.llm.staging import staged
from ohlcflow.llm.text import lower_ascii, shingles, space_joined

SHINGLE_WORDS = 3
MAX_BITS = 3
LIST_BLOCK = 4096


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the majority of the bits of all word-shingle hashes, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; a null or wordless one has the fingerprint 0.
    Repeated ids give one row.
    """
    shingle = F.explode_outer(shingles(space_joined(lower_ascii(F.col("text"))), shingle_words))
    hashes = (docs.select("doc_id", shingle.alias("shingle"))
              .select("doc_id", F.when(F.col("shingle").isNotNull(), F.xxhash64("shingle")).alias("hash")))
    votes = hashes.groupBy("doc_id").agg(F.count("hash").alias("total"), *bit_votes(F.col("hash"), "v"))
    return votes.select("doc_id", F.coalesce(majority_bits("v", F.col("total")), F.lit(0)).alias("bits"))


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any two fingerprints within ``max_bits`` agree on one whole set.

    Up to 3 differing bytes, the 14 sets of four positions whose numbers
    exclusive-or to 0 suffice: any three positions lie in one of them, and its
    complement is another.  Beyond that, all sets of the bytes left intact.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7")
    if max_bits <= 3:
        return [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
    return list(combinations(range(8), 8 - max_bits))


def _spanning_links(lists: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """For each list of fingerprints, links from its members to the first member they are connected with."""
    for frame in lists:
        sizes = frame["members"].str.len().to_numpy()
        start = 0
        while start < len(sizes):  # as many lists at a time as have about a million members
            stop = max(start + 1, start + int(np.searchsorted(np.cumsum(sizes[start:]), 1_000_000)))
            bits = np.concatenate(frame["members"].iloc[start:stop].to_numpy()).astype(np.int64)
            group = np.repeat(np.arange(stop - start), sizes[start:stop])
            first = np.arange(len(bits))
            left, shift = np.arange(len(bits)), 0
            while True:
                shift += 1
                left = left[left + shift < len(bits)]
                left = left[group[left] == group[left + shift]]
                if not len(left):
                    break
                differing = bits[left] ^ bits[left + shift]
                shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                kept = shared >= 8 - max_bits
                kept[kept] = np.bitwise_count(differing[kept].view(np.uint64)) <= max_bits
                a, b = left[kept], left[kept] + shift
                while len(a):  # unite the groups of a and b under their smaller member
                    root_a, root_b = first[a], first[b]
                    apart = root_a != root_b
                    a, b, root_a, root_b = a[apart], b[apart], root_a[apart], root_b[apart]
                    np.minimum.at(first, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
                    while (first != first[first]).any():
                        first = first[first]
            linked = np.flatnonzero(first != np.arange(len(bits)))
            yield pd.DataFrame({"a": bits[linked], "b": bits[first[linked]]})
            start = stop


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) that connect all pairs within ``max_bits``.

    A list with more members than one task should hold is cut into blocks, and
    every pair of its blocks is compared in a task of its own.
    """
    ship_package()
    byte = lambda i: F.shiftrightunsigned("bits", 8 * i).bitwiseAND(F.lit(255))
    keys = [F.xxhash64(F.lit(n), *[byte(i) for i in positions]) for n, positions in enumerate(posting_positions(max_bits))]
    postings = prints.select("bits").distinct().select("bits", F.explode(F.array(*keys)).alias("key"))
    blocks = F.ceil(F.col("size") / LIST_BLOCK).cast("int")
    sizes = postings.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    own, other = F.col("block"), F.col("other")
    lists = (
        postings.join(sizes, "key")
        .select("key", "bits", F.pmod(F.hash("bits"), blocks).alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .groupBy("key", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
        .agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1).select("members")
    )
    return lists.mapInPandas(lambda frames: _spanning_links(frames, max_bits), "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) but the roots; the root is the component's least node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its least neighbour, then each node and its smaller
    neighbours are.  The number of rounds grows with the logarithm of the size.
    """
    links = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(small.union(least).distinct(), "links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, bits, component_id`` per document: its SimHash and the smallest id it is linked to, directly or not.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Repeated ids give one row; documents without an id form a row of their own.
    """
    prints = staged(simhash(docs, shingle_words), "simhash")
    roots = connected_components(fingerprint_links(prints, max_bits))
    classes = (
        prints.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
        .join(roots, F.col("bits") == F.col("node"), "left")
        .select("bits", "least_id", F.coalesce("root", "bits").alias("root"))
    )
    classes = staged(classes, "classes")
    components = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(classes.join(components, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", hex16(F.col("bits")).alias("fingerprint"), "component_id")
