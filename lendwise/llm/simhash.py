"""SimHash near-duplicates, linked by meeting in the middle of the Hamming ball.

Equal fingerprints collapse first, so a text copied a million times counts
once from there on. Two fingerprints that differ in three bits differ in at
most one bit in one of their halves. So every distinct fingerprint emits, for
each half, itself and all variants within half the radius, and these meet the
plain halves of the others in a shuffled join. Every colliding pair is verified
on all 64 bits, and the pairs are merged into groups without leaving Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.components import connected_components
from lendwise.sources.storage import checkpointed

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII capitals are lowered and words are runs of anything but ASCII white
    space. Repeated shingles count each time. A text with fewer words than
    ``shingle`` has one shingle of all its words; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    length = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - length + 1
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, BLOCK):
        last = min(n, first + BLOCK)
        spans = zip(starts[first:last].tolist(), ends[first + length - 1 : last + length - 1].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and a plain hash of the text, ``content``, of every row."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return documents.select("doc_id", hashed("text").alias("fingerprint"), F.xxhash64("text").alias("content"))


def _half_keys(flips: list[int]) -> Column:
    """Both 32-bit halves of ``fingerprint``, each under every mask, tagged by which half it is."""
    masks = F.array(*[F.lit(mask).cast("long") for mask in flips])
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1))
    high = F.shiftrightunsigned("fingerprint", 32).bitwiseOR(F.lit(1 << 32))
    return F.concat(F.transform(masks, low.bitwiseXOR), F.transform(masks, high.bitwiseXOR))


def near_pairs(distinct: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``bits`` bits.

    If two fingerprints differ in at most ``bits`` bits, one of their halves
    differs in at most half as many. One side emits all such variants of its
    halves, the other its plain halves.
    """
    radius = bits // 2
    masks = [sum(1 << bit for bit in chosen) for size in range(radius + 1) for chosen in combinations(range(32), size)]
    a = distinct.select(F.col("fingerprint").alias("a"), F.explode(_half_keys(masks)).alias("variant"))
    b = distinct.select(F.col("fingerprint").alias("b"), F.explode(_half_keys([0])).alias("variant"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits
    return a.join(b, (a["variant"] == b["variant"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def group_fingerprints(hashed: DataFrame, bits: int = 3) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fingerprint``."""
    groups = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_pairs(groups.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    linked = groups.join(roots, "fingerprint")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    merged = linked.join(lowest, "root").select("fingerprint", "linked_id")
    components = groups.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    # Written first, so that the join can split a fingerprint with very many copies.
    return hashed.join(checkpointed(components), "fingerprint")


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``bits`` differing bits. Repeated rows get repeated results. Null
    and empty texts share fingerprint zero and link like any other. An empty
    table gives an empty result.
    """
    return group_fingerprints(checkpointed(fingerprints(documents, shingle)), bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Of rows that repeat both ``doc_id`` and text, one stays. Rows without a
    ``doc_id`` count as the same document only if their texts are equal. Where an
    id stands on several texts, each is judged by itself.
    """
    grouped = group_fingerprints(checkpointed(fingerprints(documents, shingle)), bits)
    surplus = grouped.where("doc_id <> component_id").select("doc_id", "content").distinct()
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "text", F.xxhash64("text").alias("content"))
    return rows.join(surplus, ["doc_id", "content"], "left_anti").dropDuplicates(["doc_id", "text"]).select("document.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by three-word shingles and up to three differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
