"""Labelled rows to fit a classifier on, and the column that holds rows out."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
SHINGLE = 3
MIN_HASHES = 4


def fold(doc_id: str | Column) -> Column:
    """0 to 4 by document id; fold 0 is held out and never trained on."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(FOLDS))


def sketch(text: str) -> bytes:
    """``MIN_HASHES`` independent min-hashes of the text's word shingles.

    Two texts agree in all of them with the fourth power of the share of
    shingles that they have in common: near copies mostly do, and texts that
    share no more than some words or phrases do not. A text with fewer words
    than ``SHINGLE`` has one shingle of all its words.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    ids = np.zeros(max(SHINGLE, len(words)), dtype=np.uint64)
    ids[: len(words)] = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(ids) - SHINGLE + 1
    shingles = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE):
        shingles = (shingles ^ ids[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(29)
    least = []
    for seed in range(1, MIN_HASHES + 1):
        mixed = (shingles ^ np.uint64(seed)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        least.append((mixed ^ (mixed >> np.uint64(33))).min())
    return np.array(least).tobytes()


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``fold`` (1 to 4) of about ``rows`` labelled documents at most.

    Rows are drawn by a hash of their id, so reruns agree. Only the drawn ids
    are broadcast, and ``rows`` bounds them. Near copies would make their own
    words look typical of a label, so of the texts with one label and one
    ``sketch`` only one remains. Null labels and null texts are left out.
    """
    usable = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"), fold("doc_id").alias("fold"))
        .where(F.col("label").isin(0, 1) & (F.col("fold") != 0))
        .dropDuplicates(["doc_id"])
    )
    share = min(1.0, rows / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())

    @F.pandas_udf("binary")
    def sketched(batch: pd.Series) -> pd.Series:
        return batch.map(sketch)

    row = F.struct("doc_id", "label", "fold", "text")
    return (
        texts.join(F.broadcast(drawn), "doc_id")
        .groupBy("label", sketched("text").alias("sketch"))
        .agg(F.min(row).alias("row"))
        .select("row.text", "row.label", "row.fold")
    )
