"""Passages that repeat across documents, from a sparse suffix array.

Suffixes are kept only where the text itself selects them: at the smallest hash
of 20 words within every stretch of 50 words. Any repeated passage of 50 words
therefore holds a suffix start at the same place in all its copies.

Starts whose 20 words occur in one document alone are dropped. The others get
their context, the words that a passage of 50 around them could hold; equal
contexts collapse to one. Sorted by the words that follow, each suffix is
compared with its neighbours, and every match is extended left and right. What
reaches 50 words is marked in all documents that share the context, and marks
that touch are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.sources.storage import new_run_dir, written

SHORTEST = 50
GRAM = 20
STRETCH = SHORTEST - GRAM + 1


class WordHashes(dict):
    """Remembers the hash of each word; forgets all at 250,000 words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + (a >> np.uint64(31)))
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def suffix_starts(words: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the selected suffixes, and the hashes of their first ``GRAM`` words."""
    n = len(words)
    if n < SHORTEST:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    one = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=n)
    two = _mixed(one[:-1], one[1:])
    four = _mixed(two[:-2], two[2:])
    eight = _mixed(four[:-4], four[4:])
    sixteen = _mixed(eight[:-8], eight[8:])
    gram = _mixed(sixteen[:-4], four[16:])
    lowest = np.lib.stride_tricks.sliding_window_view(gram, STRETCH).argmin(axis=1)
    starts = np.unique(lowest + np.arange(len(lowest)))
    # One word repeated over and over makes equal neighbours; one in each stretch speaks for them.
    follows = np.concatenate(([False], (np.diff(starts) == 1) & (gram[starts[1:]] == gram[starts[:-1]])))
    place = np.arange(len(starts))
    since = place - np.maximum.accumulate(np.where(follows, 0, place))
    last = ~np.append(follows[1:], False)
    starts = starts[(since % STRETCH == 0) | last]
    return starts, gram[starts].view(np.int64)


class Suffix(NamedTuple):
    context: int
    gram: int
    doc_id: int
    everywhere: bool  # whether several documents hold this context
    after: list[str]
    before: list[str]

    def only_in(self, other: Suffix) -> bool:
        """Whether both stand in the same document and nowhere else."""
        return self.doc_id == other.doc_id and not self.everywhere and not other.everywhere


def common_start(a: list[str], b: list[str]) -> int:
    """How many words the two lists share from their start."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``first_word`` and ``end_word`` (exclusive, counted from 0) of every repeated passage.

    A passage counts if at least 50 words in a row also stand in a document with
    another ``doc_id``. Words are runs of anything but ASCII white space. Exact
    copies are passages from end to end. Null, empty and shorter texts have none;
    rows that repeat a ``doc_id`` count as one document.
    """
    session = documents.sparkSession
    run = new_run_dir(session, "repeated-passages")

    def selected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [suffix_starts((text or "").encode("utf-8", "surrogatepass").split(), hashes) for text in batch["text"]]
            counts = [len(starts) for starts, _ in found]
            yield pd.DataFrame(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
                    "start": np.concatenate([starts for starts, _ in found]),
                    "gram": np.concatenate([gram for _, gram in found]),
                }
            )

    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    starts = written(texts.mapInPandas(selected, "doc_id long, start int, gram long"), run, "starts")
    # Written first, so that the join can split a phrase with very many starts.
    shared = written(
        starts.groupBy("gram").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("gram"), run, "shared"
    )
    by_document = (
        starts.join(shared, "gram").groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "gram"))).alias("starts"))
    )

    def in_context(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["starts"]):
                words = text.encode("utf-8", "surrogatepass").split()
                for at in found:
                    start = at["start"]
                    before = words[max(0, start - SHORTEST + GRAM) : start][::-1]
                    rows.append((doc_id, start, at["gram"], b" ".join(words[start : start + SHORTEST]).decode(), b" ".join(before).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "gram", "after", "before"])

    placed = texts.join(by_document, "doc_id").mapInPandas(in_context, "doc_id long, start int, gram long, after string, before string")
    suffixes = written(placed.withColumn("context", F.xxhash64("after", "before")), run, "suffixes", "zstd")
    contexts = written(
        suffixes.groupBy("gram", "after", "before", "context").agg(
            F.min("doc_id").alias("doc_id"), (F.min("doc_id") < F.max("doc_id")).alias("everywhere")
        ),
        run,
        "contexts",
        "zstd",
    )
    matches = written(sorted_matches(contexts, ["gram", "after", "before"]), run, "forward").unionByName(
        written(sorted_matches(contexts, ["gram", "before", "after"]), run, "backward")
    )
    # Two contexts for each range; written first, so that one task reads these alone.
    edges = written(contexts.join(matches.where("left is null").select("context").distinct(), "context"), run, "borders").coalesce(1)
    between = [compared(edges.sortWithinPartitions("gram", *order)) for order in (("after", "before"), ("before", "after"))]
    matches = matches.unionByName(between[0]).unionByName(between[1])
    marks = suffixes.select("doc_id", "start", "context").join(matches.where("left is not null").distinct(), "context")
    return merged_marks(marks.select("doc_id", (F.col("start") - F.col("left")).alias("first_word"), (F.col("start") + F.col("right")).alias("end_word")))


def sorted_matches(contexts: DataFrame, order: list[str]) -> DataFrame:
    """Compare neighbours in the given order, within ranges of it.

    The first and last context of each range come back with a null match, so
    that neighbours on either side of a border can be compared as well.
    """
    return compared(contexts.repartitionByRange(*order).sortWithinPartitions(*order))


def compared(contexts: DataFrame) -> DataFrame:
    """``context``, ``left`` and ``right``: how far a match with a neighbour reaches around the suffix start.

    Each context meets the nearest one from another document on either side.
    The ends of every partition are reported with nulls.
    """

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own: list[Suffix] = []  # the latest contexts in a row that stand in one and the same document
        other = last = None  # the nearest context ahead of them; the latest of all
        for batch in batches:
            rows = []
            for values in batch[["context", "gram", "doc_id", "everywhere", "after", "before"]].itertuples(index=False):
                suffix = Suffix(*values[:4], values[4].split(" "), values[5].split(" ") if values[5] else [])
                if last is None:
                    rows.append((suffix.context, None, None))
                if last is None or last.gram != suffix.gram:
                    own, other = [], None
                if own and suffix.only_in(own[-1]):
                    partners = [other] if other else []
                    own.append(suffix)
                else:
                    partners, other, own = own, own[-1] if own else None, [suffix]
                if suffix.everywhere and len(suffix.before) + len(suffix.after) >= SHORTEST:
                    rows.append((suffix.context, len(suffix.before), len(suffix.after)))
                for partner in partners:
                    left, right = common_start(suffix.before, partner.before), common_start(suffix.after, partner.after)
                    if left + right >= SHORTEST:
                        rows += [(suffix.context, left, right), (partner.context, left, right)]
                last = suffix
            yield as_frame(rows)
        if last is not None:
            yield as_frame([(last.context, None, None)])

    def as_frame(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["context", "left", "right"])
        return found.astype({"context": "int64", "left": "Int32", "right": "Int32"})

    return contexts.mapInPandas(matched, "context long, left int, right int")


def merged_marks(marks: DataFrame) -> DataFrame:
    """Merge the marks of a document that overlap or touch."""
    order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_word") <= reached, 0).otherwise(1)
    return (
        marks.distinct()
        .withColumn("opens", opens)
        .withColumn("passage", F.sum("opens").over(order))
        .groupBy("doc_id", "passage")
        .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
        .drop("passage")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the repeated passages of all documents."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
