"""Benchmark decontamination by the q-gram lemma and banded alignment.

A text that holds a benchmark item of ``m`` characters with at most ``e`` edits
shares at least ``m + 1 - q(e + 1)`` of the item's q-grams with it, and all of
them lie within ``e`` diagonals of each other (text position minus item
position). So shared q-grams are counted in bands of diagonals that overlap by
half; only bands that reach the bound are aligned, in a band as narrow as the
edit budget.

The benchmark is the fixed side. It is cut into blocks of bounded size, and
every block meets every text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 8
EDITS = 0.1
#: Characters of benchmark text that one task holds at a time.
BLOCK_CHARS = 4_000_000
TABLE_BITS = 22
#: A q-gram that stands more often in an item, as in a ruled line, is left out of the count.
REPEATS = 16
STRETCH = 64


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def qgrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's characters, and a 64-bit code of the ``Q`` characters from each position."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    folded = (chars ^ (chars >> 8)).astype(np.uint8)
    n = len(folded) - Q + 1
    if n < 1:
        return chars, np.zeros(0, dtype=np.uint64)
    codes = np.empty(n, dtype="<u8")
    for shift in range(min(Q, n)):
        whole = folded[shift : shift + (n - shift + Q - 1) // Q * Q]
        codes[shift::Q] = whole[: len(whole) // Q * Q].view("<u8")
    return chars, codes


def edits_within(item: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    The part may start anywhere in the first ``2 * budget + 1`` characters. None
    if more than ``budget`` edits are needed.
    """
    width = 4 * budget + 1  # column k of row i stands for text position i + k - budget
    steps = np.arange(width)
    row = np.where((steps >= budget) & (steps <= 3 * budget), 0, budget + 1)
    padded = np.concatenate([np.full(budget + 1, -1), text.astype(np.int64), np.full(len(item) + width, -1)])
    for i, char in enumerate(item.astype(np.int64), start=1):
        changed = row + (padded[i : i + width] != char)
        skipped = np.append(row[1:], budget + 1) + 1
        best = np.minimum(changed, skipped)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > budget:
            return None
    end = int(row.argmin())
    return int(row[end]), len(item) + end - budget


class ItemIndex:
    """The q-grams of a block of benchmark items, each with its items and positions."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.texts = [plain(text) for _, text in items]
        found = [qgrams(text) for text in self.texts]
        self.chars = [chars for chars, _ in found]
        length = np.array([len(chars) for chars in self.chars], dtype=np.int64)
        # A short item gets fewer edits, so that the bound stays above half its q-grams' worth of chance.
        self.budget = np.maximum(0, np.minimum((EDITS * length).astype(np.int64), (length + 1 - Q) // (2 * Q)))
        self.bound = length + 1 - Q * (self.budget + 1)
        counted = [self._counted(codes, bound) for (_, codes), bound in zip(found, self.bound)]
        # A text may share all q-grams that are left out, so the bound falls by as many.
        self.bound -= np.array([np.count_nonzero(~stays) for stays in counted], dtype=np.int64)
        codes = np.concatenate([codes[stays] for (_, codes), stays in zip(found, counted)] or [np.zeros(0, dtype=np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.codes, first = np.unique(codes[order], return_index=True)
        self.first = np.append(first, len(codes))
        self.item = np.repeat(np.arange(len(items)), [np.count_nonzero(stays) for stays in counted])[order]
        self.position = np.concatenate([np.flatnonzero(stays) for stays in counted] or [np.zeros(0, dtype=np.int64)])[order]
        # A text that holds an item has, in some stretch of STRETCH characters, this many of the item's q-grams.
        self.longest = int((length + self.budget).max(initial=0))
        self.dense = int((self.bound // -(-(length + self.budget) // STRETCH)).min(initial=STRETCH))
        self.known = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.known[self._slot(self.codes)] = True

    @staticmethod
    def _counted(codes: np.ndarray, bound: int) -> np.ndarray:
        """Which q-grams of an item count: all but much repeated ones, unless too few would be left to find it by."""
        _, which, times = np.unique(codes, return_inverse=True, return_counts=True)
        common = times[which] > REPEATS
        return ~common if 4 * np.count_nonzero(common) <= 3 * bound else np.ones(len(codes), dtype=bool)

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def matches(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(item_id, edits, end)`` of each item found in the text; ``end`` counts plain characters."""
        text = plain(text)
        chars, codes = qgrams(text)
        if not len(codes) or not len(self.codes):
            return []
        at = np.flatnonzero(self.known[self._slot(codes)])
        at = self._promising(at)
        if not len(at):
            return []
        place = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[place] == codes[at]
        at, place = at[real], place[real]
        many = self.first[place + 1] - self.first[place]
        hit = np.repeat(self.first[place], many) + np.arange(many.sum()) - np.repeat(many.cumsum() - many, many)
        item = self.item[hit]
        diagonal = np.repeat(at, many) - self.position[hit] + self.longest
        half = self.budget[item] + 1
        bands = []
        for moved in (0, 1):  # two sets of bands, each 2 (e + 1) diagonals wide, moved by half a width
            keys, counts = np.unique((item << 40) | ((diagonal + moved * half) // (2 * half)), return_counts=True)
            owner = keys >> 40
            full = counts >= self.bound[owner]
            low = (keys & ((1 << 40) - 1)) * 2 * (self.budget[owner] + 1) - moved * (self.budget[owner] + 1)
            bands += zip(owner[full].tolist(), (low[full] - self.longest).tolist())
        found: dict[int, tuple[int, int, int]] = {}
        for k, start in sorted(set(bands)):
            if self.ids[k] in found and found[self.ids[k]][1] == 0:
                continue
            budget, m = int(self.budget[k]), len(self.chars[k])
            region = slice(max(0, start - budget), start + 3 * budget + 2 + m)
            exact = text.find(self.texts[k], region.start, region.stop)
            best = (0, exact + m) if exact >= 0 else self._align(k, chars, start)
            if best and (self.ids[k] not in found or best[0] < found[self.ids[k]][1]):
                found[self.ids[k]] = (self.ids[k], *best)
        return sorted(found.values())

    def _promising(self, at: np.ndarray) -> np.ndarray:
        """Of the positions of known q-grams, those within an item's length of a dense stretch."""
        if len(at) < self.dense:
            return at[:0]
        stretch = at[: len(at) - self.dense + 1][at[self.dense - 1 :] - at[: len(at) - self.dense + 1] < STRETCH]
        if not len(stretch):
            return stretch
        after = np.searchsorted(stretch, at)
        ahead = stretch[np.minimum(after, len(stretch) - 1)] - at
        behind = at - stretch[np.maximum(after - 1, 0)]
        return at[(np.abs(ahead) <= self.longest + STRETCH) | (np.abs(behind) <= self.longest + STRETCH)]

    def _align(self, k: int, chars: np.ndarray, start: int) -> tuple[int, int] | None:
        """Align item ``k`` with the text around the diagonals from ``start`` up."""
        budget = int(self.budget[k])
        best = None
        for first in (start, start + budget + 1):
            first = max(0, first)
            found = edits_within(self.chars[k], chars[first : first + len(self.chars[k]) + 3 * budget + 1], budget)
            if found and (best is None or found[0] < best[0]):
                best = found[0], first + found[1]
        return best


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``block_chars`` characters.

    Null items and items whose plain text is shorter than a q-gram hold nothing
    to look for.
    """
    usable = benchmark.select("item_id", "text").where(F.length("text") > 0).distinct()
    blocks = -(-(usable.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    for block in range(blocks):
        chosen = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(row["item_id"], row["text"]) for row in chosen.orderBy("item_id", "text").collect()]
        if items := [(item_id, text) for item_id, text in items if len(plain(text)) >= Q]:
            yield items


def leaks(session: SparkSession, items: list[tuple[int, str]]) -> Column:
    """The items that each ``text`` holds, with edits and end. Only the texts go to Python.

    The index travels as bytes that carry their own code, so executors need not
    have this package.
    """
    index = session.sparkContext.broadcast(cloudpickle.dumps(ItemIndex(items)))

    @F.pandas_udf("array<struct<item_id: bigint, edits: int, end: bigint>>")
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = pickle.loads(index.value)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "edits", "end"), match)) for match in own.matches(text)] for text in texts], dtype=object)

    return searched("text")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``end`` for each benchmark item that a document holds.

    Case and white space do not count as edits, and ``end`` counts characters
    of the text without them. Null and empty texts hold nothing; repeated rows
    are reported as often as they occur. An empty table on either side gives an
    empty result.
    """
    session = documents.sparkSession
    kind = dict(documents.dtypes)["doc_id"]
    found = session.createDataFrame([], f"doc_id {kind}, item_id long, edits int, end long")
    for items in item_blocks(benchmark):
        matches = documents.select("doc_id", F.explode(leaks(session, items)).alias("match"))
        found = found.unionByName(matches.select("doc_id", "match.*"))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with all their columns."""
    for items in item_blocks(benchmark):
        documents = documents.where(F.size(leaks(documents.sparkSession, items)) == 0)
    return documents


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all documents for all benchmark items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_leaks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
