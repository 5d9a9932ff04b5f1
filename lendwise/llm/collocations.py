"""Collocations: phrases of up to four words that occur far oftener than their parts would by chance.

Counting every phrase of a corpus exactly would shuffle each of them as text, and
nearly all are rare. So the corpus is read twice. The first pass shuffles packed
hashes of phrases. Each hash partition merges them into a Misra-Gries summary
with more counters than its mass divided by the threshold, so no frequent phrase
can fall out. The survivors set bits in a filter of fixed size. The second pass
counts only phrases that pass the filter, now by their words, and exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.sources.storage import new_run_dir, written

LONGEST = 4
#: Words counted together before anything leaves a task.
BLOCK_WORDS = 2_000_000
#: Phrases, repeats included, that one hash partition is meant to hold.
PARTITION_MASS = 32_000_000
#: The filter has at most two to this power of bits, 64 MB.
FILTER_BITS = 29
LEAST_FILTER_BITS = 21
#: Marks that end a piece of text become this one, which can then stand in no word.
BREAK = b"."
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


class Vocabulary(dict):
    """Numbers words from 1 in order of appearance; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.words = [BREAK]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Languages with the numbers of their words in order, and the words that the numbers stand for.

    ASCII capitals are lowered. A language's texts are joined by ends of pieces.
    """
    vocabulary, held, waiting = Vocabulary(), 0, {}
    for batch in batches:
        for text, lang in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist()):
            words = text.lower().translate(PIECE_ENDS).replace(BREAK, b" . ").split()
            words.append(BREAK)
            waiting.setdefault(lang, []).append(np.fromiter(map(vocabulary.__getitem__, words), dtype=np.uint32, count=len(words)))
            held += len(words)
            if held >= BLOCK_WORDS:
                for lang, parts in waiting.items():
                    yield lang, np.concatenate(parts), vocabulary.words
                vocabulary, held, waiting = Vocabulary(), 0, {}
    for lang, parts in waiting.items():
        yield lang, np.concatenate(parts), vocabulary.words


def phrase_hashes(lang: str, numbers: np.ndarray, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one to ``LONGEST`` words: where they start, and their 64-bit hashes."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))[numbers]
    inside = numbers != 0
    rolled, whole = np.full(len(numbers), xxhash.xxh64_intdigest(lang.encode()), dtype=np.uint64), np.ones(len(numbers), dtype=bool)
    for length in range(1, min(LONGEST, len(numbers)) + 1):
        last = len(numbers) - length + 1
        rolled = (rolled[:last] ^ hashes[length - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(32)
        whole = whole[:last] & inside[length - 1 :]
        starts = np.flatnonzero(whole)
        yield starts, rolled[starts]


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with all their lowest bytes first, then the next, and so on."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1).T.tobytes(), dtype="<u4")


class Summary:
    """A Misra-Gries summary of counted keys, merged from parts.

    When there are more than ``capacity`` keys, the count of the first one too
    many is taken off all, and keys without a count go. A count is thus too low
    by ``taken`` at most. ``taken`` never reaches ``threshold``, so a key that
    occurs that often always stays; should the capacity be below the mass
    divided by the threshold, the summary grows instead.
    """

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold, self.taken = capacity, threshold, 0
        self.keys, self.counts = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(self.capacity, len(self.keys)):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[keys for keys, _ in self.parts]])
        counts = np.concatenate([self.counts, *[counts for _, counts in self.parts]])
        self.parts, self.waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first)
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.taken + cut < self.threshold:
                self.taken += cut
                self.keys, self.counts = self.keys[self.counts > cut], self.counts[self.counts > cut] - cut

    def frequent(self) -> np.ndarray:
        """All keys that may occur ``threshold`` times; few others."""
        self.merge()
        return self.keys[self.counts + self.taken >= self.threshold]


def frequent_phrases(texts: DataFrame, threshold: int) -> np.ndarray:
    """A filter with the bit of every frequent phrase set, found by the leading bits of the phrase's hash."""
    mass = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    fewest = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_bits = min(18, max(mass // PARTITION_MASS, fewest).bit_length())
    filter_bits = min(FILTER_BITS, max(LEAST_FILTER_BITS, (8 * mass // threshold).bit_length()))
    capacity = 2 * (mass >> part_bits) // threshold + 1024

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in word_blocks(batches):
            keys = np.sort(np.concatenate([hashes for _, hashes in phrase_hashes(lang, numbers, words)] or [np.zeros(0, dtype=np.uint64)]))
            first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
            counts, keys = np.diff(np.append(first, len(keys))), keys[first]
            parts = (keys >> np.uint64(64 - part_bits)).astype(np.int64)
            keys = (keys >> np.uint64(32 - part_bits)).astype(np.uint32)
            edges = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1], [True]))) if len(keys) else [0]
            spans = list(zip(edges[:-1], edges[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([parts[a] for a, _ in spans], pa.int32()),
                    pa.array([packed(np.diff(keys[a:b], prepend=np.uint32(0))) for a, b in spans], pa.binary()),
                    pa.array([packed(counts[a:b]) for a, b in spans], pa.binary()),
                ],
                ["part", "steps", "counts"],
            )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = summary = None
        for batch in batches:
            for now, steps, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if now != part:
                    if summary:
                        yield bits(part, summary.frequent())
                    part, summary = now, Summary(capacity, threshold)
                summary.add(np.cumsum(unpacked(steps), dtype=np.uint32), unpacked(counts))
        if summary:
            yield bits(part, summary.frequent())

    def bits(part: int, keys: np.ndarray) -> pa.RecordBatch:
        own = np.zeros(1 << (filter_bits - part_bits), dtype=bool)
        own[keys >> np.uint32(32 - filter_bits + part_bits)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(own).tobytes()], pa.binary())], ["part", "bits"])

    summaries = texts.mapInArrow(summarised, "part int, steps binary, counts binary")
    found = summaries.repartition("part").sortWithinPartitions("part").mapInArrow(merged, "part int, bits binary")
    every = np.zeros((1 << part_bits, 1 << (filter_bits - part_bits - 3)), dtype=np.uint8)
    for row in found.collect():
        every[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return every.ravel()


def passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter has the bit of each hash set."""
    at = (hashes >> np.uint64(65 - (8 * len(bits)).bit_length())).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def grouped(hashes: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One row for each distinct phrase, and how often it occurs; ``columns`` hold the numbers of its words.

    Should two phrases share a hash, those that differ from the first are
    returned one by one, so that nothing is ever added to another phrase.
    """
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
    sizes = np.diff(np.append(first, len(order)))
    alike = np.all([column[order] == np.repeat(column[order[first]], sizes) for column in columns], axis=0)
    others = order[~alike]
    return np.concatenate((order[first], others)), np.concatenate((np.add.reduceat(alike, first, dtype=np.int64), np.ones(len(others), dtype=np.int64)))


def count_phrases(documents: DataFrame, threshold: int) -> DataFrame:
    """``lang``, ``words`` (1 to ``LONGEST``), ``phrase`` and ``count`` of every phrase with ``threshold`` occurrences or more.

    Rows with 0 ``words`` hold the number of all words of a language.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    shared = documents.sparkSession.sparkContext.broadcast(frequent_phrases(texts, threshold))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in word_blocks(batches):
            yield rows(lang, 0, [b""], [np.count_nonzero(numbers)])
            for length, (starts, hashes) in enumerate(phrase_hashes(lang, numbers, words), start=1):
                stays = passing(hashes, shared.value)
                if stays.any():
                    columns = [numbers[starts[stays] + k] for k in range(length)]
                    one, counts = grouped(hashes[stays], columns)
                    spelt = zip(*[map(words.__getitem__, column[one].tolist()) for column in columns])
                    yield rows(lang, length, list(map(b" ".join, spelt)), counts)

    def rows(lang: str, length: int, phrases: list[bytes], counts) -> pa.RecordBatch:
        n = len(phrases)
        columns = [pa.array([lang] * n), pa.array([length] * n, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "count"])

    found = texts.mapInArrow(counted, "lang string, words int, phrase string, count long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")).where((F.col("words") == 0) | (F.col("count") >= threshold))


def part(words: str, first: str, length: str) -> str:
    return f"array_join(slice({words}, {first}, {length}), ' ')"


def collocations(documents: DataFrame, threshold: int = 30, most: int = 2000) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to four words.

    ``a`` is how often a phrase occurs. It is cut where its parts, which occur
    ``l`` and ``r`` times, explain it best; ``score`` is then
    2,000,000 * a / (l + r), rounded down. Phrases with fewer than ``threshold``
    occurrences are left out, and so are those that mostly (80 in 100) stand
    inside one longer phrase. ``n`` counts all words of the language.

    Phrases stay within the marks and lines of a text. A null language counts as
    ``und``. Null and empty texts have no words, repeated rows count each time,
    and an empty table gives an empty result. Only ``text`` and ``lang`` are read.
    """
    run = new_run_dir(documents.sparkSession, "collocations")
    counted = written(count_phrases(documents, threshold), run, "phrases")
    known = counted.where("words > 0").select("lang", "phrase", "count")
    longer = counted.where("words > 1").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))

    cuts = longer.select("lang", "phrase", "a", "parts", F.explode(F.expr("sequence(1, size(parts) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(part("parts", "1", "k")).alias("left"), F.expr(part("parts", "k + 1", "size(parts) - k")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").cast("long")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = "flatten(transform(sequence(2, size(parts) - 1), n -> transform(sequence(1, size(parts) - n + 1), i -> struct(i, n))))"
    within = longer.where("size(parts) > 2").select("lang", "a", "parts", F.explode(F.expr(spans)).alias("span"))
    within = within.groupBy("lang", F.expr(part("parts", "span.i", "span.n")).alias("phrase")).agg(F.max("a").alias("around"))
    free = best.join(within, ["lang", "phrase"], "left").where("around is null or 5 * cast(around as decimal(20, 0)) < 4 * cast(a as decimal(20, 0))")

    # Ranked in slices first, so that no task sorts all phrases of a language.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading = free.withColumn("slice", F.pmod(F.hash("phrase"), F.lit(slices)))
    leading = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= most)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    totals = counted.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
