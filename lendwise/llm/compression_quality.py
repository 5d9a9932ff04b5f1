"""Text quality from compression: which dictionary makes a text smaller?

One zstandard dictionary is trained on good texts and one on bad. Every text is
compressed with both, piece by piece, so that a long text cannot become its own
dictionary. The difference of the two sizes, relative to their sum, is mapped to
the probability of good quality by an isotonic fit on rows that the
dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.boosting import Calibration, fit_isotonic
from lendwise.llm.samples import fold, labelled_texts

PIECE = 1024
LEVEL = 3
DICTIONARY_BYTES = 64 * 1024


def pieces(text: str | None) -> list[bytes]:
    """The whole text as UTF-8, in pieces of up to ``PIECE`` bytes."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    calibration: Calibration

    def differences(self, texts: pd.Series) -> np.ndarray:
        """For each text, from -1 to 1: how much smaller the good dictionary makes it."""
        sizes = []
        compressors = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        for text in texts:
            parts = pieces(text)
            sizes.append([sum(len(compressor.compress(part)) for part in parts) for compressor in compressors])
        good, bad = np.array(sizes, dtype=float).reshape(len(sizes), 2).T
        return (bad - good) / np.maximum(good + bad, 1)

    def score(self, texts: pd.Series) -> np.ndarray:
        return self.calibration(self.differences(texts))


def _dictionary(texts: pd.Series) -> bytes:
    """A dictionary trained on the texts' pieces, or their plain content if they are too few to train on."""
    samples = [piece for text in texts for piece in pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit_compression(documents: DataFrame, labels: DataFrame, rows: int = 20_000, train_bytes: int = 8_000_000) -> CompressionModel:
    """Fit on at most about ``rows`` labelled documents.

    Folds 1 and 2 train the dictionaries, each on texts of about ``train_bytes``
    at most; folds 3 and 4 calibrate.
    """
    sample = labelled_texts(documents, labels, "quality", rows).persist()
    trained = {}
    for label in (1, 0):
        texts = sample.where(f"fold in (1, 2) and label = {label}").select("text")
        total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1.0, train_bytes / max(1, total)) * (1 << 30))
        trained[label] = _dictionary(texts.where(drawn).toPandas()["text"].sort_values())
    raw = CompressionModel(trained[1], trained[0], fit_isotonic(np.zeros(0), np.zeros(0)))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"difference": raw.differences(batch["text"]), "label": batch["label"]})

    seen = sample.where("fold in (3, 4)").mapInPandas(measured, "difference double, label int").toPandas()
    sample.unpersist()
    return CompressionModel(raw.good, raw.bad, fit_isotonic(seen["difference"].to_numpy(), seen["label"].to_numpy(dtype=float)))


def score_compression(documents: DataFrame, model: CompressionModel, good_from: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row.

    Null and empty texts compress alike with either dictionary and get the score of no difference.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    scores = documents.select("doc_id", scored("text").alias("score"))
    return scores.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= good_from).cast("int").alias("predicted"))


def document_compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the labelled documents and score all of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_compression(documents, fit_compression(documents, labels))
