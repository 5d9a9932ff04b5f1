"""Quality rules: counted text statistics, judged by monotonic boosted trees.

A document is kept if it passes two plain rules (enough words, not mostly
repeated phrases) and the trees do not find it likelier bad than good. More
symbols, repeated lines, repeated phrases, shouting or table bars can only
lower a document's score, whatever the training sample happens to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.boosting import BoostedTrees, fit_trees
from lendwise.llm.samples import labelled_texts

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics the trees see, and the direction in which each may move the score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_phrases": -1,
    "capitals": -1, "bars": -1, "marks": -1, "digits": -1, "distinct_words": 0, "follows_itself": -1,
}


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words lying in a run of ``window`` words that occurs twice or more."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        runs = (runs ^ ids[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    change = np.zeros(len(ids) + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    change[starts] += 1
    np.subtract.at(change, starts + window, 1)
    return int((change[:-1].cumsum() > 0).sum())


def describe(text: str | None) -> tuple[list[int], list[float]]:
    """The five counts of a text, and its statistics in the order of ``FEATURES``.

    Words are runs of anything but ASCII white space. A null text has no words.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    by_byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    continued = int(by_byte[0x80:0xC0].sum())
    chars = len(data) - continued - int(by_byte[list(SPACES)].sum())
    symbols = int(by_byte[list(SYMBOLS)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=n).view(np.uint64)
    repeated = repeated_words(ids)
    letters = max(1, int(by_byte[65:91].sum() + by_byte[97:123].sum()))
    per_char, per_word = max(1, chars), max(1, n)
    marks = int(by_byte[33:48].sum() + by_byte[58:65].sum() + by_byte[91:97].sum() + by_byte[123:127].sum())
    statistics = [
        float(np.log1p(n)), chars / per_word, symbols / per_char, repeated_lines / max(1, len(lines)),
        repeated / per_word, int(by_byte[65:91].sum()) / letters, int(by_byte[ord("|")]) / per_word,
        marks / per_char, int(by_byte[48:58].sum()) / per_char,
        len(set(words)) / per_word,
        int((ids[1:] == ids[:-1]).sum()) / per_word if n > 1 else 0.0,
    ]
    return [n, chars, symbols, repeated_lines, repeated], statistics


def fit_quality_trees(documents: DataFrame, labels: DataFrame, rows: int = 20_000) -> BoostedTrees:
    """Fit the trees on the statistics of at most about ``rows`` labelled documents."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [describe(text)[1] for text in batch["text"]]
            yield pd.DataFrame(found, columns=list(FEATURES)).assign(label=batch["label"].to_numpy())

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int"
    sample = labelled_texts(documents, labels, "quality", rows).select("text", "label")
    table = sample.mapInPandas(measured, schema).toPandas().sort_values([*FEATURES, "label"])
    x, y = table[list(FEATURES)].to_numpy(dtype=float), table["label"].to_numpy(dtype=float)
    return fit_trees(x, y, monotone=np.array(list(FEATURES.values())))


def judge_quality(documents: DataFrame, model: BoostedTrees, keep_from: float = 0.5) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``quality`` (0 to 1) and ``kept`` of every document.

    Each row of ``documents`` gives one row: repeated rows give repeated
    results, and null or empty texts count nothing and fail the plain rules.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """

    counts = ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{counts}, base_failed boolean, quality double, kept boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        found = [describe(text) for text in texts]
        out = pd.DataFrame([counts for counts, _ in found], columns=COUNTS, dtype="int64")
        x = np.array([statistics for _, statistics in found], dtype=float).reshape(len(found), len(FEATURES))
        out["base_failed"] = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
        out["quality"] = 1 / (1 + np.exp(-model.margin(x)))
        out["kept"] = ~out["base_failed"] & (out["quality"] >= keep_from)
        return out

    return documents.select("doc_id", judged("text").alias("verdict")).select("doc_id", "verdict.*")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the labelled documents and judge all of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(documents, fit_quality_trees(documents, labels))
