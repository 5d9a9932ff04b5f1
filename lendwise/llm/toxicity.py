"""Toxicity: boosted trees over lexicon densities and signs of hostility.

The lexicon starts from common insults and grows by the words, and the word
beginnings, that are far more frequent in toxic training texts than in others.
The trees then see how dense lexicon words are, how close they stand to a
second-person pronoun, and how much a text shouts, punctuates and disguises its
words. An isotonic fit on rows that the trees have not seen turns their output
into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.boosting import BoostedTrees, Calibration, fit_isotonic, fit_trees
from lendwise.llm.samples import fold, labelled_texts

#: Insults that need no evidence from the training texts.
INSULTS = (
    "arsehole asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiotic imbecile jerk loser "
    "moron pathetic scum scumbag stupid trash ugly useless vermin worthless "
    "abschaum arschloch dummkopf trottel versager "
    "abruti connard imbécile ordure salaud "
    "basura escoria estúpido gilipollas imbécil"
).split()
#: Pronouns that address the reader, in English, German, French and Spanish.
ADDRESS = (
    "you your yours yourself u ur du dich dir dein deine euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()
#: Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!|", "oieastbasil")
BEGINNINGS = range(4, 8)
INSULT, ADDRESSED, DISGUISED, SHOUTED = 1, 2, 4, 8
NEAR = 5
FEATURES = ["insults", "insult_share", "near_you", "near_you_share", "addressed", "disguised", "shouted", "capitals", "marks", "exclamations"]
EDGES = "\"'`.,;:!?()[]{}<>*#%&$|/\\_-~+=…«»„“”‘’"


def terms(word: str) -> list[str]:
    """A bare lower-case word, and its beginnings marked with a trailing dash."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if n <= len(word))] if word else []


class WordKinds(dict):
    """Remembers each word's kinds; forgets all at 250,000 words."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon, self.address = lexicon, frozenset(ADDRESS)

    def __missing__(self, word: str) -> int:
        if len(self) >= 250_000:
            self.clear()
        bare = word.strip(EDGES)
        low = bare.lower()
        kind = ADDRESSED * (low in self.address) | SHOUTED * (len(bare) > 2 and bare.isupper())
        if not low.isalpha() and any(map(str.isalpha, low)):
            plain = "".join(filter(str.isalpha, low.translate(DISGUISES)))
            if not self.lexicon.isdisjoint(terms(plain)):
                kind |= INSULT | DISGUISED
        if not self.lexicon.isdisjoint(terms(low)):
            kind |= INSULT
        self[word] = kind
        return kind


def hostility(text: str | None, kinds: WordKinds) -> list[float]:
    """A text's statistics in the order of ``FEATURES``; all zero without words."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    kind = np.fromiter(map(kinds.__getitem__, words), dtype=np.uint8, count=n)
    insults, addressed = np.flatnonzero(kind & INSULT), np.flatnonzero(kind & ADDRESSED)
    near = 0
    if len(insults) and len(addressed):
        at = np.searchsorted(addressed, insults)
        before = insults - addressed[np.maximum(at - 1, 0)]
        after = addressed[np.minimum(at, len(addressed) - 1)] - insults
        near = int(((np.abs(before) <= NEAR) | (np.abs(after) <= NEAR)).sum())
    data = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    capitals, letters = int(data[65:91].sum()), int(data[65:91].sum() + data[97:123].sum())
    marks = int(data[33:48].sum() + data[58:65].sum() + data[91:97].sum() + data[123:127].sum())
    return [
        float(min(len(insults), 20)), len(insults) / n, float(near), near / n, len(addressed) / n,
        int((kind & DISGUISED > 0).sum()) / n, int((kind & SHOUTED > 0).sum()) / n,
        capitals / max(1, letters), marks / max(1, len(text)), int(data[33]) / n,
    ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: BoostedTrees
    calibration: Calibration

    def score(self, texts: pd.Series, kinds: WordKinds) -> np.ndarray:
        x = np.array([hostility(text, kinds) for text in texts], dtype=float).reshape(len(texts), len(FEATURES))
        return self.calibration(self.trees.margin(x))


def learn_lexicon(sample: DataFrame, evidence: float = 18.0, most: int = 20_000) -> frozenset[str]:
    """Terms whose presence speaks for label 1, from a sample of ``text`` and ``label``.

    A term is taken if its log-likelihood ratio reaches ``evidence`` and at
    least nine in ten texts that hold it are toxic. ``most`` bounds the lexicon;
    the strongest terms stay.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                words = {word.strip(EDGES) for word in set(text.lower().split())}
                found[label].update({term for word in words for term in terms(word)})
            every = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({"term": every, "toxic": [found[1][t] for t in every], "clean": [found[0][t] for t in every]})

    totals = sample.agg(F.sum("label"), F.count("label")).first()
    toxic, texts = totals[0] or 0, totals[1]
    if not toxic or toxic == texts:
        return frozenset(INSULTS)
    share = toxic / texts
    holds = F.col("toxic") + F.col("clean")
    ratio = lambda part, expected: F.when(part > 0, part * F.log(part / (holds * expected))).otherwise(0.0)
    strength = 2 * (ratio(F.col("toxic"), share) + ratio(F.col("clean"), 1 - share))
    rows = (
        sample.mapInPandas(counted, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 9 * F.col("clean")) & (F.col("toxic") > 2))
        .withColumn("strength", strength)
        .where(F.col("strength") >= evidence)
        .orderBy(F.desc("strength"), "term")
        .limit(most)
        .collect()
    )
    return frozenset(INSULTS) | {row["term"] for row in rows}


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 20_000) -> ToxicityModel:
    """Fit on at most about ``rows`` labelled documents.

    Folds 1 and 2 give the lexicon, so that folds 3 and 4, which fit the trees,
    meet it as an unseen text would. If these two hold only one label or none,
    nothing can be learned, and every text scores 0. For the calibration each of the two is
    scored by trees fitted on the other. Scoring then uses a lexicon learned
    from all four folds, which knows more terms of the same kind.
    """
    sample = labelled_texts(documents, labels, "toxic", rows).persist()
    lexicon = learn_lexicon(sample.where("fold in (1, 2)"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = WordKinds(lexicon)
        for batch in batches:
            found = [hostility(text, kinds) for text in batch["text"]]
            yield pd.DataFrame(found, columns=FEATURES).assign(label=batch["label"].to_numpy(), fold=batch["fold"].to_numpy())

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", label int, fold int"
    seen = sample.where("fold in (3, 4)").mapInPandas(measured, schema).toPandas().sort_values([*FEATURES, "label"])
    full_lexicon = learn_lexicon(sample)
    sample.unpersist()
    x, y, part = seen[FEATURES].to_numpy(dtype=float), seen["label"].to_numpy(dtype=float), seen["fold"].to_numpy()
    if not 0 < y.sum() < len(y):
        return ToxicityModel(full_lexicon, fit_trees(x, y), Calibration(np.zeros(1), np.zeros(1)))
    rising = np.array([1, 1, 1, 1, 0, 0, 0, 0, 0, 0])
    margin = np.zeros(len(y))
    for held in (3, 4):
        margin[part == held] = fit_trees(x[part != held], y[part != held], rising, depth=3).margin(x[part == held])
    return ToxicityModel(full_lexicon, fit_trees(x, y, rising, depth=3), fit_isotonic(margin, y))


def toxicity(model: ToxicityModel) -> Column:
    """The score of each ``text``, from 0 to 1. Only the texts go to Python."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = WordKinds(model.lexicon)
        for texts in batches:
            yield pd.Series(model.score(texts, kinds))

    return scored("text")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``documents``.

    Null and empty texts score as texts without any sign of hostility. Repeated
    rows give repeated results, and an empty table gives an empty one.
    """
    scores = documents.select("doc_id", toxicity(model).alias("score"))
    return scores.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents`` that score below one half, with all their columns."""
    return documents.where(toxicity(model) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the labelled documents and score all of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_toxicity(documents, fit_toxicity(documents, labels))
