"""Collocations against a plain count of every phrase, and the guarantee of the summaries."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lendwise.llm.collocations import Summary, collocations, grouped, packed, unpacked


def plain(rows, threshold, most):
    """All phrases counted in dictionaries, then cut, dropped and ranked one by one."""
    counts, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and a >= threshold:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            found[lang, phrase] = (a, l, r, score)
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    out = []
    for lang in n:
        own = {phrase: row for (of, phrase), row in found.items() if of == lang}
        free = [
            (-score, -a, " ".join(phrase).encode(), l, r)
            for phrase, (a, l, r, score) in own.items()
            if not any(len(other) > len(phrase) and inside(phrase, other) and 100 * row[0] >= 80 * a for other, row in own.items())
        ]
        for rank, (score, a, phrase, l, r) in enumerate(sorted(free)[:most], start=1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def test_equals_a_plain_count(spark):
    pick = random.Random(11)
    words = "the cat sat On a Mat é 🐈 of and x\x1cy #".split(" ")
    marks = [" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "."]
    weights = [1 / (k + 1) for k in range(len(words))]
    text = lambda size: "".join(word + pick.choice(marks) for word in pick.choices(words, weights, k=size))
    rows = [(text(pick.randint(1, 60)), pick.choice(["en", "de", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", None), (" . ", "fr"), (text(20_000), "en"), ("New York City hall", "en")] + [("new york city", "en")] * 40
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, count int, phrase string").repartition(5)
    for threshold, most in ((30, 2000), (5, 7)):
        got = sorted(tuple(row) for row in collocations(table, threshold, most).collect())
        assert got == [row for row in plain(rows, threshold, most)] and len(got) > 20
    assert collocations(table.limit(0)).count() == 0


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), max_size=200), st.integers(1, 40), st.integers(1, 12))
def test_summary_keeps_every_frequent_key(items, threshold, capacity):
    summary, exact = Summary(capacity, threshold), Counter()
    for i in range(0, len(items), 7):
        keys, counts = np.array(items[i : i + 7]).T
        summary.add(keys.astype(np.uint32), counts)
        for key, count in items[i : i + 7]:
            exact[key] += count
    assert set(summary.frequent().tolist()) >= {key for key, count in exact.items() if count >= threshold}
    assert summary.taken < threshold
    if capacity > sum(exact.values()) / threshold:
        assert len(summary.keys) <= capacity


def test_phrases_with_one_hash_stay_apart():
    one, counts = grouped(np.array([7, 7, 5, 7], dtype=np.uint64), [np.array([1, 2, 3, 1])])
    assert sorted(zip(np.array([1, 2, 3, 1])[one].tolist(), counts.tolist())) == [(1, 2), (2, 1), (3, 1)]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_packed_numbers_come_back(numbers):
    assert unpacked(packed(np.array(numbers, dtype=np.uint32))).tolist() == numbers
