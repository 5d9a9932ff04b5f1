"""Every document operator on small made-up tables with odd rows, against brute force where one exists."""

import hashlib
import itertools
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lendwise.llm import compression_quality, decontamination, mixing, quality_rules, repeats, samples, secrets, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double, size string"


def prose(seed, words):
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    parts = "ka lo mi ten ras ul ver do shi pa".split()
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, nulls, an empty, a very long and a repeated row; two columns clash with results."""
    texts = [prose(i, 120) for i in range(30)]
    texts += [texts[0], texts[0] + " end", texts[1].replace(" ", "\n", 3), None, "", " \n ", "one two", prose(99, 60_000)]
    texts += [prose(50, 40) + " " + prose(1000, 60) + " " + prose(51, 40), prose(52, 40) + " " + prose(1000, 60)]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0.5, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 == 0) for i in range(30)], "doc_id long, quality int, toxic boolean").withColumn(
        "toxic", F.col("toxic").cast("int")
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_simhash_groups_equal_brute_force(documents):
    def fingerprint(text):
        every = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(every[i : i + 3]) for i in range(max(1, len(every) - 2))] if every else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {row.doc_id: fingerprint(row.text) for row in documents.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_duplicates(documents).collect()
    assert len(got) == documents.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    left = simhash.without_near_duplicates(documents)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group.values())) and left.columns == documents.columns


def test_near_pairs_finds_every_pair_within_three_bits(spark):
    pick = random.Random(3)
    base = [pick.getrandbits(64) for _ in range(40)]
    values = {v ^ sum(1 << b for b in pick.sample(range(64), n)) for v in base for n in (0, 1, 2, 3, 4)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {(r.a, r.b) for r in simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


def words_in_repeats(texts):
    """(doc_id, word position) of every word in 50 words that another document holds as well."""
    owners = {}
    for doc_id, every in texts.items():
        for i in range(len(every) - 49):
            owners.setdefault(tuple(every[i : i + 50]), set()).add(doc_id)
    return {
        (doc_id, k)
        for doc_id, every in texts.items()
        for i in range(len(every) - 49)
        if len(owners[tuple(every[i : i + 50])]) > 1
        for k in range(i, i + 50)
    }


def test_repeated_passages_equal_brute_force(documents):
    want = words_in_repeats({row.doc_id: words(row.text) for row in documents.collect()})
    got = repeats.repeated_passages(documents).collect()
    assert {(r.doc_id, k) for r in got for k in range(r.first_word, r.end_word)} == want and want


def test_repeats_around_a_phrase_that_all_documents_share(spark):
    """The phrase alone is too short; every fourth document shares what stands before it with the next."""
    phrase = prose(7, 25)
    texts = {i: f"{prose(300 + i - (i % 4 == 1), 40)} {phrase} {prose(500 + i, 40)}" for i in range(80)}
    want = words_in_repeats({i: text.split() for i, text in texts.items()})
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # many small ranges, so that equal passages meet across their borders
    try:
        got = repeats.repeated_passages(table).collect()
    finally:
        spark.conf.unset(merge)
    assert {(r.doc_id, k) for r in got for k in range(r.first_word, r.end_word)} == want
    assert {i for i, _ in want} == {i for i in texts if i % 4 < 2}


def test_quality_counts_equal_a_plain_count(documents, labels):
    def plain(text):
        every, lines = words(text), (text or "").split("\n")
        runs = [tuple(every[i : i + 8]) for i in range(len(every) - 7)]
        twice = {run for run in runs if runs.count(run) > 1} if len(runs) < 2000 else set()
        covered = {k for i, run in enumerate(runs) if run in twice for k in range(i, i + 8)}
        again = sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines))
        return [len(every), sum(map(len, every)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)]

    odd = ["a b c d e f g h " * 3, "x | y\nx | y\n\n\n<é>", None, "", "#" * 9]
    assert [quality_rules.describe(text)[0] for text in odd] == [plain(text) for text in odd]
    judged = quality_rules.judge_quality(documents, quality_rules.fit_quality_trees(documents, labels))
    rows = judged.collect()
    assert len(rows) == documents.count() and not any(r.kept for r in rows if r.n_words < 20)
    assert quality_rules.judge_quality(documents.limit(0), quality_rules.fit_quality_trees(documents.limit(0), labels)).count() == 0


def test_training_rows_lose_copies_but_not_texts_that_share_words(spark):
    """All texts hold the same frequent words; three rows are copies of the first, one of them under the other label."""
    ids = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5]
    texts = {i: "you are the one " + prose(i, 400) for i in ids}
    copy, near, other = ids[-3:]
    texts |= {copy: texts[ids[0]], near: texts[ids[0]] + " end", other: texts[ids[0]]}
    truth = {i: k % 2 for k, i in enumerate(ids)} | {copy: 0, near: 0, other: 1}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame(list(truth.items()), "doc_id long, toxic int")
    got = samples.labelled_texts(table, labels, "toxic", 1000).collect()
    assert sorted((r.text, r.label) for r in got) == sorted((texts[i], truth[i]) for i in ids if i not in (copy, near))


def test_classifiers_tell_made_up_classes_apart(spark):
    """Toxic texts insult or use a made-up slur with varying ends; bad texts are strewn with symbols."""
    rows = []
    for i in range(600):
        text, toxic, good = prose(i, 60), i % 4 == 0, i % 3 != 0
        if toxic:
            text += f" grumvo{'abcdefgh'[i // 4 % 8]}l " + ("idiot" if i % 8 else "you m0r0n")
        rows.append((i, text if good else text.replace(" ", "%%% "), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    truth = {i: (good, toxic) for i, _, good, toxic in rows}
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string")
    for module, fit, score, at in (
        (toxicity, toxicity.fit_toxicity, toxicity.score_toxicity, 1),
        (compression_quality, compression_quality.fit_compression, compression_quality.score_compression, 0),
    ):
        model = fit(table, table.select("doc_id", "quality", "toxic"))
        got = score(table.select("doc_id", "text").unionByName(odd), model).collect()
        held = [r for r in got if r.held_out and r.doc_id < 1000]
        assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0}
        assert sum(r.predicted == truth[r.doc_id][at] for r in held) >= 0.95 * len(held), module.__name__
        assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
        assert score(odd.limit(0), model).count() == 0
    # Without any labels the models still score.
    none = table.select("doc_id", "quality", "toxic").limit(0)
    assert toxicity.without_toxic(table, toxicity.fit_toxicity(table, none)).columns == table.columns


def test_leaks_are_found_exact_and_edited_and_nowhere_else(spark, documents):
    items = [(1, prose(2000, 40)), (2, prose(2001, 30)), (3, None), (4, "tiny"), (5, prose(2002, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[1][1][:50].upper() + "x" + items[1][1][51:]
    added = [(901, prose(1, 80) + "\n" + items[0][1] + " " + prose(2, 9000)), (902, changed), (903, items[4][1][:60]), (904, None)]
    texts = spark.createDataFrame(added, "doc_id long, text string").unionByName(documents.select("doc_id", "text"))
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(texts, benchmark).collect()}
    assert found == {(901, 1): 0, (902, 2): 1}
    assert decontamination.without_leaks(texts, benchmark).count() == texts.count() - 2
    assert decontamination.find_leaks(texts, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("odd", [" " * 12, "\n seven77 \n", "  abc      "])
def test_blank_and_padded_items_do_not_hide_leaks(spark, odd):
    """The leak opens a long document that ends with a part of another item."""
    items = [(1, prose(2000, 40)), (2, odd), (3, prose(2001, 40))]
    text = f"{items[0][1]} {prose(3, 9000)} {items[2][1][:60]}"
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(1, text), (2, prose(4, 50))], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(table, benchmark).collect()] == [(1, 1, 0)]
    assert [r.doc_id for r in decontamination.without_leaks(table, benchmark).collect()] == [2]
    only_odd = benchmark.where("item_id = 2")
    assert decontamination.find_leaks(table, only_odd).count() == 0
    assert decontamination.without_leaks(table, only_odd).count() == 2


def test_mix_meets_targets_and_repeats_itself(documents):
    weights = mixing.cyclic_weights(documents)
    assert [r.weight for r in weights.orderBy(F.col("source").asc_nulls_last()).collect()] == [1.0, 2.0, 3.0, 1.0, 2.0]
    rows = mixing.mix_report(documents, weights).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_report(documents.repartition(7), weights).collect()))
    source = {r.doc_id: r.source for r in documents.collect()}
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 3 * r.size for r in own)
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    mixed = mixing.mix(documents, weights)
    assert mixed.columns == documents.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix(documents.limit(0), weights).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    """A third of the rows are one text from one source."""
    rows = [(i, "copy of a text" if i % 3 == 0 else prose(i, 20), "en", "hot" if i % 2 else f"s{i % 7}") for i in range(3000)]
    table = spark.createDataFrame(rows + [(3000, None, None, None)] * 2, "doc_id long, text string, lang string, source string")
    placed = sharding.shard_documents(table, 5).collect()
    assert len(placed) == 3002
    sizes = [sum(r.size for r in placed if r.shard == k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 0.02 * np.mean(sizes)
    for k in range(5):
        slots = sorted(r.slot for r in placed if r.shard == k)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(table.limit(0), 5).count() == 0


def test_secrets_equal_plain_expressions(spark):
    # All credentials here are made up.
    texts = [
        'Password = "hunter2hunter2" token:abc api_key: "A1b2C3d4"', "AKIA" + "Z7" * 10 + " AKIASHORT", "x" + "0123456789abcdef" * 2 + "g",
        "ghp_" + "a1B2" * 9, "PaſSword=notASCII1", None, "", "é secret='long/enough+value'", "deadbeef" * 2,
    ]
    rows = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: r for r in rows}
    assert [(got[i].n_assign, got[i].n_access, got[i].n_hex) for i in range(9)] == [
        (2, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0), (0, 0, 0),
    ]
    assert got[3].spans == "code_host:0:40" and got[2].spans == "hex:1:33"
    assert got[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    for rule in secrets.BASE_RULES + secrets.FORMAT_RULES:
        for text in filter(None, texts):
            if rule.compiled.search(text):
                assert secrets.TrigramIndex([text]).candidates(rule.query) == {0}


def test_filters_keep_everything_without_labels_and_leave_other_columns_alone(spark):
    """Large whole numbers beside nulls; one id stands on a copy and on an unrelated text."""
    big = 1 << 60 | 1
    texts = [prose(1, 90), prose(1, 90), prose(2, 90), None, prose(3, 90)]
    rows = list(zip([3, 5, 5, None, big], texts, [big, None, 7, 8, big]))
    table = spark.createDataFrame(rows, "doc_id long, text string, score long").coalesce(1)
    found = lambda frame: sorted(frame.collect(), key=repr)
    for some in ([], [(3, 1)], [(i, 1) for i in range(50)]):
        labels = spark.createDataFrame(some, "doc_id long, toxic int")
        model = toxicity.fit_toxicity(table, labels)
        assert found(toxicity.without_toxic(table, model)) == found(table)
    benchmark = spark.createDataFrame([(big, prose(2, 90)), (None, prose(77, 30))], "item_id long, text string")
    assert sorted(repr(r.doc_id) for r in decontamination.without_leaks(table, benchmark).collect()) == sorted(map(repr, [3, 5, None, big]))
    assert [tuple(r)[:2] for r in decontamination.find_leaks(table, benchmark).collect()] == [(5, big)]
    model = quality_rules.fit_quality_trees(table, labels.withColumnRenamed("toxic", "quality"))
    for result in (quality_rules.judge_quality(table, model), secrets.scan_secrets(table), simhash.near_duplicates(table)):
        assert sorted(repr(r.doc_id) for r in result.collect()) == sorted(repr(row[0]) for row in rows)
    left = simhash.without_near_duplicates(table).collect()
    assert sorted(map(repr, left)) == sorted(map(repr, [r for r in table.collect() if r != table.collect()[1]]))


def test_a_million_letters_before_an_address_take_linear_time():
    start = time.time()
    found = secrets.find_secrets(["a" * 1_000_000 + "://me:made-up@host"], secrets.FORMAT_RULES)
    assert len(found[0]) == 1 and time.time() - start < 20


def test_ruled_lines_neither_slow_the_search_nor_hide_a_leak():
    """Made-up item with a line of 300 dashes, against texts with up to a million of them."""
    item = f"{prose(1, 60)} {'-' * 300} {prose(2, 60)}"
    index = decontamination.ItemIndex([(1, item), (2, "=" * 40)])
    began = time.monotonic()
    assert [found[:2] for found in index.matches(f"{'-' * 1_000_000} {item.replace('ka', 'kk', 1)} end")] == [(1, 1)]
    assert index.matches(("-" * 80 + "\n") * 12_000) == []
    assert index.matches(f"{prose(3, 20)} {'=' * 40} {prose(4, 20)}")[0][:2] == (2, 0)
    assert time.monotonic() - began < 20
