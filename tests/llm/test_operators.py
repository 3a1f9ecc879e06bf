"""Corpus operators against plain versions on small tables. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.getcwd(), os.environ.get("PYTHONPATH")]))

from meterlab.llm import (
    decontamination,
    minhash_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    suffix_array_dedup,
    toxicity,
    url_filter,
)
from meterlab.llm.repeats import text_keys

WORDS = "ab cde fgh ij klm nop qr stu vwx yz river stone cloud lamp tree".split()
# Columns beyond the usual ones, with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size long, key string, shard string, target double, node long"


def _rows():
    r = random.Random(3)
    text = lambda n: " ".join(r.choice(WORDS) + str(r.randrange(90)) for _ in range(n))
    shared, base = text(90), text(80)
    near = base.split()
    near[40] = "changed"
    texts = [None, "", " \n\t ", "one", "Two words", text(12), text(300), base, base, base.upper(), " ".join(near), "x" * 1500,
             text(20) + " " + shared + " " + text(5), shared, text(3) + "\n" + shared + "\n" + text(40), "ha " * 400, text(9000), "é" * 300, "é" * 300 + " end"]
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], 1, "k", "s", 0.5, 7) for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, base, "en", "a", 1, "k", "s", 0.5, 7), (None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _covered(n, starts, window):
    gone = [False] * n
    for s in starts:
        gone[s : s + window] = [True] * window
    return gone


def test_repeated_bytes_are_removed_exactly(docs, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in _rows()]
    seen = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    want = Counter()
    for doc, t in texts:
        gone = _covered(len(t), [i for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1], 400)
        want[doc, bytes(b for b, g in zip(t, gone) if not g)] += 1
    found = suffix_array_dedup.repeated(docs)
    got = docs.select("doc_id", *text_keys(docs["text"])).join(found, ["key", "key2"]).select("doc_id", "kept").collect()
    assert Counter((r[0], bytes(r[1])) for r in got) == want
    assert suffix_array_dedup.repeated(nothing).count() == 0


def test_passages_of_earlier_documents_are_removed(docs, nothing):
    last = 2**63 - 1
    texts = [(last if r[0] is None else r[0], (r[1] or "").encode().split()) for r in _rows()]
    first = {}
    for doc, w in texts:
        for i in range(len(w) - 12):
            first[tuple(w[i : i + 13])] = min(doc, first.get(tuple(w[i : i + 13]), last))
    want = {}
    for doc, w in sorted(texts, key=lambda x: -x[0]):
        gone = _covered(len(w), [i for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < doc], 13)
        want[hashlib.md5(b" ".join(w)).digest()] = (doc, sum(gone), b" ".join(x for x, g in zip(w, gone) if not g))
    got = substring_dedup.repeated(docs).collect()
    assert {(r["first"], r["n_removed"], bytes(r["kept"])) for r in got} >= set(want.values())
    assert substring_dedup.repeated(nothing).count() == 0


def test_near_duplicates_match_all_pairs(docs, nothing):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    rows = [(r[0], shingles(r[1])) for r in _rows()]
    part = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    want = Counter()
    for i, (doc, s) in enumerate(rows):
        ids = [d for k, (d, _) in enumerate(rows) if part[k] == part[i] and d is not None]
        want[doc, len(s), min(ids) if ids and s else doc] += 1
    got = minhash_dedup.grouped(docs)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == want
    kept = minhash_dedup.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.filter("doc_id in (7, 8, 9, 10)").collect()) == [7]
    assert minhash_dedup.deduplicated(nothing).count() == 0


def test_links_in_a_large_loose_group_are_found_without_gathering_it(spark, monkeypatch):
    r = random.Random(6)
    text = lambda n: [r.choice(WORDS) + str(r.randrange(10**6)) for _ in range(n)]
    base, tails = text(80), [text(19) for _ in range(150)]
    rows = [(i, " ".join(base + tails[i // 2] + text(1))) for i in range(300)]
    plans, compared = [], []
    saved, confirmed = minhash_dedup.saved, minhash_dedup._confirmed

    def save(df):
        plans.append(df._jdf.queryExecution().toString())
        return saved(df)

    def confirm(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minhash_dedup, "saved", save)
    monkeypatch.setattr(minhash_dedup, "_confirmed", confirm)
    got = minhash_dedup.grouped(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x["doc_id"]: x["component_id"] for x in got} == {i: i - i % 2 for i, _ in rows}
    assert compared[-1] <= len(rows)
    assert plans and not any("CoGroup" in x for x in plans)


def test_links_between_components_match_all_pairs(spark, monkeypatch):
    r = random.Random(7)
    sets = {i: set(r.sample(range(i % 3 * 100, i % 3 * 100 + r.choice([40, 46, 52])), r.choice([36, 38, 40]))) for i in range(150)}
    near = spark.createDataFrame([(i, i // 2, len(x)) for i, x in sets.items()], "node long, component long, n long")
    table = spark.createDataFrame([(i, sorted(x)) for i, x in sets.items()], "node long, shingles array<long>")
    want = {(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and i // 2 != j // 2 and 100 * len(a & b) >= 75 * len(a | b)}
    monkeypatch.setattr(minhash_dedup, "PART", 8)
    got = [tuple(sorted(x)) for x in minhash_dedup._across(near, table, 75).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "en", "a" if i % 3 else (None if i % 2 else "b")) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("target", F.lit("other"))
    sums = mixing.mixed(table).groupBy("source").agg(
        F.first("mix.target").alias("target"), F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.max("mix.copies").alias("most")).collect()
    assert len(sums) == 3 and all(abs(r["taken"] - r["target"]) <= 80 and r["most"] <= 3 for r in sums)
    assert abs(sum(r["target"] for r in sums) - sum(1 + i % 40 for i in range(6000))) < 1e-3
    assert mixing.mixture(table).columns == table.columns
    assert mixing.mixture(nothing).count() == 0


def test_repeated_words_match_a_plain_count(docs, nothing):
    def plain(t):
        w = (t or "").split()
        n = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        return sum(_covered(len(w), [i for i in range(len(w) - 4) if n[tuple(w[i : i + 5])] > 1], 5))

    got = quality_rules.judged(docs.drop("node")).select("doc_id", "measures.n_words", "measures.n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], len((r[1] or "").split()), plain(r[1])) for r in _rows())
    assert quality_rules.passing(docs).columns == docs.columns
    assert quality_rules.passing(nothing).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, docs, nothing):
    rows = [(i, f"text {i % 700} " * (1 + i % 7)) for i in range(3000)]
    table = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), shards=6)
    assert table.groupBy("text").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    sizes = [r[0] for r in table.groupBy("shard").agg(F.sum(F.octet_length("text") + 8)).select(F.col("sum((octet_length(text) + 8))")).collect()]
    assert len(sizes) == 6 and max(sizes) <= 1.05 * min(sizes)
    numbered = sharding.slots(table.select("doc_id", F.lit(1).alias("size"), "shard")).groupBy("shard").agg(F.max("slot") + 1 == F.countDistinct("slot"))
    assert all(r[1] for r in numbered.collect())
    assert sharding.sharded(docs.drop("shard"), shards=3).count() == len(_rows())
    assert sharding.sharded(nothing.drop("shard"), shards=3).count() == 0


def test_best_fit_takes_the_tightest_room():
    assert sharding.best_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    r = random.Random(1)
    sizes = sorted((r.randrange(1, 90) for _ in range(400)), reverse=True)
    rooms, want = [], []
    for s in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= s]
        i = min(fits)[1] if fits else len(rooms)
        rooms += [] if fits else [100]
        rooms[i] -= s
        want.append(i)
    assert sharding.best_fit(sizes, 100) == want


def test_leaks_are_found_and_clean_documents_kept(spark, docs, nothing):
    r = random.Random(8)
    item = " ".join(r.choice(WORDS) + str(r.randrange(90)) for _ in range(30))
    edited = item.split()
    edited[0] = "other"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "never seen here")], "item_id long, text string")
    held = [(100, "before it " + item + " after"), (101, " ".join(edited).upper()), (102, " ".join(item.split()[:12])), (None, item)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(held, "doc_id long, text string"))
    assert {(x["doc_id"], x["item_id"]) for x in decontamination.leaks(table, items).collect()} == {(100, 1), (101, 1), (None, 1)}
    assert decontamination.clean(table, items).count() == table.count() - 3
    assert decontamination.leaks(nothing, items).count() == 0 and decontamination.leaks(table, items.limit(0)).count() == 0


def test_every_similar_passage_is_found():
    r = random.Random(9)
    word = lambda: r.choice(WORDS) + str(r.randrange(10**6))
    items = [[word() for _ in range(r.randrange(18, 60))] for _ in range(1000)]
    # As many last words are replaced as a similarity of 0.75 allows.
    texts = [" ".join([word(), *x[: len(x) - (len(x) - 4) // 7], *(word() for _ in range((len(x) - 4) // 7)), word()]) for x in items]
    found = decontamination.Items(list(range(1000)), [" ".join(x) for x in items]).matches(*decontamination.flat(decontamination.pa.array(texts)))
    assert set(found) == {(i, i) for i in range(1000)}
    assert all(like >= 0.75 and begin == 1 for like, begin in found.values())


def test_passages_equal_a_comparison_of_all_windows():
    r = random.Random(4)
    items = [[r.choice(WORDS) for _ in range(r.randrange(3, 40))] for _ in range(40)]
    texts = []
    for x in items * 3:
        changed = [r.choice(WORDS) if r.random() < 0.03 else w for w in x]
        texts.append([*(r.choice(WORDS) for _ in range(r.randrange(6))), *changed, *(r.choice(WORDS) for _ in range(r.randrange(6)))])
    column = decontamination.pa.array([" ".join(t) for t in texts])
    found = decontamination.Items(list(range(40)), [" ".join(x) for x in items]).matches(*decontamination.flat(column))
    alike = lambda t, x: max(decontamination.similarity(t[i : i + len(x)], x) for i in range(max(1, len(t) - len(x) + 1)))
    expected = {(i, j) for i, t in enumerate(texts) for j, x in enumerate(items) if alike(t, x) >= 0.75}
    assert len(expected) > 60 and expected <= set(found)
    assert all(like >= 0.75 for like, _ in found.values())


def test_fingerprint_lookups_are_selective_and_miss_none_within_the_radius():
    r = np.random.default_rng(2)
    items = decontamination.Items(list(range(3000)), [" ".join(map(str, r.integers(0, 10**6, 30))) for _ in range(3000)])
    sizes = np.array([len(v) for v in items.blocks.values()])
    assert (sizes**2).sum() / 3000 < 0.01 * 3000  # items that the lookup of an item returns
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << r.choice(64, decontamination.RADIUS, replace=False).astype(np.uint64)) for _ in range(3000)])
    assert {(i, i) for i in range(3000)} <= set(items.near(items.prints ^ flips))


def test_toxic_words_of_a_rare_language_are_learned():
    r = random.Random(6)
    text = lambda: " ".join(r.choice(WORDS) for _ in range(20))
    # Made-up words stand for toxic ones: one in 492 texts, the other in 8.
    texts = [text() + " dreadful"] * 492 + [text() + " scheusslich"] * 8 + [text() for _ in range(1500)]
    lexicon = toxicity.learned(texts, [1] * 500 + [0] * 1500)
    assert lexicon.score("so scheusslich") > 0.5 and lexicon.score("so dreadful") > 0.5 and lexicon.score(text()) < 0.5


def test_classifiers_on_texts_they_have_not_seen(docs):
    r = random.Random(5)
    text = lambda bad, n: " ".join(r.choice(WORDS) + ("%%%" if bad else "") for _ in range(n))
    labels = [i % 2 for i in range(200)]
    net = quality_classifier.trained([text(not y, r.randrange(5, 200)) for y in labels], labels)
    scores = [x["score"] for x in quality_classifier.scored(docs.select("doc_id", "text"), net).collect()]
    assert len(scores) == len(_rows()) and all(0 <= s <= 1 for s in scores)
    column = lambda bad: quality_classifier.flat(quality_classifier.pa.array([text(bad, 60) for _ in range(50)]))
    assert net.scores(*column(False)).min() > net.scores(*column(True)).max()

    lexicon = toxicity.learned([text(False, 30) + (" dreadful" if y else " dreadnought") for y in labels], labels)
    assert lexicon.score("so dreadful") > 0.5 and lexicon.score("so dr3adfu1") > 0.5
    assert lexicon.score("a dreadnought") < 0.5 and lexicon.score(None) < 0.5 and lexicon.score("") < 0.5
    assert toxicity.scored(docs.select("doc_id", "text"), lexicon).count() == len(_rows())


def test_url_parts_rules_and_model(spark):
    seen = [(f"https://{'bad-shop' if y else 'good-park'}{i}.test/{i}", y) for i in range(20) for y in (0, 1)]
    labelled = spark.createDataFrame(seen, "url string, label int")
    urls = [None, "", "no scheme", "http://A.Org", "http://x.a.org/en/1?q#f", "https://bad-shop77.test/x", "https://good-park55.test#a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[2:6] for r in url_filter.judged(pages, labelled, [("allow", "org/"), ("block", "a.org/en/1")]).collect()}
    assert got[0][:2] == got[1][:2] == got[2][:2] == ("", "")
    assert got[3][:3] == ("a.org", "", None)
    assert got[4] == ("x.a.org", "/en/1", "a.org/en/1", "block")
    assert got[5][3] == "block" and got[6] == ("good-park55.test", "", None, "allow")
